"""JDBC access to the source database for fact tables and the serving database for dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from tillhouse.functions.text import strip_padding
from tillhouse.periods import Period
from tillhouse.schemas import FACTS, TableSpec
from tillhouse.storage.scratch import materialize

SOURCE_CONF_PREFIX = "spark.tillhouse.source."
SERVING_CONF_PREFIX = "spark.tillhouse.serving."
DEFAULT_JDBC_PARTITIONS = 8


def build_partition_predicates(
    spec: TableSpec, window: Period, max_partitions: int
) -> list[str]:
    """Return at most ``max_partitions`` SQL predicates that together select each row of the window exactly once.

    The window is split into date ranges. Only if ``max_partitions`` allows several partitions per day is each
    day split further, by a modulo of the table's first integer column; the database then scans that day repeatedly.
    """
    if max_partitions < 1:
        raise ValueError("at least one slice is needed")
    split_column = next(
        (
            name
            for name, dtype in spec.columns.items()
            if isinstance(dtype, IntegralType)
        ),
        None,
    )
    num_ranges = min(window.days, max_partitions)
    bounds = [
        window.start + timedelta(days=window.days * i // num_ranges)
        for i in range(num_ranges + 1)
    ]
    date_col = spec.date_column
    date_predicates = [
        f"{date_col} >= {{d '{start}'}} AND {date_col} < {{d '{end}'}}"
        for start, end in pairwise(bounds)
    ]
    num_buckets = max_partitions // num_ranges
    if split_column is None or num_buckets == 1:
        return date_predicates
    bucket_expr = f"ABS(MOD(COALESCE({split_column}, 0), {num_buckets}))"
    return [
        f"{predicate} AND {bucket_expr} = {bucket}"
        for predicate in date_predicates
        for bucket in range(num_buckets)
    ]


@dataclass(frozen=True)
class Database:
    """A JDBC database. Table names match the warehouse's unless overridden in ``tables``.

    An entry of ``tables`` may also be a parenthesized subquery that renames columns. The URL and
    credentials are excluded from ``repr`` so they don't leak into logs.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(repr=False, default_factory=dict)
    schema: str | None = None
    slices: int = DEFAULT_JDBC_PARTITIONS
    tables: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, prefix: str = SOURCE_CONF_PREFIX
    ) -> Database:
        """Create a ``Database`` from the Spark config keys under ``prefix``.

        ``url`` is required; user, password, driver, schema, slices and table.<name> are optional.
        """

        def get_conf(name: str) -> str | None:
            return spark.conf.get(prefix + name, None)

        url = get_conf("url")
        if not url:
            raise ValueError(f"set {prefix}url to the database's JDBC address")
        properties = {
            name: value
            for name in ("user", "password", "driver")
            if (value := get_conf(name))
        }
        tables = {
            spec.name: value
            for spec in FACTS
            if (value := get_conf(f"table.{spec.name}"))
        }
        return cls(
            spark,
            url,
            properties,
            get_conf("schema"),
            int(get_conf("slices") or DEFAULT_JDBC_PARTITIONS),
            tables,
        )

    def scan(self, spec: TableSpec, window: Period | None = None) -> DataFrame:
        """Read the remote table, or a date window over parallel connections. Every action queries the database."""
        df = self.spark.read.jdbc(
            self.url,
            self._table_name(spec),
            predicates=(
                build_partition_predicates(spec, window, self.slices)
                if window
                else None
            ),
            properties={"fetchsize": "10000", **self.properties},
        )
        return strip_padding(spec.conform(df))

    def read_window(self, spec: TableSpec, window: Period) -> DataFrame:
        """Materialize the window in scratch storage so that later steps put no load on the database."""
        return materialize(self.scan(spec, window))

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Atomically overwrite a remote table. An existing table keeps its definition; a missing one is created.

        Tasks write to a staging table, and a single transaction then copies its rows to the target. Readers
        see either the old rows or the new ones, and a failure leaves the old rows intact.
        """
        target = self._table_name(spec)
        properties = dict(self.properties)
        df = spec.conform(df)
        staging = f"{target}_{uuid4().hex[:8]}"
        empty_df = self.spark.range(0).to(df.schema)
        empty_df.write.jdbc(self.url, target, "ignore", properties)
        target_columns = {
            name.lower(): name
            for name in self.spark.read.jdbc(
                self.url, target, properties=properties
            ).columns
        }
        empty_df.write.jdbc(self.url, staging, "error", properties)
        with closing(self._connect()) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            statement = connection.createStatement()
            columns = ", ".join(
                f"{quote}{target_columns[name]}{quote}" for name in spec.columns
            )
            connection.setAutoCommit(False)
            try:
                df.write.options(numPartitions=self.slices).jdbc(
                    self.url, staging, "append", properties
                )
                statement.executeUpdate(f"DELETE FROM {target}")
                statement.executeUpdate(
                    f"INSERT INTO {target} ({columns}) SELECT * FROM {staging}"
                )
                connection.commit()
            finally:
                connection.rollback()
                statement.executeUpdate(f"DROP TABLE {staging}")
                connection.commit()

    def _connect(self):
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _table_name(self, spec: TableSpec) -> str:
        return self.tables.get(
            spec.name, f"{self.schema}.{spec.name}" if self.schema else spec.name
        )
