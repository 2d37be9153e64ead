"""Validate bill lines and traffic rows, and split them into clean and quarantine tables.

Cross-row violations are rare. They are computed first and materialized as small tables, so the
full dataset can usually be validated without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hour, isnull, lit, signum, when
from pyspark.sql.types import DataType

from tillhouse.functions.amounts import gross
from tillhouse.functions.dates import combine_date_time
from tillhouse.operators.footfall import COUNTER_HOUR_KEY
from tillhouse.operators.joins import skew_aware_join, flag_matches
from tillhouse.schemas import BIGINT, BILLS_ITEM, TEXT, TIMESTAMP, TRAFFIC, TableSpec
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize, materialize_all
from tillhouse.storage.warehouse import Warehouse


class CleaningTables(NamedTuple):
    """Specs for a fact table's clean table (partitioned by day, like the fact table) and quarantine table."""

    clean: TableSpec
    quarantine: TableSpec

    @classmethod
    def beside(cls, spec: TableSpec, **extra_columns: DataType) -> CleaningTables:
        columns = {**extra_columns, "copies": BIGINT, "verdict": TEXT}
        clean_spec = replace(spec.companion("clean", **columns), by_day=True)
        return cls(clean_spec, spec.companion("quarantine", **columns))


BILL_LINE_TABLES = CleaningTables.beside(BILLS_ITEM)
TRAFFIC_TABLES = CleaningTables.beside(TRAFFIC, reading_at=TIMESTAMP)


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return materialize(df.groupBy(*df.columns).agg(count("*").alias("copies")))


def _any_null(columns: Iterable[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def validate_bill_lines(bills_item: DataFrame, bills_head: DataFrame) -> DataFrame:
    """Deduplicate bill lines, adding a ``copies`` count and the first matching ``verdict``. Product returns are valid."""
    line_key = ["billnum", "billitem"]
    distinct_lines = _deduplicate_with_counts(bills_item)
    line_bills, header_bills = (
        df.select("billnum").distinct() for df in (bills_item, bills_head)
    )
    violations = materialize_all(
        contested=distinct_lines.groupBy(*line_key)
        .agg(expr("count(*) > 1 AS is_contested"))
        .filter("is_contested"),
        headerless=line_bills.join(header_bills, "billnum", "left_anti").withColumn(
            "is_headerless", lit(True)
        ),
    )
    flagged_lines = skew_aware_join(
        skew_aware_join(distinct_lines, violations["contested"], line_key, "left"),
        violations["headerless"],
        ["billnum"],
        "left",
    )
    verdict = (
        when(
            _any_null(name for name in BILLS_ITEM.columns if name != "rpa_sat"),
            "missing_value",
        )
        .when(col("qty") == 0, "zero_quantity")
        .when(signum("qty") * signum(gross()) < 0, "sign_mismatch")
        .when(col("is_headerless"), "no_header")
        .when(col("is_contested"), "position_conflict")
        .otherwise("ok")
    )
    return flagged_lines.select(*distinct_lines.columns, verdict.alias("verdict"))


def validate_traffic(traffic: DataFrame, stores: DataFrame) -> DataFrame:
    """Deduplicate traffic rows, adding ``reading_at``, a ``copies`` count and the first matching ``verdict``.

    Among the valid rows for each counter and hour, the one with the highest count is marked 'ok',
    with ties broken by earliest time. The rest are marked 'superseded'.
    """
    readings = _deduplicate_with_counts(
        traffic.withColumn(
            "reading_at", combine_date_time(col("traffic_date"), "traffic_time")
        )
    )
    readings_with_hour = readings.withColumn("hour_of_day", hour("reading_at"))
    # Encode the ranking as one number: highest count first, then earliest six-digit time.
    priority = expr("quantity * 1000000L - try_cast(traffic_time AS INT)")
    hourly_stats = readings_with_hour.groupBy(*COUNTER_HOUR_KEY).agg(
        F.max(priority).alias("winning"), count("*").alias("rivals")
    )
    joined_df = skew_aware_join(
        readings_with_hour,
        materialize(hourly_stats.filter("rivals > 1")),
        COUNTER_HOUR_KEY,
        "left",
    )
    verdict = (
        when(_any_null(TRAFFIC.columns), "missing_value")
        .when(~col("is_listed"), "unknown_store")
        .when(isnull("reading_at"), "bad_time")
        .when(col("quantity") < 0, "negative_count")
        .when(priority < col("winning"), "superseded")
        .otherwise("ok")
    )
    return flag_matches(joined_df, stores, ["plant"], "is_listed").select(
        *readings.columns, verdict.alias("verdict")
    )


def write_clean_and_quarantine(
    warehouse: Warehouse, validated_df: DataFrame, tables: CleaningTables
) -> DataFrame:
    """Write 'ok' rows to the clean table and the rest to quarantine, then read both back and return their union."""
    clean_table, quarantine_table = map(warehouse.table, tables)
    run_concurrently(
        warehouse.spark,
        {
            "clean": lambda: clean_table.replace(validated_df.filter("verdict = 'ok'")),
            "quarantine": lambda: quarantine_table.replace(
                validated_df.filter("verdict != 'ok'")
            ),
        },
    )
    return clean_table.read().unionByName(quarantine_table.read())
