"""Tables bucketed identically on a join key, so that joining them requires no shuffle.

Each bucket is read by a single task, so a heavily skewed key would cause a straggler in every such join.
Each load therefore writes rows with skewed or null keys to a separate folder, which is read as
regular, splittable files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, pmod

from tillhouse.functions.text import to_sql_literal
from tillhouse.schemas import TableSpec
from tillhouse.storage.filesystem import glob_paths, qualified_uri
from tillhouse.storage.table import WRITE_OPTIONS, Load, Table

_SKETCH_SIZE = 100_000


def heavy_keys(df: DataFrame, key: str, buckets: int) -> set:
    """Return the skewed keys: those with more rows than an average bucket. There are at most ``buckets`` of them."""
    top_k = expr(f"approx_top_k({key}, {buckets}, {max(_SKETCH_SIZE, buckets)})")
    row_count, candidates = df.filter(isnotnull(key)).agg(count("*"), top_k).first()
    return {value for value, frequency in candidates if frequency * buckets > row_count}


class BucketedTable(Table):
    """A table whose loads are all hash-bucketed identically on ``key`` instead of partitioned by day.

    Each load first scans its rows for skewed keys, unless ``skewed_keys`` is provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        key: str,
        buckets: int,
        skewed_keys: set | None = None,
    ):
        super().__init__(spark, path, replace(spec, by_day=False))
        self.key = key
        self.buckets = buckets
        self._heavy = skewed_keys

    def prepared_for(self, df: DataFrame, num_loads: int) -> BucketedTable:
        """Return this table with skewed keys precomputed in one pass, for writing ``df`` in ``num_loads`` loads.

        A key is treated as skewed in all these loads if it has more rows than one bucket of an average load.
        """
        skewed_keys = heavy_keys(df, self.key, self.buckets * num_loads)
        return BucketedTable(
            self.spark, self.path, self.spec, self.key, self.buckets, skewed_keys
        )

    def heavy_keys(self) -> set:
        """Return the keys flagged as skewed in any current load."""
        patterns = [f"{self._folder(load)}/is_heavy=1" for load in self.current_loads()]
        skewed_df = self._scan(
            [
                folder
                for pattern in patterns
                for folder in glob_paths(self.spark, pattern)
            ]
        )
        return {
            row[0] for row in skewed_df.select(self.key).dropna().distinct().collect()
        }

    @contextmanager
    def bucketed_rows(self) -> Iterator[DataFrame]:
        """Yield the rows with non-skewed, non-null keys as a bucketed scan, valid only inside the ``with`` block."""
        loads = self.current_loads()
        with self._catalog_entry() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.spec.schema.toDDL()}, load STRING, is_heavy INT) USING parquet"
                f" PARTITIONED BY (load, is_heavy) CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS"
                f" LOCATION {to_sql_literal(self._location(self.path))}"
            )
            if loads:
                self.spark.catalog.recoverPartitions(name)
            df = self.spark.table(name).filter(
                expr("is_heavy = 0") & col("load").isin([x.name for x in loads])
            )
            yield self._without_replaced_days(df, loads).select(*self.spec.columns)

    def _location(self, path: str) -> str:
        """Fully qualify ``path``, since the catalog would resolve a relative path against its own directory."""
        return unquote(qualified_uri(self.spark, path))

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique table name and drop that table on exit.

        Spark tracks bucketing only in its catalog. Dropping an external table leaves its files in place.
        """
        name = f"{self.spec.name}_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _store(self, df: DataFrame, load: Load) -> int:
        skewed_keys = (
            heavy_keys(df, self.key, self.buckets)
            if self._heavy is None
            else self._heavy
        )
        is_heavy = isnull(self.key) | col(self.key).isin(*skewed_keys)
        flagged_df = df.withColumns(
            {
                "is_heavy": is_heavy.cast("int"),
                "slot": pmod(F.hash(self.key), self.buckets),
            }
        )
        observation = Observation()
        # Shuffle by bucket first to limit the files per bucket; rebalancing still splits an oversized bucket.
        observed_df = (
            flagged_df.hint("rebalance", "slot")
            .drop("slot")
            .observe(observation, count("*").alias("rows"))
        )
        writer = observed_df.write.format("parquet")
        writer = writer.options(
            path=self._location(self._folder(load)), **WRITE_OPTIONS
        ).partitionBy("is_heavy")
        with self._catalog_entry() as name:
            writer.bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(name)
        return observation.get["rows"]
