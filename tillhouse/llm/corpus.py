"""Shared Spark helpers for corpus operators: word matching, deduplication by key, and id joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    regexp_count,
    struct,
    to_json,
)

from tillhouse.operators.joins import disable_broadcast
from tillhouse.storage.scratch import materialize_with_metrics

WHITESPACE_BYTES = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each row holds only a few integers, so this caps a broadcast at tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def materialise_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a DataFrame in shared scratch storage and return it with its row count."""
    materialised, metrics = materialize_with_metrics(rows, count=F.count("*"))
    return materialised, metrics["count"]


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Use the row count to choose how a narrow integer table is joined to texts or signatures.

    Small tables are broadcast to avoid shuffling the wide side. Larger ones are shuffled regardless
    of their file size. The join result is the same either way.
    """
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else disable_broadcast(rows)


def build_id_lookup(rows: DataFrame) -> DataFrame:
    return broadcast_if_small(*materialise_and_count(rows))


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Return one row per key, for operators whose output references other rows.

    Rows with a null key can't be referenced and are dropped. For duplicate keys, the row with the
    greatest ``content_column`` value is kept. Only the keys and the rows with duplicate keys are shuffled.
    """
    keyed_rows = rows.filter(isnotnull(key))
    duplicate_keys, count = materialise_and_count(
        keyed_rows.select(key).groupBy(key).count().filter("count > 1").select(key)
    )
    if not count:
        return keyed_rows
    join_condition = col(f"keyed.{key}") == col(f"shared.{key}")
    keyed_rows = keyed_rows.alias("keyed")
    duplicate_keys = duplicate_keys.alias("shared")
    duplicates = keyed_rows.join(duplicate_keys, join_condition, "left_semi").select(
        key, content_column, struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy(key).agg(
        max_by("row", struct(content_column, to_json("row"))).alias("row")
    )
    return keyed_rows.join(duplicate_keys, join_condition, "left_anti").union(
        deduplicated.select("row.*")
    )
