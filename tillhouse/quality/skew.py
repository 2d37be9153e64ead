"""Data skew metrics for choosing bucketing and partitioning columns."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    stddev_samp,
    unix_date,
)

from tillhouse.functions.amounts import zero_if_null, safe_divide
from tillhouse.operators.stacking import union_with_table_name
from tillhouse.quality.profiling import describe_columns
from tillhouse.schemas import BILLS_HEAD, BILLS_ITEM, DATE, TRAFFIC

# Current and candidate distribution keys for each fact table.
DISTRIBUTION_KEYS = {
    TRAFFIC.name: "traffic_date",
    BILLS_HEAD.name: "billnum",
    BILLS_ITEM.name: "billnum",
}
CANDIDATE_KEYS = {
    TRAFFIC.name: ("plant", "traffic_date", "frame_id"),
    BILLS_HEAD.name: ("billnum", "plant", "calday"),
    BILLS_ITEM.name: ("billnum", "material", "calday"),
}
CLUSTER_SIZES = (8, 64, 512)


def _skew_coefficient(count_expr: str) -> str:
    """Return SQL for the coefficient of variation (sample stddev as a percentage of the mean); 0 means no skew."""
    return f"try_divide(100 * stddev_samp({count_expr}), avg({count_expr})) AS skew_coefficient"


def _assign_segments(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, str],
    num_segments: int,
    unit_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each row's ``key``, ``segment`` and ``units``, plus a placeholder per segment to retain empty segments.

    The segment is the key modulo ``num_segments``, or 0 for a null key. Dates are converted to days since 1970-01-01.
    """

    def assign_table_segments(
        df: DataFrame, key_column: str, units_expr: str
    ) -> DataFrame:
        key = (
            unix_date(key_column)
            if df.schema[key_column].dataType == DATE
            else col(key_column)
        )
        segment = zero_if_null(pmod(key, lit(num_segments))).cast("int")
        assigned_df = df.select(
            segment, key.cast("bigint"), expr(f"bigint({units_expr})"), lit(True)
        )
        placeholders = df.sparkSession.range(num_segments, numPartitions=1).selectExpr(
            "int(id)", "NULL", "NULL", "false"
        )
        return assigned_df.union(placeholders).toDF("segment", "key", "units", "is_row")

    return union_with_table_name(
        {
            name: assign_table_segments(
                df, keys[name], (unit_columns or {}).get(name, "NULL")
            )
            for name, df in tables.items()
        }
    )


def compute_segment_totals(
    tables: Mapping[str, DataFrame],
    unit_columns: Mapping[str, str],
    keys: Mapping[str, str] = DISTRIBUTION_KEYS,
    num_segments: int = CLUSTER_SIZES[0],
) -> DataFrame:
    """Return the row count, sum of the unit column (if any) and table-level skew for each table and segment."""
    totals = (
        _assign_segments(tables, keys, num_segments, unit_columns)
        .groupBy("table_name", "segment")
        .agg(count_if("is_row").alias("row_count"), F.sum("units").alias("units"))
    )
    table_window = Window.partitionBy("table_name")
    skew = safe_divide(
        100 * stddev_samp("row_count").over(table_window),
        avg("row_count").over(table_window),
    )
    return totals.withColumn("skew_coefficient", skew)


def count_segment_rows(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, str] = DISTRIBUTION_KEYS,
    num_segments: int = CLUSTER_SIZES[0],
) -> DataFrame:
    """Return the row count, distinct key count and fraction of the table's rows for each table and segment."""
    counts = (
        _assign_segments(tables, keys, num_segments)
        .groupBy("table_name", "segment")
        .agg(
            count_if("is_row").alias("row_count"),
            count_distinct("key").alias("key_count"),
        )
    )
    return counts.withColumn(
        "share",
        safe_divide(
            "row_count", F.sum("row_count").over(Window.partitionBy("table_name"))
        ),
    )


def measure_segment_skew(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, str] = DISTRIBUTION_KEYS,
    cluster_sizes: Sequence[int] = CLUSTER_SIZES,
) -> DataFrame:
    """Measure row count skew across segments for each table and cluster size.

    Rows are counted once, grouped by key modulo the least common multiple of the cluster sizes.
    Those counts are then rolled up to each size.
    """
    base_counts = (
        _assign_segments(tables, keys, math.lcm(*cluster_sizes))
        .groupBy("table_name", "segment")
        .agg(count_if("is_row").alias("row_count"))
    )
    segment_counts = (
        base_counts.withColumn("segments", explode(lit(list(cluster_sizes))))
        .groupBy("table_name", "segments", pmod("segment", "segments"))
        .agg(F.sum("row_count").alias("row_count"))
    )
    return segment_counts.groupBy("table_name", "segments").agg(
        F.sum("row_count").alias("total_rows"),
        F.min("row_count").alias("min_rows"),
        F.max("row_count").alias("max_rows"),
        count_if(col("row_count") == 0).alias("empty_segments"),
        expr(_skew_coefficient("row_count")),
    )


def measure_key_skew(df: DataFrame, candidate_keys: Sequence[str]) -> DataFrame:
    """Return the null count, distinct count, most frequent value and frequency skew for each candidate key."""

    def build_metrics(column: str, frequency: str) -> list[str]:
        non_null_frequency = f"if({column} IS NULL, NULL, {frequency})"
        most_frequent_first = (
            f"if({column} IS NULL, NULL, struct(-{frequency}, {column}))"
        )
        return [
            f"coalesce(sum(if({column} IS NULL, {frequency}, 0)), 0) AS null_rows",
            f"count({column}) AS distinct_values",
            f"string(min_by({column}, {most_frequent_first})) AS top_value",
            f"max({non_null_frequency}) AS top_rows",
            f"max({non_null_frequency}) / sum({non_null_frequency}) AS top_share",
            _skew_coefficient(non_null_frequency),
        ]

    return describe_columns(df, candidate_keys, build_metrics)
