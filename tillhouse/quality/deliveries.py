"""Inspect delivered files without loading them into the warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct, expr, lag, least, when

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.operators.joins import skew_aware_join
from tillhouse.schemas import COUPONS, TableSpec
from tillhouse.sources.delimited import (
    REJECT_LIMIT,
    STRICT_REJECT_LIMIT,
    summarize_file_quality,
    parse_lines,
)
from tillhouse.sources.files import COUPON_FILE_KEY, LOOKUP_FILE_KEY
from tillhouse.storage.scratch import materialize


def summarize_coupon_files(
    parsed_lines: DataFrame, reject_limit: int = REJECT_LIMIT
) -> DataFrame:
    """Return each file's line counts, distinct promotion and bill counts, and whether it is under the reject limit."""
    well_formed = col("well_formed")
    file_stats = summarize_file_quality(
        parsed_lines,
        COUPON_FILE_KEY,
        reject_limit,
        count_distinct(when(well_formed, col("coupon_promo"))).alias("promos_seen"),
        count_distinct(when(well_formed, col("bill"))).alias("bills_seen"),
    )
    return file_stats.select(
        "file_name",
        expr("good_lines + malformed_lines AS data_lines"),
        *file_stats.columns[1:],
    )


def find_malformed_coupon_lines(
    lines: DataFrame, reject_limit: int = REJECT_LIMIT
) -> DataFrame:
    """Return each malformed line with its location, reject reason and whether its whole file is rejected."""
    rejects = materialize(
        parse_lines(lines, COUPONS)
        .filter("reason IS NOT NULL")
        .select(*lines.columns, "reason")
    )
    file_status = rejects.groupBy(*COUPON_FILE_KEY).agg(
        (count("*") >= reject_limit).alias("file_refused")
    )
    return skew_aware_join(rejects, file_status, COUPON_FILE_KEY)


def diff_lookup_snapshots(lookup_lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return line counts for each monthly lookup snapshot and the number of rows loading it would add and remove.

    A reload overwrites the whole table, so a truncated file would silently drop stores or
    promotions; it appears here as a high ``removed_rows`` count. Rows are compared as multisets
    against the previous snapshot with no malformed lines. A rejected snapshot changes nothing.
    """
    parsed_lines = parse_lines(
        lookup_lines.filter(col("target_table") == spec.name), spec
    )
    delivery_window = Window.partitionBy("target_table", "readable").orderBy(
        "delivered_on"
    )
    deliveries = summarize_file_quality(
        parsed_lines, LOOKUP_FILE_KEY, STRICT_REJECT_LIMIT
    ).withColumns(
        {
            "replaces": lag("delivered_on").over(delivery_window),
            "rows_before": lag("good_lines", 1, 0).over(delivery_window),
        }
    )
    row_counts = (
        parsed_lines.filter("well_formed")
        .groupBy("delivered_on", *spec.columns)
        .agg(count("*").alias("copies"))
    )
    row_window = Window.partitionBy(*spec.columns).orderBy("delivered_on")
    in_previous_snapshot = lag("delivered_on").over(row_window) == col("replaces")
    unchanged_counts = (
        row_counts.join(deliveries.filter("readable"), "delivered_on")
        .withColumn(
            "kept",
            when(in_previous_snapshot, least("copies", lag("copies").over(row_window))),
        )
        .groupBy("delivered_on")
        .agg(sum_or_zero("kept").alias("kept"))
    )
    return deliveries.join(unchanged_counts, "delivered_on", "left").select(
        *LOOKUP_FILE_KEY,
        "good_lines",
        "malformed_lines",
        "readable",
        expr("if(readable, good_lines - coalesce(kept, 0), 0) AS added_rows"),
        expr("if(readable, rows_before - coalesce(kept, 0), 0) AS removed_rows"),
    )
