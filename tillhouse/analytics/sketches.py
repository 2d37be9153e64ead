"""Approximate analytics with known error bounds: mergeable sketches and deterministic sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
)

from tillhouse.functions.amounts import gross
from tillhouse.functions.dates import month_start
from tillhouse.operators.sales import resolve_bill_stores, with_store
from tillhouse.schemas import BIGINT, BINARY, DATE, MONEY, TEXT, TableSpec

DAILY_SKETCHES = TableSpec(
    "daily_sketches",
    {
        "plant": TEXT,
        "calday": DATE,
        "line_rows": BIGINT,
        "bills": BINARY,
        "materials": BINARY,
    },
    date_column="calday",
)

# 2^14 registers: at most 16 KB per HyperLogLog sketch, for a standard error of 0.8 percent.
SKETCH_BITS = 14

BILL_PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Minimum share of a month's line items for a heavy hitter, and the maximum error of the estimated share.
HEAVY_HITTER_SHARE = 0.005
HEAVY_HITTER_TOLERANCE = 0.0005


def daily_sketches(
    stores: DataFrame, bills_head: DataFrame, bills_item: DataFrame
) -> DataFrame:
    """Count line items and build HyperLogLog sketches of bills and articles per store and day."""
    line_items = with_store(bills_item.filter("calday IS NOT NULL"), stores, bills_head)
    return line_items.groupBy("plant", "calday").agg(
        count("*").alias("line_rows"),
        hll_sketch_agg("billnum", SKETCH_BITS).alias("bills"),
        hll_sketch_agg("material", SKETCH_BITS).alias("materials"),
    )


def roll_up_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bill and article counts over a store and month cube, using only ``daily_sketches``."""
    monthly_sketches = sketches.groupBy(
        "plant", month_start("calday").alias("sale_month")
    ).agg(
        F.sum("line_rows").alias("line_rows"),
        hll_union_agg("bills").alias("bills"),
        hll_union_agg("materials").alias("materials"),
    )
    return monthly_sketches.cube("plant", "sale_month").agg(
        F.sum("line_rows").alias("line_rows"),
        hll_sketch_estimate(hll_union_agg("bills")).alias("bills_estimate"),
        hll_sketch_estimate(hll_union_agg("materials")).alias("materials_estimate"),
    )


def estimate_bill_value_quantiles(
    stores: DataFrame, bills_head: DataFrame, bills_item: DataFrame
) -> DataFrame:
    """Estimate bill value percentiles per store. Results are actual bill values, without interpolation."""
    bill_values = (
        bills_item.filter(gross().isNotNull())
        .groupBy("billnum")
        .agg(F.sum(gross()).alias("value"))
    )
    fractions = [percent / 100 for percent in BILL_PERCENTILES]
    store_percentiles = (
        bill_values.join(resolve_bill_stores(stores, bills_head), "billnum")
        .groupBy("plant")
        .agg(
            count("*").alias("bills"),
            percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("value"),
        )
    )
    quantiles = inline(
        arrays_zip(lit(list(BILL_PERCENTILES)).alias("percent"), "value")
    )
    return store_percentiles.select("plant", "bills", quantiles).select(
        "plant", "percent", "bills", col("value").cast(MONEY).alias("bill_value")
    )


def find_heavy_hitters(
    bills_item: DataFrame,
    min_share: float = HEAVY_HITTER_SHARE,
    tolerance: float = HEAVY_HITTER_TOLERANCE,
) -> DataFrame:
    """Find articles on at least ``min_share`` of a month's line items, using one frequent-items sketch per month.

    There are no false negatives, and no article with a share below ``min_share - 2 * tolerance`` is returned.
    """
    # A frequent-items sketch with n counters has a count error below 4/n of the total row count.
    num_counters = math.ceil(4 / tolerance)
    share_threshold = min_share - tolerance
    top_k = expr(
        f"approx_top_k(material, {math.ceil(1 / (share_threshold - tolerance))}, {num_counters})"
    )
    monthly_top_items = (
        bills_item.dropna(subset=["material", "calday"])
        .groupBy(month_start("calday").alias("sale_month"))
        .agg(count("*").alias("month_rows"), top_k.alias("top"))
    )
    return (
        monthly_top_items.select(
            "sale_month", "month_rows", inline("top").alias("material", "rows_estimate")
        )
        .filter(col("rows_estimate") >= col("month_rows") * share_threshold)
        .select("sale_month", "material", "month_rows", "rows_estimate")
    )


def sample_bills(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for a ``fraction`` of bills. Hashing ``billnum`` keeps samples joinable across tables."""
    normalized_hash = xxhash64("billnum", lit(seed)) / 2.0**64 + 0.5
    return df.filter(isnotnull("billnum") & (normalized_hash < fraction))
