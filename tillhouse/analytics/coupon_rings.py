"""Detect groups of bills connected by reused coupon numbers, for abuse review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import materialize


def find_sharing_rings(coupons: DataFrame) -> DataFrame:
    """Return bills linked directly or transitively by shared coupon numbers, with their ring's ID and size.

    For each coupon number, bills are linked only to the lowest bill number. This gives the same connected
    components as linking every pair, but keeps the edge count linear even for a widely used placeholder number.
    """
    redemptions = coupons.filter("bill IS NOT NULL AND coupon_num != ''").select(
        "coupon_num", "bill"
    )
    bill_ranges = redemptions.groupBy("coupon_num").agg(
        F.min("bill").alias("first_bill"), F.max("bill").alias("last_bill")
    )
    shared_coupons = materialize(
        bill_ranges.filter("first_bill < last_bill").drop("last_bill")
    )
    components = connected_components(
        redemptions.join(shared_coupons, "coupon_num"), "bill", "first_bill"
    ).toDF("bill", "ring_id")

    coupon_counts = shared_coupons.groupBy(col("first_bill").alias("bill")).agg(
        count("*").alias("numbers")
    )
    ring_stats = (
        components.join(coupon_counts, "bill", "left")
        .groupBy("ring_id")
        .agg(
            count("*").alias("ring_bills"),
            sum_or_zero("numbers").alias("shared_numbers"),
        )
    )
    return skew_aware_join(components, ring_stats, ["ring_id"])
