"""Joins from bill lines to stores and coupons that avoid row fan-out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, when

from tillhouse.functions.amounts import gross
from tillhouse.operators.joins import skew_aware_join, semi_join, disable_broadcast
from tillhouse.storage.scratch import materialize

# A coupon applies to the lines of one article on one bill.
PURCHASE_KEY = ["billnum", "material"]


def filter_listed_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    return semi_join(df, stores, ["plant"])


def rename_bill_to_billnum(coupons: DataFrame) -> DataFrame:
    """Rename ``bill`` to ``billnum`` to match the join key of the bill lines."""
    return coupons.withColumnRenamed("bill", "billnum")


def get_lines_with_coupons(bills_item: DataFrame, coupons: DataFrame) -> DataFrame:
    """Return the small subset of lines that have a coupon, without duplicating any."""
    return semi_join(bills_item, rename_bill_to_billnum(coupons), PURCHASE_KEY)


def aggregate_per_bill(
    purchases: DataFrame,
    group_by: Sequence[str],
    is_bucketed: bool = False,
    **measures: Column
) -> DataFrame:
    """Sum ``measures`` per bill and ``group_by`` into a total row (null ``material``) and a row per couponed article.

    ``purchases`` is already aggregated per article, with ``coupon_rows`` set where coupons apply, so the
    number of distinct articles bounds the rows per bill. One shuffle by bill serves this aggregation and
    a later join with the headers. Set ``is_bucketed`` to skip it when the input is bucketed by bill.
    """
    total_marker = lit(None).cast("bigint")
    material_keys = when(isnull("coupon_rows"), array(total_marker)).otherwise(
        array(total_marker, "material")
    )
    measure_cols = (measure.alias(name) for name, measure in measures.items())
    exploded = purchases.select(
        "billnum", *group_by, *measure_cols, explode(material_keys).alias("material")
    )
    partitioned = exploded if is_bucketed else exploded.repartition("billnum")
    return partitioned.groupBy("billnum", *group_by, "material").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def aggregate_with_coupon_numbers(
    bills: DataFrame, coupons: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the ``measures`` from ``aggregate_per_bill`` by ``keys`` and append rows for the bills' ``coupon_num`` values.

    One pass over the bills materializes the totals and the few couponed purchases. Only those purchases
    are joined to the coupon numbers, using a skew-aware join in case one purchase has many coupons.
    """
    is_total = isnull("material")
    sums = (F.sum(when(is_total, col(name))).alias(name) for name in measures)
    bill = when(~is_total, col("billnum")).alias("bill")
    aggregated = materialize(bills.groupBy(*keys, bill, "material").agg(*sums))
    join_keys = ["bill", "material"]
    coupon_purchases = disable_broadcast(aggregated.select(*keys, *join_keys))
    coupon_numbers = skew_aware_join(
        coupons.select(*join_keys, "coupon_num").dropna(), coupon_purchases, join_keys
    )
    return (
        aggregated.filter(is_total)
        .unionByName(coupon_numbers, allowMissingColumns=True)
        .drop(*join_keys)
    )


def resolve_bill_stores(stores: DataFrame, bills_head: DataFrame) -> DataFrame:
    """Return one ``plant`` per ``billnum``: the lowest listed store ID among the bill's headers."""
    valid_headers = filter_listed_stores(
        bills_head.filter("billnum IS NOT NULL"), stores
    )
    return valid_headers.groupBy("billnum").agg(F.min("plant").alias("plant"))


def with_store(df: DataFrame, stores: DataFrame, bills_head: DataFrame) -> DataFrame:
    """Add each bill's store by joining on ``billnum``, dropping rows without a store."""
    return skew_aware_join(df, resolve_bill_stores(stores, bills_head), ["billnum"])


def aggregate_store_bill_days(
    stores: DataFrame, bills_head: DataFrame, bills_item: DataFrame, *measures: Column
) -> DataFrame:
    """Return ``plant``, ``revenue``, ``goods_sold`` and any extra ``measures`` per bill and posting day.

    Lines are aggregated before the join, so even a very large bill contributes only one row per day.
    """
    dated_lines = bills_item.filter("calday IS NOT NULL")
    daily_totals = dated_lines.groupBy("billnum", "calday").agg(
        F.sum(gross()).alias("revenue"), F.sum("qty").alias("goods_sold"), *measures
    )
    return daily_totals.join(resolve_bill_stores(stores, bills_head), "billnum")


def filter_sold_lines(bills_item: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity (no returns) and a non-null article and date."""
    return bills_item.filter("qty > 0 AND material IS NOT NULL AND calday IS NOT NULL")
