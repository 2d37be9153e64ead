"""Bill totals mart, with one row per bill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillhouse.functions.amounts import gross, zero_if_null
from tillhouse.operators.sales import rename_bill_to_billnum
from tillhouse.schemas import MONEY


def build_bill_totals(
    bills_head: DataFrame, bills_item: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Return the store, day, totals, coupon count and till difference for each bill with a header or line item."""
    has_billnum = "billnum IS NOT NULL"
    headers = (
        bills_head.filter(has_billnum)
        .groupBy("billnum")
        .agg(F.min("plant").alias("plant"), F.min("calday").alias("sale_day"))
    )
    line_totals = (
        bills_item.filter(has_billnum)
        .groupBy("billnum")
        .agg(
            count("*").alias("line_rows"),
            count_distinct("material").alias("materials"),
            F.sum("qty").alias("goods_sold"),
            F.sum(gross()).cast(MONEY).alias("gross"),
            F.sum(col("rpa_sat") - gross()).cast(MONEY).alias("till_difference"),
        )
    )
    coupon_counts = (
        rename_bill_to_billnum(coupons)
        .groupBy("billnum")
        .agg(count_distinct("coupon_num").alias("coupons_used"))
    )
    metrics = [
        zero_if_null(name).alias(name)
        for name in (*line_totals.columns[1:], "coupons_used")
    ]
    return (
        headers.join(line_totals, "billnum", "full")
        .join(coupon_counts, "billnum", "left")
        .select(*headers.columns, *metrics)
    )
