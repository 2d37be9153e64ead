"""Measure how much promotion reloads have restated the discounts of prior months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, when

from tillhouse.functions.amounts import (
    gross,
    is_fixed_sum,
    sum_money,
    sum_or_zero,
    truncated_discount_rate,
)
from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sales import PURCHASE_KEY, rename_bill_to_billnum
from tillhouse.schemas import MONEY


def restate_discounts(
    versions: DataFrame, coupons: DataFrame, bills_item: DataFrame
) -> DataFrame:
    """Compare discounts under point-in-time terms and current terms, by month and promo code.

    A line item with a non-null date and gross amount counts as one redemption per distinct promo code
    among its coupons. Discounts are calculated as in the store report, and are 0 if no version matches.
    Redemptions are pre-aggregated by code and day before the join to ``versions``, the output of
    ``compute_promo_versions``, which has only a few rows per code.
    """
    lines = bills_item.filter(isnotnull("calday") & gross().isNotNull())
    purchases = lines.groupBy(*PURCHASE_KEY, "calday").agg(
        count("*").alias("lines"), F.sum(gross()).alias("gross")
    )
    promo_codes = (
        rename_bill_to_billnum(coupons)
        .select(*PURCHASE_KEY, "coupon_promo")
        .dropna()
        .distinct()
    )
    daily_redemptions = skew_aware_join(promo_codes, purchases, PURCHASE_KEY).groupBy(
        "coupon_promo", "calday"
    )
    daily_redemptions = daily_redemptions.agg(
        F.sum("lines").alias("lines"), F.sum("gross").alias("gross")
    )

    valid_on_sale_date = (
        "calday >= valid_from AND (valid_to IS NULL OR calday < valid_to)"
    )
    join_condition = expr(
        f"coupon_promo = listed_code AND if(is_now, valid_to IS NULL, {valid_on_sale_date})"
    )
    joined_df = daily_redemptions.selectExpr(
        "*", "explode(array(false, true)) AS is_now"
    ).join(
        versions.withColumnRenamed("coupon_promo", "listed_code"),
        join_condition,
        "left",
    )
    fixed_discount = col("discount").cast(MONEY) * col("lines")
    percent_discount = truncated_discount_rate() * col("gross")
    discount_amount = when(is_fixed_sum(), fixed_discount).otherwise(percent_discount)
    scenarios: dict[str, Column] = {"then": ~col("is_now"), "now": col("is_now")}
    unmatched_lines = when(isnull("listed_code"), col("lines"))
    monthly_totals = joined_df.groupBy(
        month_start("calday").alias("sale_month"), "coupon_promo"
    ).agg(
        sum_or_zero(when(col("is_now"), col("lines"))).alias("redemptions"),
        *(
            sum_or_zero(when(condition, unmatched_lines)).alias(f"unlisted_{suffix}")
            for suffix, condition in scenarios.items()
        ),
        *(
            sum_money(when(condition, discount_amount)).alias(f"discount_{suffix}")
            for suffix, condition in scenarios.items()
        ),
    )
    return monthly_totals.withColumn(
        "restated", expr("discount_now - discount_then").cast(MONEY)
    )
