"""Promotion analytics: revenue, discount cost and sales uplift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    date_diff,
    date_sub,
    desc_nulls_last,
    expr,
    when,
)

from tillhouse.functions.amounts import (
    gross,
    is_fixed_sum,
    zero_if_null,
    percent_of,
    safe_divide,
    sum_or_zero,
    truncated_discount_rate,
)
from tillhouse.operators.joins import skew_aware_join, semi_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.sales import (
    PURCHASE_KEY,
    get_lines_with_coupons,
    rename_bill_to_billnum,
    filter_sold_lines,
)
from tillhouse.schemas import EXACT_MONEY, MONEY

COMPARISON_DAYS = 28


def compute_promotion_performance(
    promos: DataFrame, promo_types: DataFrame, coupons: DataFrame, bills_item: DataFrame
) -> DataFrame:
    """Return terms, coupon and bill counts, revenue and cost for each code in ``promos`` or ``coupons``.

    Each line counts once per code, even if several coupons match it. ``report_cost`` truncates
    percentage discount rates as the store report does; ``exact_cost`` uses the exact rate. Duplicate
    codes in ``promos`` are deduplicated by keeping the row with the largest discount.
    """
    has_promo_code = "coupon_promo IS NOT NULL"
    largest_discount_first = [desc_nulls_last("discount"), asc_nulls_last("promo_type")]
    type_names = promo_types.groupBy("promo_type").agg(
        F.min("promo_txt").alias("promo_txt")
    )
    terms = top_n_per_group(
        promos.filter(has_promo_code), ["coupon_promo"], largest_discount_first, 1
    )
    terms = terms.join(type_names, "promo_type", "left")

    redemptions = rename_bill_to_billnum(coupons).filter(has_promo_code)
    coupon_counts = redemptions.groupBy("coupon_promo").agg(
        count_distinct("coupon_num").alias("coupons_used")
    )
    purchases = (
        get_lines_with_coupons(bills_item, coupons)
        .groupBy(*PURCHASE_KEY)
        .agg(count("*").alias("lines"), F.sum(gross()).alias("gross"))
    )
    sales = (
        redemptions.select(*PURCHASE_KEY, "coupon_promo")
        .distinct()
        .join(purchases, PURCHASE_KEY)
        .groupBy("coupon_promo")
        .agg(
            count_distinct("billnum").alias("bills"),
            F.sum("lines").alias("lines"),
            F.sum("gross").alias("revenue"),
        )
    )

    fixed_cost = when(
        is_fixed_sum(), col("discount").cast("decimal(10,0)") * col("lines")
    )
    return (
        terms.join(coupon_counts, "coupon_promo", "full")
        .join(sales, "coupon_promo", "left")
        .select(
            "coupon_promo",
            "promo_type",
            "promo_txt",
            "discount",
            zero_if_null("coupons_used").alias("coupons_used"),
            zero_if_null("bills").alias("bills"),
            col("revenue").cast(MONEY),
            fixed_cost.otherwise(truncated_discount_rate() * col("revenue"))
            .cast(MONEY)
            .alias("report_cost"),
            fixed_cost.otherwise(percent_of("discount", "revenue"))
            .cast(EXACT_MONEY)
            .alias("exact_cost"),
        )
    )


def infer_promotion_periods(
    promos: DataFrame, coupons: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of coupon sales for each code and article in ``promos``.

    Promotions have no start or end dates, so these are the best available estimate of when each one ran.
    """
    promo_key = ["coupon_promo", "material"]
    redemptions = semi_join(rename_bill_to_billnum(coupons), promos, promo_key)
    purchases = (
        get_lines_with_coupons(semi_join(lines, promos, ["material"]), coupons)
        .groupBy(*PURCHASE_KEY)
        .agg(F.min("calday").alias("first_day"), F.max("calday").alias("last_day"))
    )
    return (
        skew_aware_join(redemptions, purchases, PURCHASE_KEY)
        .groupBy(*promo_key)
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    )


def compute_promotion_uplifts(
    promos: DataFrame, coupons: DataFrame, bills_item: DataFrame
) -> DataFrame:
    """Compute each article's average daily units during its promotion, relative to the preceding four weeks."""
    lines = filter_sold_lines(bills_item)
    daily_units = (
        semi_join(lines, promos, ["material"])
        .groupBy("material", "calday")
        .agg(F.sum("qty").alias("units"))
    )
    periods = infer_promotion_periods(promos, coupons, lines)
    is_during_promo = expr("calday >= first_day")
    period_totals = (
        periods.join(daily_units, "material")
        .filter(
            col("calday").between(
                date_sub("first_day", COMPARISON_DAYS), col("last_day")
            )
        )
        .groupBy(*periods.columns)
        .agg(
            sum_or_zero(when(is_during_promo, col("units"))).alias("units_during"),
            sum_or_zero(when(~is_during_promo, col("units"))).alias("units_before"),
        )
    )
    promo_daily_avg = col("units_during") / (date_diff("last_day", "first_day") + 1)
    return period_totals.withColumn(
        "uplift", safe_divide(promo_daily_avg, col("units_before") / COMPARISON_DAYS)
    )
