"""Article analytics from bill lines: ABC classification, price history and price elasticity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lit,
    log,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    struct,
    trunc,
    when,
)

from tillhouse.functions.amounts import gross, safe_divide
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.sales import filter_sold_lines
from tillhouse.schemas import MONEY
from tillhouse.storage.scratch import materialize_with_metrics

# An article is in class A or B if the cumulative revenue share of higher-ranked articles is below this percentage.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

# Minimums for an elasticity estimate: weeks with sales, and highest weekly price as a percentage of the lowest.
MIN_WEEKS = 8
MIN_PRICE_SPREAD_PERCENT = 105
_EPSILON = 1e-9


def compute_abc_classes(bills_item: DataFrame) -> DataFrame:
    """Rank articles with positive revenue and compute their cumulative revenue share and ABC class."""
    revenues = bills_item.groupBy("material").agg(
        F.sum(gross()).cast(MONEY).alias("revenue")
    )
    positive_revenues, metrics = materialize_with_metrics(
        revenues.filter("material IS NOT NULL AND revenue > 0"),
        chain_revenue=F.sum("revenue"),
    )
    chain_revenue = lit(metrics["chain_revenue"]).cast(MONEY)
    ranked = with_running_totals(
        positive_revenues,
        [desc("revenue"), "material"],
        place=lit(1),
        so_far=col("revenue"),
    )
    preceding_revenue_x100 = expr("(so_far - revenue) * 100")
    abc_class = (
        when(preceding_revenue_x100 < chain_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue_x100 < chain_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    share = safe_divide("so_far", chain_revenue).alias("cumulative_share")
    return ranked.select(
        "material", "revenue", "place", share, abc_class.alias("abc_class")
    )


def get_priced_lines(bills_item: DataFrame) -> DataFrame:
    return (
        filter_sold_lines(bills_item).withColumn("gross", gross()).filter("gross > 0")
    )


def compute_price_periods(bills_item: DataFrame) -> DataFrame:
    """Group each article's consecutive selling days at the same shelf price into periods.

    The daily price is the most frequent unit price across that day's lines, with ties going to the
    highest. Lines are aggregated to one row per article and day before periods are detected, so
    best sellers do not skew the window partitions.
    """
    unit_price = F.round(expr("gross / qty"), 2).cast("decimal(18,2)").alias("price")
    daily_prices = (
        get_priced_lines(bills_item)
        .groupBy("material", "calday", unit_price)
        .agg(count("*").alias("lines"), F.sum("qty").alias("units"))
        .groupBy("material", "calday")
        .agg(
            F.max(struct("lines", "price"))["price"].cast(MONEY).alias("price"),
            F.sum("units").alias("units"),
        )
    )
    article_window = Window.partitionBy("material").orderBy("calday")
    price_changed = ~col("price").eqNullSafe(col("price_before"))
    with_period_ids = daily_prices.withColumn(
        "price_before", lag("price").over(article_window)
    ).withColumn("run_no", count_if(price_changed).over(article_window))
    periods = with_period_ids.groupBy("material", "run_no").agg(
        F.min("calday").alias("first_day"),
        F.max("calday").alias("last_day"),
        F.max("price").alias("price"),
        count("*").alias("selling_days"),
        F.sum("units").alias("units"),
        F.max(when(price_changed, col("price_before"))).alias("previous_price"),
    )
    return periods.drop("run_no")


def compute_price_elasticities(bills_item: DataFrame) -> DataFrame:
    """Fit an OLS regression of log units on log price for each article with enough weeks and price variation."""
    weekly_sales = (
        get_priced_lines(bills_item)
        .groupBy("material", trunc("calday", "week"))
        .agg(F.sum("qty").alias("units"), F.sum("gross").alias("gross"))
        .withColumn("price", safe_divide("gross", "units"))
    )
    log_units = log("units")
    log_price = log("price")
    fits = weekly_sales.groupBy("material").agg(
        count("*").alias("weeks"),
        regr_slope(log_units, log_price).alias("elasticity"),
        regr_intercept(log_units, log_price).alias("intercept"),
        max_by(struct("gross", "units"), "price").alias("dearest"),
        min_by(struct("gross", "units"), "price").alias("cheapest"),
    )
    # Cross-multiply so floating-point error cannot exclude a spread exactly at the threshold.
    has_min_spread = f"100 * dearest.gross * cheapest.units >= {MIN_PRICE_SPREAD_PERCENT} * cheapest.gross * dearest.units"

    def zero_if_negligible(name: str) -> Column:
        return when(F.abs(name) < _EPSILON, 0.0).otherwise(col(name)).alias(name)

    valid_fits = fits.filter(f"weeks >= {MIN_WEEKS} AND {has_min_spread}")
    return valid_fits.select(
        "material",
        "weeks",
        zero_if_negligible("elasticity"),
        zero_if_negligible("intercept"),
    )
