"""Two-week forecasts of store revenue and article demand, reported with actuals and a naive baseline.

Both models are weighted sums, so one aggregation fits every store or article at once. Forecasts are
rounded to hide floating-point differences caused by the summation order across tasks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, explode, lit, sequence, when

from tillhouse.functions.amounts import zero_if_null, safe_divide, sum_or_zero
from tillhouse.operators.sales import filter_sold_lines, aggregate_store_bill_days
from tillhouse.schemas import MONEY
from tillhouse.storage.scratch import materialize

HORIZON_DAYS = 14
BASELINE_DAYS = 28

# Exponential decay half-life, in days, for a store's revenue level.
LEVEL_HALF_LIFE = 42
# Weight, in bills, of the chain-wide weekday distribution as a prior for each store.
WEEKDAY_PRIOR_BILLS = 400

# Exponential decay half-lives, in days, for an article's long-run and recent sales rates.
LONG_RUN_HALF_LIFE = 364
RECENT_HALF_LIFE = 14
# The two rates are weighted equally for an article that sells this many units in two weeks.
CREDIBILITY_UNITS = 40


def _age_in_days(last_known: date) -> Column:
    """Return the number of days from ``calday`` to ``last_known``: 0 on that date, negative after it."""
    return date_diff(lit(last_known), "calday").alias("age")


def _decay_weight(half_life: int) -> Column:
    return F.pow(0.5, col("age") / half_life)


def _total_decay_weight(num_days: Column, half_life: int) -> Column:
    """Return the total decay weight of the last ``num_days`` days, including those without sales."""
    return (1 - F.pow(0.5, num_days / half_life)) / (1 - 0.5 ** (1 / half_life))


def _sum_in_age_range(min_age: int, max_age: int, column: str) -> Column:
    return sum_or_zero(when(col("age").between(min_age, max_age), col(column)))


def _chain_weekday_shares(daily_sales: DataFrame) -> Column:
    """Return the smoothed chain-wide share of bills per weekday, as a literal array from Monday to Sunday."""
    bill_counts = dict(daily_sales.groupBy("weekday").sum("bills").collect())
    return lit(
        [
            (bill_counts.get(weekday, 0) + 1) / (sum(bill_counts.values()) + 7)
            for weekday in range(7)
        ]
    )


def forecast_store_revenue(
    stores: DataFrame, bills_head: DataFrame, bills_item: DataFrame, last_known: date
) -> DataFrame:
    """Forecast each store's daily revenue for the 14 days after ``last_known``, training on lines up to that date.

    The forecast is the store's smoothed daily revenue times a weekday factor. The factor uses bill
    counts, which are robust to outlier bills, and shrinks toward the chain's factor for stores with few bills.
    The baseline is the mean revenue on the same weekday over the last four weeks.
    """
    daily_sales = materialize(
        aggregate_store_bill_days(stores, bills_head, bills_item)
        .groupBy("plant", "calday")
        .agg(sum_or_zero("revenue").alias("revenue"), count("*").alias("bills"))
        .select("*", _age_in_days(last_known), F.weekday("calday").alias("weekday"))
    )
    training = daily_sales.filter("age >= 0")
    level = F.sum(
        col("revenue") * _decay_weight(LEVEL_HALF_LIFE)
    ) / _total_decay_weight(F.max("age") + 1, LEVEL_HALF_LIFE)
    levels = training.groupBy("plant").agg(
        level.alias("level"), F.sum("bills").alias("store_bills")
    )
    weekday_stats = training.groupBy("plant", "weekday").agg(
        F.sum("bills").alias("weekday_bills"),
        (
            _sum_in_age_range(0, BASELINE_DAYS - 1, "revenue").cast("double")
            / (BASELINE_DAYS // 7)
        ).alias("baseline"),
    )

    horizon = sequence(
        lit(last_known + timedelta(days=1)),
        lit(last_known + timedelta(days=HORIZON_DAYS)),
    )
    prior_bills = _chain_weekday_shares(training)[col("weekday")] * WEEKDAY_PRIOR_BILLS
    weekday_share = (zero_if_null("weekday_bills") + prior_bills) / (
        col("store_bills") + WEEKDAY_PRIOR_BILLS
    )
    return (
        levels.withColumn("calday", explode(horizon))
        .withColumn("weekday", F.weekday("calday"))
        .join(weekday_stats, ["plant", "weekday"], "left")
        .join(
            daily_sales.select("plant", "calday", "revenue"),
            ["plant", "calday"],
            "left",
        )
        .select(
            "plant",
            col("calday").alias("forecast_day"),
            zero_if_null("revenue").cast(MONEY).alias("actual"),
            zero_if_null("baseline").alias("baseline"),
            F.round(col("level") * 7 * weekday_share, 2).alias("forecast"),
        )
    )


def forecast_article_demand(bills_item: DataFrame, last_known: date) -> DataFrame:
    """Forecast each article's units over the 14 days after ``last_known``, training on lines up to that date.

    The forecast blends a recent and a long-run daily rate. Fast sellers are weighted toward the recent rate,
    which reflects current prices and promotions; for slow sellers that rate is mostly noise, so the
    long-run rate dominates. The baseline is half the units sold in the last four weeks.
    """
    lines = filter_sold_lines(bills_item).select(
        "material", "qty", _age_in_days(last_known)
    )
    decay_weights = {
        "long_run": _decay_weight(LONG_RUN_HALF_LIFE),
        "recent": _decay_weight(RECENT_HALF_LIFE),
    }
    trading_days = lines.filter("age >= 0").select("age").distinct()
    total_weights = trading_days.agg(
        *(F.sum(weight).alias(name) for name, weight in decay_weights.items())
    ).first()
    training_units = when(col("age") >= 0, col("qty"))
    articles = lines.groupBy("material").agg(
        F.max("age").alias("first_sold"),
        _sum_in_age_range(-HORIZON_DAYS, -1, "qty").alias("actual"),
        (
            _sum_in_age_range(0, BASELINE_DAYS - 1, "qty")
            * (HORIZON_DAYS / BASELINE_DAYS)
        ).alias("baseline"),
        *(
            sum_or_zero(training_units * weight).alias(name)
            for name, weight in decay_weights.items()
        ),
    )
    long_run, recent = (
        zero_if_null(safe_divide(name, lit(total_weights[name]))) * HORIZON_DAYS
        for name in decay_weights
    )
    credibility = recent / (recent + CREDIBILITY_UNITS)
    forecast = F.round(credibility * recent + (1 - credibility) * long_run, 4)
    return articles.filter("first_sold >= 0").select(
        "material", "actual", "baseline", forecast.alias("forecast")
    )
