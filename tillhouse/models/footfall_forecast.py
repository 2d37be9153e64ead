"""Hourly footfall forecasts for every door counter, backtested on its most recent dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    lit,
    weekday,
    when,
)

from tillhouse.functions.amounts import zero_if_null, safe_divide
from tillhouse.operators.footfall import (
    COUNTER_KEY,
    COUNTER_HOUR_KEY,
    deduplicate_hourly_readings,
)
from tillhouse.storage.scratch import materialize, materialize_all

HELD_OUT_DATES = 2
MIN_DATES = 4

# Weight, in visitors, of the chain-wide seasonal factor as a prior for each store's factor.
PRIOR_VISITORS = {"hour_of_day": 5, "weekday": 100}


def _compute_seasonal_factors(readings: DataFrame, season_col: str) -> DataFrame:
    """Compute the smoothed ratio of observed counts to their counters' means, per store and ``season_col`` value."""
    totals = readings.groupBy("plant", season_col).agg(
        zero_if_null(F.sum("learnt")).alias("seen"),
        zero_if_null(F.sum(when(~col("held_out"), col("baseline")))).alias("expected"),
    )
    chain_window = Window.partitionBy(season_col)
    chain_factor = coalesce(
        safe_divide(
            F.sum("seen").over(chain_window), F.sum("expected").over(chain_window)
        ),
        lit(1.0),
    )
    prior_weight = PRIOR_VISITORS[season_col]
    factor = (col("seen") + prior_weight * chain_factor) / (
        col("expected") + prior_weight
    )
    return totals.select("plant", season_col, factor.alias(f"{season_col}_factor"))


def forecast_hourly_footfall(traffic: DataFrame, stores: DataFrame) -> DataFrame:
    """Predict each counter's readings on its last two dates from the earlier ones.

    The forecast is the counter's level times its store's hour and weekday factors; the baseline
    is the counter's mean. A counter has at most one reading per hour, so window partitions
    grow only with the date range.
    """
    counter_window = Window.partitionBy(*COUNTER_KEY)
    date_rank = dense_rank().over(counter_window.orderBy(desc("traffic_date")))

    def mask_held_out(value: Column) -> Column:
        return when(~col("held_out"), value)

    readings = materialize(
        deduplicate_hourly_readings(traffic, stores)
        .withColumns({"date_rank": date_rank, "weekday": weekday("traffic_date")})
        .withColumns(
            {
                "dates": F.max("date_rank").over(counter_window),
                "held_out": col("date_rank") <= HELD_OUT_DATES,
            }
        )
        .filter(col("dates") >= MIN_DATES)
        .withColumn(
            "baseline", avg(mask_held_out(col("quantity"))).over(counter_window)
        )
        .withColumn("learnt", mask_held_out(col("quantity")))
    )
    factors = materialize_all(
        **{
            season_col: _compute_seasonal_factors(readings, season_col)
            for season_col in PRIOR_VISITORS
        }
    )
    for season_col, factor in factors.items():
        readings = readings.join(factor, ["plant", season_col])

    seasonality = expr("hour_of_day_factor * weekday_factor")
    level = zero_if_null(
        safe_divide(F.sum("learnt"), F.sum(mask_held_out(seasonality)))
    )
    levels = readings.groupBy(*COUNTER_KEY).agg(level.alias("level"))
    forecast = F.round(col("level") * seasonality, 4).alias("forecast")
    held_out = readings.filter("held_out").join(levels, COUNTER_KEY)
    return held_out.select(
        *COUNTER_HOUR_KEY, col("quantity").alias("actual"), "baseline", forecast
    )
