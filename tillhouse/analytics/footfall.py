"""Weekly patterns, anomaly detection, gap detection and imputation for hourly door counter readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    desc,
    expr,
    getbit,
    inline,
    lead,
    lit,
    median,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    weekday,
    zip_with,
)

from tillhouse.functions.amounts import zero_if_null, safe_divide, sum_or_zero
from tillhouse.operators.footfall import (
    COUNTER_KEY,
    COUNTER_DAY_KEY,
    COUNTER_HOUR_KEY,
    OPENING_HOURS,
    has_hour,
    deduplicate_hourly_readings,
    hours_mask,
    is_opening_hour,
    opening_hours,
    filter_valid_readings,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import materialize

# A counter's hour of day is scored only if it has at least MIN_READINGS readings. Counts more than
# ANOMALY_THRESHOLD median absolute deviations (MAD, floored at 1) from the median are flagged.
MIN_READINGS = 4
ANOMALY_THRESHOLD = 6

FIT_ITERATIONS = 10

_OPENING_HOURS_MASK = sum(1 << hour for hour in OPENING_HOURS)


def compute_weekly_pattern(traffic: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate visitors by store, weekday (1 is Monday) and hour, with share of store traffic and a peak flag."""
    hourly_totals = (
        deduplicate_hourly_readings(traffic, stores)
        .groupBy(
            "plant", (weekday("traffic_date") + 1).alias("weekday_no"), "hour_of_day"
        )
        .agg(
            F.sum("quantity").alias("visitors"),
            count_distinct("traffic_date").alias("days"),
        )
    )
    store_window = Window.partitionBy("plant")
    return hourly_totals.withColumns(
        {
            "avg_visitors": safe_divide("visitors", "days"),
            "share": safe_divide("visitors", F.sum("visitors").over(store_window)),
            "is_peak": row_number().over(
                store_window.orderBy(desc("visitors"), "weekday_no", "hour_of_day")
            )
            == 1,
        }
    )


def detect_traffic_anomalies(traffic: DataFrame, stores: DataFrame) -> DataFrame:
    """Detect outlier readings per counter and hour of day using the median absolute deviation.

    Medians are exact. Each window partition has one reading per date, so its size is bounded by the date range.
    """
    counter_hour_window = Window.partitionBy(*COUNTER_KEY, "hour_of_day")
    return (
        deduplicate_hourly_readings(traffic, stores)
        .withColumns(
            {
                "readings": count("*").over(counter_hour_window),
                "usual": median("quantity").over(counter_hour_window),
            }
        )
        .filter(col("readings") >= MIN_READINGS)
        .withColumn(
            "spread", median(expr("abs(quantity - usual)")).over(counter_hour_window)
        )
        .withColumn("score", expr("(quantity - usual) / greatest(spread, 1)"))
        .filter(F.abs("score") > ANOMALY_THRESHOLD)
        .drop("readings")
    )


def find_reporting_gaps(traffic: DataFrame, stores: DataFrame) -> DataFrame:
    """Find consecutive opening hours with no reading, for each day from a counter's first reading to its last."""
    reported_days = (
        filter_valid_readings(traffic, stores)
        .groupBy(*COUNTER_DAY_KEY)
        .agg(hours_mask().alias("hours"))
    )
    next_report_date = lead("traffic_date").over(
        Window.partitionBy(*COUNTER_KEY).orderBy("traffic_date")
    )
    all_days = reported_days.withColumn(
        "until", coalesce(date_sub(next_report_date, 1), "traffic_date")
    ).select(
        *COUNTER_KEY,
        "hours",
        posexplode(sequence("traffic_date", "until")).alias(
            "days_silent", "traffic_date"
        ),
    )
    missing_masks = all_days.withColumn(
        "missing", expr(f"{_OPENING_HOURS_MASK} & ~if(days_silent = 0, hours, 0)")
    )

    def mask_to_hours(mask: str) -> Column:
        return F.filter(opening_hours(), lambda hour: has_hour(expr(mask), hour))

    # A gap starts at a missing hour whose predecessor isn't missing, and ends at one whose successor isn't.
    gap_starts = mask_to_hours("missing & ~shiftleft(missing, 1)").alias("first_hour")
    gap_ends = mask_to_hours("missing & ~shiftright(missing, 1)").alias("last_hour")
    gaps = missing_masks.filter("missing != 0").select(
        *COUNTER_DAY_KEY, inline(arrays_zip(gap_starts, gap_ends))
    )
    return gaps.withColumn("hours_missing", expr("last_hour - first_hour + 1"))


def _repeat_per_hour(value: float) -> Column:
    return array_repeat(lit(value), len(OPENING_HOURS))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _estimate_level(visitors: Column, hours: Column, weights: Column) -> Column:
    """Estimate the traffic level as visitors divided by the total weight of the observed hours."""
    observed_weights = F.filter(
        weights, lambda _, i: has_hour(hours, i + OPENING_HOURS[0])
    )
    return zero_if_null(safe_divide(visitors, _array_sum(observed_weights)))


def _make_fit_state(previous_weights: Column, weights: Column) -> Column:
    """Build the fit state, retaining the previous weights because the final levels are computed from them."""
    return struct(previous_weights.alias("earlier_weights"), weights.alias("weights"))


def _refit(fit: Column, _: Column) -> Column:
    """Run one alternating fit iteration on a store's ``patterns``: levels from weights, then weights from levels."""

    def estimate_pattern_level(pattern: Column) -> Column:
        return struct(
            pattern.hours.alias("hours"),
            _estimate_level(pattern.visitors, pattern.hours, fit.weights).alias(
                "level"
            ),
        )

    def add_level(sums: Column, pattern: Column) -> Column:
        return zip_with(
            sums,
            opening_hours(),
            lambda acc, hour: acc + pattern.level * getbit(pattern.hours, hour),
        )

    level_sums = aggregate(
        transform("patterns", estimate_pattern_level), _repeat_per_hour(0.0), add_level
    )
    weights = zip_with(
        "by_hour",
        level_sums,
        lambda visitors, level: zero_if_null(safe_divide(visitors, level)),
    )
    return _make_fit_state(fit.weights, weights)


def estimate_missing_hours(
    traffic: DataFrame, stores: DataFrame, iterations: int = FIT_ITERATIONS
) -> DataFrame:
    """Impute each missing opening hour as the counter's daily traffic level times the store's weight for that hour.

    Days with the same observed hours share a denominator, so the fit needs only their total visitors.
    Each store therefore reduces to at most 2^13 patterns regardless of the number of counters and
    days, and all iterations run on that single small row without another shuffle.
    """
    hour_columns = {f"at_{hour}": hour for hour in OPENING_HOURS}
    daily_traffic = materialize(
        deduplicate_hourly_readings(traffic, stores)
        .filter(is_opening_hour())
        .groupBy(*COUNTER_DAY_KEY)
        .agg(
            hours_mask().alias("hours"),
            F.sum("quantity").alias("visitors"),
            *(
                expr(f"sum(if(hour_of_day = {hour}, quantity, 0)) AS {name}")
                for name, hour in hour_columns.items()
            ),
        )
    )
    patterns = daily_traffic.groupBy("plant", "hours").agg(
        *(sum_or_zero(name).alias(name) for name in ("visitors", *hour_columns))
    )
    store_patterns = patterns.groupBy("plant").agg(
        sort_array(collect_list(struct("hours", "visitors"))).alias("patterns"),
        array(*map(F.sum, hour_columns)).alias("by_hour"),
    )
    initial_state = _make_fit_state(_repeat_per_hour(1.0), _repeat_per_hour(1.0))
    fit = aggregate(array_repeat(lit(0), iterations), initial_state, _refit)
    weights = materialize(store_patterns.select("plant", fit.alias("fit"))).select(
        "plant", "fit.*"
    )

    incomplete_days = skew_aware_join(
        daily_traffic.filter(col("hours") != _OPENING_HOURS_MASK), weights, ["plant"]
    )
    daily_levels = incomplete_days.withColumn(
        "level", _estimate_level(col("visitors"), col("hours"), col("earlier_weights"))
    )
    hourly_weights = daily_levels.select(
        "*", posexplode("weights").alias("place", "weight")
    )
    return (
        hourly_weights.withColumn("hour_of_day", col("place") + OPENING_HOURS[0])
        .filter(~has_hour("hours", col("hour_of_day")))
        .select(*COUNTER_HOUR_KEY, expr("level * weight").alias("estimate"))
    )
