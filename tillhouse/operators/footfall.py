"""Validation and deduplication of hourly readings from the door counter table and feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, getbit, isnull, lit, sequence, struct, when

from tillhouse.functions.dates import (
    ISO_FORMAT,
    combine_date_time,
    parse_hour,
    parse_date,
)
from tillhouse.operators.grouping import aggregate_in_balanced_partitions
from tillhouse.operators.sales import filter_listed_stores

COUNTER_KEY = ["plant", "frame_id"]
COUNTER_DAY_KEY = [*COUNTER_KEY, "traffic_date"]
COUNTER_HOUR_KEY = [*COUNTER_DAY_KEY, "hour_of_day"]

# Counters are expected to report the hours that start from 09:00 to 21:00.
OPENING_HOURS = range(9, 22)


def opening_hours() -> Column:
    return sequence(lit(OPENING_HOURS[0]), lit(OPENING_HOURS[-1]))


def is_opening_hour() -> Column:
    return col("hour_of_day").between(OPENING_HOURS[0], OPENING_HOURS[-1])


def hours_mask() -> Column:
    """Aggregate a group's ``hour_of_day`` values into a bitmask where bit h represents hour h."""
    return expr("bit_or(shiftleft(1, hour_of_day))")


def has_hour(mask: Column | str, hour: Column) -> Column:
    return getbit(mask, hour) == 1


def _parse_readings(traffic: DataFrame) -> DataFrame:
    parsed = traffic.withColumn("hour_of_day", parse_hour("traffic_time"))
    return parsed.filter("quantity >= 0").dropna(subset=COUNTER_HOUR_KEY)


def filter_valid_readings(traffic: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep readings from listed stores with a counter ID and a valid date, time and count, adding ``hour_of_day``."""
    return filter_listed_stores(_parse_readings(traffic), stores)


def deduplicate_hourly_readings(traffic: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the maximum valid ``quantity`` per counter, date and hour."""

    def aggregate_hourly_max(df: DataFrame) -> DataFrame:
        return (
            _parse_readings(df)
            .groupBy(*COUNTER_HOUR_KEY)
            .agg(F.max("quantity").alias("quantity"))
        )

    # Partition by counter and day so that later daily aggregation needs no second shuffle.
    return filter_listed_stores(
        aggregate_in_balanced_partitions(
            traffic, COUNTER_DAY_KEY, aggregate_hourly_max
        ),
        stores,
    )


def validate_messages(feed: DataFrame) -> DataFrame:
    """Add ``reading_at`` and a ``verdict`` to feed messages: no_counter, bad_time, bad_quantity or ok."""
    with_date = feed.withColumn("reading_day", parse_date("traffic_date", ISO_FORMAT))
    with_timestamp = with_date.withColumn(
        "reading_at", combine_date_time(col("reading_day"), "traffic_time")
    )
    validation_status = (
        when(isnull("plant") | isnull("frame_id"), "no_counter")
        .when(isnull("reading_at"), "bad_time")
        .when(col("quantity") >= 0, "ok")
        .otherwise("bad_quantity")
    )
    return with_timestamp.withColumn("verdict", validation_status).drop("reading_day")


def usable_messages(feed: DataFrame) -> DataFrame:
    """Return the messages that would pass validation, with ``traffic_date`` parsed and ``hour_of_day`` added."""
    parsed = feed.withColumns(
        {
            "traffic_date": parse_date("traffic_date", ISO_FORMAT),
            "hour_of_day": parse_hour("traffic_time"),
        }
    )
    return parsed.filter("quantity >= 0").dropna(subset=COUNTER_HOUR_KEY)


def get_latest_messages(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest message per key by ``sent_at``, breaking ties by the highest ``message_id``."""
    latest = F.max(struct("sent_at", "message_id", "quantity")).alias("latest")
    return messages.groupBy(*keys).agg(latest).select(*keys, "latest.*")
