"""Streaming jobs over the door counters' message feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lag

from tillhouse.functions.dates import seconds_between
from tillhouse.operators.footfall import (
    COUNTER_KEY,
    COUNTER_HOUR_KEY,
    validate_messages,
    get_latest_messages,
    usable_messages,
)
from tillhouse.operators.joins import filter_to_key_range
from tillhouse.schemas import (
    BIGINT,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    TRAFFIC_FEED,
    TableSpec,
)
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import IncrementalTable, StreamJob

_COUNTER_COLUMNS = dict.fromkeys(COUNTER_KEY, TEXT)
_HOUR_COLUMNS = {"traffic_date": DATE, "hour_of_day": INT}

FEED_MESSAGES = TableSpec(
    "feed_messages",
    {
        "message_id": BIGINT,
        **_COUNTER_COLUMNS,
        "reading_at": TIMESTAMP,
        "quantity": INT,
        "verdict": TEXT,
        "delay_seconds": BIGINT,
    },
)
FEED_QUARANTINE = FEED_MESSAGES.companion("quarantine")

COUNTER_HOURLY_TRAFFIC = TableSpec(
    "counter_hours",
    {**_COUNTER_COLUMNS, **_HOUR_COLUMNS, "quantity": INT, "sent_at": TIMESTAMP},
)
STORE_HOURLY_TRAFFIC = TableSpec(
    "hourly_traffic",
    {
        "plant": TEXT,
        **_HOUR_COLUMNS,
        "visitors": BIGINT,
        "counters": BIGINT,
        "last_sent_at": TIMESTAMP,
    },
)

COUNTER_HEARTBEATS = TableSpec(
    "counter_signs",
    {
        "message_id": BIGINT,
        **_COUNTER_COLUMNS,
        "sent_at": TIMESTAMP,
        "batch_id": BIGINT,
    },
)
COUNTER_SESSIONS = TableSpec(
    "counter_sessions",
    {
        **_COUNTER_COLUMNS,
        "first_sent_at": TIMESTAMP,
        "last_sent_at": TIMESTAMP,
        "messages": BIGINT,
    },
)
SESSION_GAP_SECONDS = 90 * 60


def _deduplicate_messages(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Deduplicate the batch and drop messages that are already stored."""
    seen_df = filter_to_key_range(stored_df, batch_df, "message_id")
    return batch_df.distinct().join(seen_df, "message_id", "left_anti")


class FeedIngest(StreamJob):
    """Ingest each message exactly once, even if duplicated or late, with its validation result and delay.

    Valid messages go to the main table and the rest to a quarantine table. The delay is measured from
    the end of the hour that the message reports.
    """

    name = "feed_ingest"
    streamed = (TRAFFIC_FEED,)

    def __init__(self, warehouse: Warehouse, feed: DataFrame):
        super().__init__(warehouse)
        self._feed = feed

    def updates(self) -> DataFrame:
        delay = floor(
            seconds_between(expr("reading_at + INTERVAL 1 HOUR"), col("sent_at"))
        )
        return (
            validate_messages(self._feed)
            .withColumn("delay_seconds", delay)
            .select(*FEED_MESSAGES.columns)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(_deduplicate_messages(batch_df, self.result()))
        self.append(FEED_MESSAGES, new_df.filter("verdict = 'ok'"), batch_id)
        self.append(FEED_QUARANTINE, new_df.filter("verdict != 'ok'"), batch_id)

    def result(self) -> DataFrame:
        return self.warehouse.read(FEED_MESSAGES).unionByName(
            self.warehouse.read(FEED_QUARANTINE)
        )


class HourlyTraffic(StreamJob):
    """Maintain hourly footfall per store, using each counter's latest message for each hour."""

    name = "hourly_traffic"
    streamed = (TRAFFIC_FEED,)
    has_state = True
    _STORE_HOUR = ("plant", *_HOUR_COLUMNS)

    def __init__(self, warehouse: Warehouse, feed: DataFrame):
        super().__init__(warehouse)
        self._feed = feed
        self._counter_hours = IncrementalTable.of_latest(
            warehouse, COUNTER_HOURLY_TRAFFIC, COUNTER_HOUR_KEY
        )
        self._store_hours = IncrementalTable.of_latest(
            warehouse, STORE_HOURLY_TRAFFIC, self._STORE_HOUR
        )

    def updates(self) -> DataFrame:
        return get_latest_messages(usable_messages(self._feed), COUNTER_HOUR_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counter_hours.update(batch_df, batch_id)
        affected_df = filter_to_key_range(
            self._counter_hours.read(), batch_df, "traffic_date"
        )
        affected_df = affected_df.join(batch_df, list(self._STORE_HOUR), "left_semi")
        hourly_totals = affected_df.groupBy(*self._STORE_HOUR).agg(
            F.sum("quantity").alias("visitors"),
            count("*").alias("counters"),
            F.max("sent_at").alias("last_sent_at"),
        )
        self._store_hours.update(hourly_totals, batch_id)

    def result(self) -> DataFrame:
        return self._store_hours.read()


def _merge_sessions(spans: DataFrame, *group_keys: str) -> DataFrame:
    return spans.groupBy(*COUNTER_KEY, *group_keys).agg(
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("messages").alias("messages"),
    )


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Sessionize each counter's message spans by merging those at most ``SESSION_GAP_SECONDS`` apart.

    Spans that start in the same gap-sized tumbling window always belong to one session. Pre-aggregating
    them leaves at most 16 rows per counter and day, regardless of message volume.
    """
    start_seconds = seconds_between(
        expr("TIMESTAMP_NTZ '2000-01-01'"), col("first_sent_at")
    )
    slots = _merge_sessions(
        spans.withColumn("slot", floor(start_seconds / SESSION_GAP_SECONDS)), "slot"
    )
    window = Window.partitionBy(*COUNTER_KEY).orderBy("first_sent_at")
    previous_end = F.max("last_sent_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        seconds_between(previous_end, col("first_sent_at")) > SESSION_GAP_SECONDS
    )
    numbered_df = slots.withColumn("is_new", is_new_session).withColumn(
        "session_no", count_if("is_new").over(window)
    )
    return _merge_sessions(numbered_df, "session_no").drop("session_no")


class CounterSessions(StreamJob):
    """Track when each counter is online. Any message counts as a heartbeat, and a late one may merge two sessions."""

    name = "counter_sessions"
    streamed = (TRAFFIC_FEED,)

    def __init__(self, warehouse: Warehouse, feed: DataFrame):
        super().__init__(warehouse)
        self._feed = feed
        self._signs = warehouse.table(COUNTER_HEARTBEATS)
        self._sessions = IncrementalTable(warehouse, COUNTER_SESSIONS, merge_sessions)

    def updates(self) -> DataFrame:
        return self._feed.dropna(subset=COUNTER_KEY).select(
            "message_id", *COUNTER_KEY, "sent_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append(
            COUNTER_HEARTBEATS,
            _deduplicate_messages(batch_df, self._signs.read()),
            batch_id,
        )
        heartbeats = self._signs.read().filter(col("batch_id") == batch_id)
        spans = heartbeats.selectExpr(
            *COUNTER_KEY,
            "sent_at AS first_sent_at",
            "sent_at AS last_sent_at",
            "1 AS messages"
        )
        self._sessions.update(merge_sessions(spans), batch_id)

    def result(self) -> DataFrame:
        previous_end = lag("last_sent_at").over(
            Window.partitionBy(*COUNTER_KEY).orderBy("first_sent_at")
        )
        gap_seconds = seconds_between(previous_end, col("first_sent_at")).cast("double")
        return self._sessions.read().withColumn("silence_seconds", gap_seconds)
