"""Run each streaming job over a folder of source tables until it has caught up, and return its result.

When called again with the same ``warehouse``, a job resumes and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.dataset import Dataset
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.counter_feed import CounterSessions, FeedIngest, HourlyTraffic
from tillhouse.streaming.coupons import CouponReuse
from tillhouse.streaming.run_log import ErrorBursts
from tillhouse.streaming.sales import BillMatching, DailyRevenue, LiveConversion


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the deduplicated counter messages, each with its validation result and delay."""
    return FeedIngest.on(Dataset(spark, data_dir), warehouse).catch_up()


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return hourly footfall per store, based on each counter's latest messages."""
    return HourlyTraffic.on(Dataset(spark, data_dir), warehouse).catch_up()


def stream_counter_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each counter's online sessions, with the inactivity gap before each session."""
    return CounterSessions.on(Dataset(spark, data_dir), warehouse).catch_up()


def stream_store_daily_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return daily line counts, revenue, units and returns per store."""
    return DailyRevenue.on(Dataset(spark, data_dir), warehouse).catch_up()


def stream_bill_matching(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each dated bill line left-joined to every header that matches within the time limit."""
    return BillMatching.on(Dataset(spark, data_dir), warehouse).catch_up()


def stream_live_conversion(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return daily bills, visitors and conversion rate per store."""
    return LiveConversion.on(Dataset(spark, data_dir), warehouse).catch_up()


def stream_coupon_reuse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the coupon numbers redeemed on more than one bill."""
    return CouponReuse.on(Dataset(spark, data_dir), warehouse).catch_up()


def stream_error_bursts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the one-hour sliding windows in which a job logged three or more errors."""
    return ErrorBursts.on(Dataset(spark, data_dir), warehouse).catch_up()
