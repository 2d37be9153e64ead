"""A streaming job that monitors job log calls for error bursts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from tillhouse.plans.audit_log import filter_valid_calls
from tillhouse.schemas import BIGINT, LOG_CALLS, TEXT, TIMESTAMP, TableSpec
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import IncrementalTable, StreamJob

ERROR_BURSTS = TableSpec(
    "error_bursts",
    {
        "log_location": TEXT,
        "window_start": TIMESTAMP,
        "errors": BIGINT,
        "calls": BIGINT,
        "first_error_at": TIMESTAMP,
    },
)


class ErrorBursts(StreamJob):
    """Report each one-hour window, sliding every 15 minutes, in which a job logs at least ``min_errors`` errors."""

    name = "error_bursts"
    streamed = (LOG_CALLS,)
    has_state = True

    def __init__(self, warehouse: Warehouse, calls: DataFrame, min_errors: int = 3):
        super().__init__(warehouse)
        self._calls = calls
        self._min_errors = min_errors
        self._bursts = IncrementalTable.of_latest(
            warehouse, ERROR_BURSTS, ["log_location", "window_start"]
        )

    def updates(self) -> DataFrame:
        window_stats = (
            filter_valid_calls(self._calls)
            .groupBy("log_location", window("called_at", "1 hour", "15 minutes"))
            .agg(
                count_if("is_error").alias("errors"),
                count("*").alias("calls"),
                F.min(when(col("is_error"), col("called_at"))).alias("first_error_at"),
            )
        )
        return window_stats.filter(col("errors") >= self._min_errors).withColumn(
            "window_start", col("window.start")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._bursts.update(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._bursts.read()
