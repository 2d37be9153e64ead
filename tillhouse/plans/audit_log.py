"""Sequentially numbered audit log for warehouse jobs, and sessionization of its entries into job runs."""

from __future__ import annotations

import logging
import random
import threading
import time
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_user,
    desc,
    expr,
    isnotnull,
    lit,
    localtimestamp,
    lower,
    min_by,
    regexp_extract,
    upper,
    when,
)

from tillhouse.functions.dates import seconds_between
from tillhouse.operators.ordering import with_running_totals
from tillhouse.schemas import BIGINT, BOOLEAN, LOG_CALLS, TEXT, TIMESTAMP, TableSpec
from tillhouse.storage.filesystem import glob_paths, touch
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOGS = TableSpec(
    "logs",
    {
        "log_id": BIGINT,
        "log_timestamp": TIMESTAMP,
        "log_type": TEXT,
        "log_msg": TEXT,
        "log_location": TEXT,
        "is_error": BOOLEAN,
        "log_user": TEXT,
    },
)
REJECTED_CALLS = LOG_CALLS.companion("refused")

# Valid log types, and the default text for an entry without a message.
LOG_TYPES = ("ERROR", "INFO")
DEFAULT_MESSAGE = "empty"

# Serializes log ID reservation within a process, so its threads don't conflict and leave gaps.
_numbering = threading.Lock()


class AppendResult(NamedTuple):
    accepted: int
    refused: int


def _has_valid_log_type() -> Column:
    return upper("log_type").isin(*LOG_TYPES).eqNullSafe(True)


def filter_valid_calls(calls: DataFrame) -> DataFrame:
    """Keep calls with a valid type, uppercase ``log_type``, lowercase ``log_location`` and add ``is_error``."""
    normalized_cols = {
        "log_type": upper("log_type"),
        "log_location": lower("log_location"),
    }
    return (
        calls.filter(_has_valid_log_type())
        .withColumns(normalized_cols)
        .withColumn("is_error", col("log_type") == "ERROR")
    )


class AuditLog:
    """Appends log entries in separate writes, so they persist even if the calling job fails."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._table = warehouse.table(LOGS)

    def read(self) -> DataFrame:
        return self._table.read()

    def runs(self) -> DataFrame:
        """Return the log entries sessionized into job runs."""
        column_mapping = {
            "log_id": "call_id",
            "log_timestamp": "called_at",
            "log_msg": "log_message",
        }
        return sessionize_job_runs(self.read().withColumnsRenamed(column_mapping))

    def write(self, log_type: str, location: str | None, *messages: str | None) -> None:
        """Log messages for the running job with the current timestamp and Spark user."""
        level = (log_type or "").upper()
        if level not in LOG_TYPES:
            raise ValueError(f"log type {log_type!r} is none of {', '.join(LOG_TYPES)}")
        for message in messages:
            logger.log(getattr(logging, level), "%s: %s", location, message)
        entries = self._warehouse.spark.range(len(messages), numPartitions=1).select(
            expr("id + 1").alias("entry_no"),
            localtimestamp().alias("called_at"),
            lit(level).alias("log_type"),
            lit(list(messages))[col("id")].alias("log_message"),
            lit(location and location.lower()).alias("log_location"),
            lit(level == "ERROR").alias("is_error"),
            current_user().alias("log_user"),
        )
        self._append(entries, len(messages))

    def logged(self, location: str, job: Callable[[], int]) -> int:
        """Run a job that returns a row count, logging its start and then its count and end, or its failure."""
        self.write("INFO", location, "Start job")
        try:
            row_count = job()
        except Exception as error:
            self.failure(location, "Job", error)
            raise
        self.write("INFO", location, f"{row_count} rows inserted", "End job")
        return row_count

    def failure(self, location: str, subject: str, error: Exception) -> None:
        """Log a failure with only the exception type, since the message may contain an address or credential."""
        self.write("ERROR", location, f"{subject} failed with {type(error).__name__}")

    def append_calls(self, calls: DataFrame) -> AppendResult:
        """Append other jobs' log calls in ``call_id`` order; those with an invalid type go to a reject table."""
        rejected_count = self._warehouse.table(REJECTED_CALLS).append(
            calls.filter(~_has_valid_log_type())
        )
        if rejected_count:
            logger.warning(
                "%d log calls have an illegal type; see table %s",
                rejected_count,
                REJECTED_CALLS.name,
            )
        numbered_calls = with_running_totals(
            filter_valid_calls(calls), ["call_id"], entry_no=lit(1)
        )
        return AppendResult(
            self._append(numbered_calls, filter_valid_calls(calls).count()),
            rejected_count,
        )

    def _append(self, entries: DataFrame, count: int) -> int:
        log_cols = {
            "log_id": col("entry_no") + self._reserve(count),
            "log_timestamp": col("called_at"),
            "log_msg": coalesce("log_message", lit(DEFAULT_MESSAGE)),
        }
        return self._table.append(entries.withColumns(log_cols))

    def _reserve(self, count: int) -> int:
        """Reserve the next ``count`` log IDs and return the ID just before the reserved range.

        A reservation is an empty marker file named after its range. If two processes reserve overlapping
        ranges, at least the later one detects the conflict and retries, so IDs may have gaps but are unique.
        """
        claims_dir = f"{self._table.path}/_claims/{self._table.generation()}"

        def list_reserved_ranges() -> list[tuple[int, int]]:
            names = (
                path.rpartition("/")[2]
                for path in glob_paths(self._warehouse.spark, f"{claims_dir}/[0-9]*")
            )
            return [
                (int(start), int(end))
                for start, end, _ in (name.split("-") for name in names)
            ]

        with _numbering:
            while True:
                offset = (
                    max((end for _, end in list_reserved_ranges()), default=0)
                    or self._last_id()
                )
                touch(
                    self._warehouse.spark,
                    f"{claims_dir}/{offset}-{offset + count}-{uuid.uuid4().hex}",
                )
                if (
                    sum(
                        start < offset + count and offset < end
                        for start, end in list_reserved_ranges()
                    )
                    <= 1
                ):
                    return offset
                time.sleep(random.random())

    def _last_id(self) -> int:
        """Return the highest log ID in the latest non-empty load, or 0 if there is none."""
        for load in reversed(self._table.current_loads()):
            last_entry = (
                self._table.read_load(load)
                .select("log_id")
                .orderBy(desc("log_id"))
                .first()
            )
            if last_entry:
                return last_entry.log_id
        return 0


def sessionize_job_runs(calls: DataFrame) -> DataFrame:
    """Return one row per run, which spans a user and job's entries from one 'Start ' entry until the next.

    Runs are identified by a running count of start entries over the whole log, ordered by user, job
    and call ID, so a job that wrote most of the log is still distributed across many tasks.
    """
    job_keys = ["log_user", "log_location"]
    info_message = when(~col("is_error"), col("log_message"))
    events = filter_valid_calls(calls).select(
        *job_keys,
        "call_id",
        "called_at",
        "is_error",
        info_message.startswith("Start ").eqNullSafe(True).alias("is_start"),
        info_message.startswith("End ").alias("is_end"),
        regexp_extract(info_message, r"\A([0-9]{1,18}) rows inserted\z", 1)
        .try_cast("bigint")
        .alias("row_count"),
    )

    def first_value_where(column: str, condition: Column) -> Column:
        return min_by(column, when(condition, col("call_id")))

    sessionized_events = with_running_totals(
        events, [*job_keys, "call_id"], run_no=col("is_start").cast("int")
    )
    runs = sessionized_events.groupBy(*job_keys, "run_no").agg(
        first_value_where("call_id", col("is_start")).alias("start_call_id"),
        first_value_where("called_at", col("is_start")).alias("started_at"),
        first_value_where("called_at", col("is_end")).alias("ended_at"),
        first_value_where("row_count", isnotnull("row_count")).alias("rows_inserted"),
        count_if("is_error").alias("errors"),
    )
    status = (
        when(col("errors") > 0, "failed")
        .when(isnotnull("ended_at"), "finished")
        .otherwise("open")
    )
    return runs.filter("start_call_id IS NOT NULL").select(
        "start_call_id",
        *job_keys,
        "started_at",
        "ended_at",
        seconds_between(col("started_at"), col("ended_at"))
        .cast("double")
        .alias("seconds"),
        "rows_inserted",
        "errors",
        status.alias("status"),
    )
