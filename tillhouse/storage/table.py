"""A table stored as plain Parquet, with one folder per load.

Every write goes to a new folder, ``<table>/load=<number>.<scope>.<label>.<attempt>``, and is committed
once Spark writes its ``_SUCCESS`` marker there. The scope determines which earlier rows the load
replaces: none, all, those in a date window, those in the partitions it writes, or those in the loads
it compacts. Stored files are never modified or deleted, so a failed write leaves the table unchanged
and a job may read the table that it overwrites. Appends may run concurrently; any other write
requires exclusive write access to the table.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tillhouse.periods import Period
from tillhouse.schemas import BUCKET_COLUMN, INT, TEXT, TableSpec
from tillhouse.storage.filesystem import glob_paths

WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# A frequently written table is compacted once it has this many current loads.
COMPACT_AFTER = 32

_APPEND = "append"
_FULL = "full"
_PARTITIONS = "partitions"
_COMPACTION_PREFIX = "since_"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]*")


class Load(NamedTuple):
    """The components of a load folder's name."""

    number: str
    scope: str
    label: str
    attempt: str

    @classmethod
    def at(cls, folder: str) -> Load:
        return cls(*folder.rpartition("/load=")[2].split("."))

    @property
    def name(self) -> str:
        return ".".join(self)

    @property
    def window(self) -> Period | None:
        return Period.from_label(self.scope) if self.scope[0].isdigit() else None

    @property
    def first_number(self) -> int:
        """The first load number in the compacted range, or this load's own number if it isn't a compaction."""
        return int(
            self.scope.removeprefix(_COMPACTION_PREFIX)
            if self.scope.startswith(_COMPACTION_PREFIX)
            else self.number
        )


class Table:
    """A stored table. Each write returns the number of rows written.

    A write with a ``label`` is idempotent until the next full overwrite: repeating it writes
    nothing and returns the original row count, which makes it safe to retry steps and replay
    micro-batches.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec

    def read(self, partitions: list | None = None) -> DataFrame:
        """Return a snapshot of the table, or of the given day or bucket partitions, unaffected by later writes."""
        current = self._current_folders()
        df = self._scan([folder for folders in current.values() for folder in folders])
        if partitions is not None:
            df = df.filter(col(self.spec.partition_column).isin(partitions))
        if not self.spec.by_day:
            df = self._without_replaced_days(df, list(current))
        return df.select(*self.spec.columns)

    def read_load(self, load: Load) -> DataFrame:
        """Return the rows written by a single load."""
        return self._scan([self._folder(load)]).select(*self.spec.columns)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the partition values (days or buckets) that ``df`` would be written to."""
        return [
            row[0]
            for row in self._with_bucket(df)
            .select(self.spec.partition_column)
            .distinct()
            .collect()
        ]

    def append(self, df: DataFrame, label: str = "") -> int:
        return self._write(df, _APPEND, label)

    def replace(self, df: DataFrame, label: str = "") -> int:
        return self._write(df, _FULL, label)

    def replace_window(self, df: DataFrame, window: Period, label: str = "") -> int:
        """Overwrite every day in the window, including days with no new rows; rows outside it are ignored."""
        if self.spec.date_column is None:
            raise ValueError(f"table {self.spec.name} has no date column")
        return self._write(
            df.filter(window.contains(self.spec.date_column)), window.label, label
        )

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite only the day or bucket partitions present in ``df`` (dynamic partition overwrite)."""
        if self.spec.partition_column is None:
            raise ValueError(
                f"table {self.spec.name} is stored neither by day nor in buckets"
            )
        return self._write(df, _PARTITIONS, "")

    def recreate(self) -> None:
        """Reset the table to empty, with its declared schema."""
        self.replace(self._scan([]))

    def compact(self) -> None:
        """Merge the loads that are partly superseded or share a partition, or all loads of an unpartitioned table."""
        current = self._current_folders()
        if len(current) < 2:
            return
        if not self.spec.partition_column:
            self._write(self.read(), f"{_COMPACTION_PREFIX}0", "")
            return
        stored = {load: self._partitions(load) for load in current}
        live = {
            load: [
                value
                for value, folder in stored[load].items()
                if {folder, self._folder(load)} & set(folders)
            ]
            for load, folders in current.items()
        }
        load_counts = Counter(value for values in live.values() for value in values)
        to_compact = [
            load
            for load in current
            if [v for v in live[load] if load_counts[v] == 1] != [*stored[load]]
        ]
        if folders := [
            stored[load][value] for load in to_compact for value in live[load]
        ]:
            self.replace_partitions(self._scan(folders))

    def is_due_for_compaction(self) -> bool:
        return len(self.current_loads()) >= COMPACT_AFTER

    def compact_if_due(self) -> None:
        """Merge the newest loads into one when the number of current loads reaches ``COMPACT_AFTER``.

        An older load is included only if it covers at most twice as many writes as the newer ones
        combined, so each row is rewritten a logarithmic number of times.
        """
        if not self.is_due_for_compaction():
            return
        loads = self.current_loads()
        write_counts, start = [
            int(load.number) - load.first_number + 1 for load in loads
        ], len(loads) - 2
        while start and write_counts[start - 1] <= 2 * sum(write_counts[start:]):
            start -= 1
        if not start or any(
            load.window or load.scope == _PARTITIONS for load in loads[start:]
        ):
            self._write(self.read(), f"{_COMPACTION_PREFIX}0", "")
        else:
            recent_df = self._scan([self._folder(load) for load in loads[start:]])
            self._write(
                recent_df, f"{_COMPACTION_PREFIX}{loads[start].first_number}", ""
            )

    def loads(self) -> list[Load]:
        """Return all committed loads, oldest first."""
        markers = glob_paths(self.spark, f"{self.path}/load=*/_SUCCESS")
        return [Load.at(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def loads_since_replaced(self) -> list[Load]:
        """Return the latest full load and all subsequent loads."""
        loads = self.loads()
        return loads[
            max(
                (index for index, load in enumerate(loads) if load.scope == _FULL),
                default=0,
            ) :
        ]

    def generation(self) -> int:
        """Return a version number that changes on every full overwrite."""
        return max(
            (int(load.number) for load in self.loads() if load.scope == _FULL),
            default=0,
        )

    def current_loads(self) -> list[Load]:
        """Return the loads that haven't been fully superseded, oldest first."""
        return list(self._current_folders())

    def superseded_folders(self) -> list[str]:
        """Return the folders that a retention job may delete once in-flight reads have finished.

        These are superseded loads and partitions, and failed attempts that can no longer be running.
        """
        current = self._current_folders()
        committed = self.loads()
        last_exclusive_write = max(
            (load.number for load in committed if load.scope != _APPEND), default=""
        )
        folders = []
        for load in map(Load.at, glob_paths(self.spark, f"{self.path}/load=*")):
            if load not in current and load.number <= last_exclusive_write:
                folders.append(self._folder(load))
            elif load in current and current[load] != [self._folder(load)]:
                folders += [
                    folder
                    for folder in self._partitions(load).values()
                    if folder not in current[load]
                ]
        return folders

    def file_count(self) -> int:
        """Count the data files in the current loads, including their superseded partitions."""
        return len(
            self._scan(
                [self._folder(load) for load in self.current_loads()]
            ).inputFiles()
        )

    def has_load(self, label: str) -> bool:
        return any(load.label == label for load in self.loads_since_replaced())

    def _folder(self, load: Load) -> str:
        return f"{self.path}/load={load.name}"

    def _partitions(self, load: Load) -> dict[str, str]:
        """Map each of a load's partition values (days or buckets) to its folder."""
        prefix = f"{self._folder(load)}/{self.spec.partition_column}="
        values = [
            folder.rpartition("=")[2] for folder in glob_paths(self.spark, f"{prefix}*")
        ]
        return {value: prefix + value for value in values}

    def _current_folders(self) -> dict[Load, list[str]]:
        """Map each current load to its folder, or to its live partition folders if it is partly superseded."""
        current, windows, replaced, compacted_from = {}, [], set(), inf

        def is_replaced(value: str) -> bool:
            return value in replaced or any(
                str(window.start) <= value <= str(window.end) for window in windows
            )

        for load in reversed(self.loads_since_replaced()):
            if int(load.number) >= compacted_from:
                continue
            folders = [self._folder(load)]
            is_covered = load.window is not None and load.window.is_covered_by(windows)
            if self.spec.partition_column and (
                windows or replaced or load.scope == _PARTITIONS
            ):
                partitions = self._partitions(load)
                if any(map(is_replaced, partitions)):
                    folders = [
                        folder
                        for value, folder in partitions.items()
                        if not is_replaced(value)
                    ]
                if load.scope == _PARTITIONS:
                    replaced.update(partitions)
            # A window load with no live rows still masks earlier rows, until later windows fully cover it.
            if not is_covered and (folders or load.window):
                current[load] = folders
                windows += [load.window] if load.window else []
            if load.scope.startswith(_COMPACTION_PREFIX):
                compacted_from = load.first_number
        return dict(reversed(current.items()))

    def _without_replaced_days(self, df: DataFrame, loads: list[Load]) -> DataFrame:
        """Filter out rows whose day was overwritten by a later load."""
        window_loads = [load for load in reversed(loads[1:]) if load.window]
        if not window_loads:
            return df
        replacements = (
            when(load.window.contains(self.spec.date_column), load.name)
            for load in window_loads
        )
        return df.filter(col("load") >= coalesce(*replacements, lit("")))

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(BUCKET_COLUMN, expr(self.spec.bucket).cast(INT))
            if self.spec.bucket
            else df
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = self.spec.schema.add("load", TEXT).add(BUCKET_COLUMN, INT)
        if not folders:
            return self.spark.range(0).to(schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _write(self, df: DataFrame, scope: str, label: str) -> int:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"label {label!r} may hold only letters, digits, '_' and '-'"
            )
        loads = self.loads_since_replaced()
        for load in loads:
            if label and load.label == label:
                return self.read_load(load).count()
        number = int(loads[-1].number) + 1 if loads else 1
        return self._store(
            self.spec.conform(df),
            Load(f"{number:010d}", scope, label, uuid.uuid4().hex[:8]),
        )

    def _store(self, df: DataFrame, load: Load) -> int:
        partition_columns = (
            [self.spec.partition_column] if self.spec.partition_column else []
        )
        if partition_columns:
            # Rebalancing coalesces small partitions into a few tasks and splits skewed ones across many.
            df = self._with_bucket(df).hint("rebalance", *partition_columns)
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        observed_df.write.options(**WRITE_OPTIONS).partitionBy(
            *partition_columns
        ).parquet(self._folder(load))
        return observation.get["rows"]
