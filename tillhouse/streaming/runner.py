"""Base class for streaming jobs and the incremental tables that store their results.

No stream uses a watermark, because late-arriving rows must never be dropped. To limit state size,
Spark's state store holds only state that grows with time or needs random key lookups. State that
grows with row count is stored in Parquet, where each micro-batch reads only the range it affects.

Writes are idempotent: each is labelled with its micro-batch ID, so replaying a batch after a failure
adds no duplicates. Tables are compacted periodically, so a batch reads a bounded number of loads.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas import BIGINT, TableSpec
from tillhouse.session import settings_for_block
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.scratch import materialize, short_lived_scratch
from tillhouse.storage.warehouse import Warehouse

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows costs an extra lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def batch_label(batch_id: int) -> str:
    return f"batch_{batch_id}"


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their checkpoints and results in a warehouse.

    Subclass constructors take the warehouse, one DataFrame per ``streamed`` table and, if the job
    has ``complete`` (static) tables, a reader used to reload them for every micro-batch.
    The streaming DataFrames may come from any source.
    """

    name: str
    streamed: Sequence[TableSpec] = ()
    complete: Sequence[TableSpec] = ()
    has_state = False

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @classmethod
    def on(cls, dataset: Dataset, warehouse: Warehouse | None = None) -> Self:
        """Create the job from a source dataset. Without a persistent warehouse it starts from the beginning."""
        inputs = *map(dataset.stream, cls.streamed), *(
            [dataset] if cls.complete else []
        )
        return cls(warehouse or Warehouse.scratch(dataset.spark), *inputs)

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all data stored so far."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or with ``availableNow`` by default."""
        writer = (
            self.updates()
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.warehouse.root}/_streams/{self.name}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        # A query copies the session config on startup, so the overrides are only needed until it has started.
        with _start_lock, settings_for_block(
            self.warehouse.spark, STATE_STORE_SETTINGS
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()

    def append(self, spec: TableSpec, df: DataFrame, batch_id: int) -> None:
        """Idempotently append a micro-batch to a table, including ``batch_id`` if the table has that column."""
        table = self.warehouse.table(spec)
        label = batch_label(batch_id)
        # Only batches that can't be replayed any more are compacted.
        if not table.has_load(label):
            table.compact_if_due()
            table.append(df.withColumn("batch_id", lit(batch_id)), label)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.warehouse.spark):
            # Spark commits state when a batch is fully consumed. That must happen exactly once, even on a
            # replay where every write is skipped.
            self.store(materialize(batch_df) if self.has_state else batch_df, batch_id)


class IncrementalTable:
    """A merge-on-read table that a stream updates by appending only each micro-batch's changes.

    ``merge_fn`` combines rows from multiple batches and must give the same result if some of them
    were already merged. It is applied on every read and during periodic compaction.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._spec = spec
        self._table = warehouse.table(
            TableSpec(spec.name, {**spec.columns, "batch_id": BIGINT})
        )
        self._fold = merge_fn

    @classmethod
    def of_latest(
        cls, warehouse: Warehouse, spec: TableSpec, key_columns: Sequence[str]
    ) -> IncrementalTable:
        """Create a table with upsert semantics, keeping the row from the latest batch for each key."""
        latest = max_by(
            struct(*(name for name in spec.columns if name not in key_columns)),
            "batch_id",
        ).alias("latest")
        return cls(
            warehouse,
            spec,
            lambda df: df.groupBy(*key_columns)
            .agg(latest)
            .select(*key_columns, "latest.*"),
        )

    @classmethod
    def of_sums(
        cls, warehouse: Warehouse, spec: TableSpec, key_columns: Sequence[str]
    ) -> IncrementalTable:
        """Create a table that sums the non-key columns across batches for each key."""
        sum_exprs = [
            F.sum(name).alias(name) for name in spec.columns if name not in key_columns
        ]
        return cls(warehouse, spec, lambda df: df.groupBy(*key_columns).agg(*sum_exprs))

    def update(self, df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if self._table.is_due_for_compaction() and not self._table.has_load(label):
            self._table.replace(self.read().withColumn("batch_id", lit(batch_id - 1)))
        self._table.append(df.withColumn("batch_id", lit(batch_id)), label)

    def rows_of_batch(self, batch_id: int) -> DataFrame:
        """Return the unmerged rows written by ``batch_id``, which must be the latest micro-batch."""
        return self._spec.conform(
            self._table.read().filter(col("batch_id") == batch_id)
        )

    def read(self) -> DataFrame:
        return self._spec.conform(self._fold(self._table.read()))
