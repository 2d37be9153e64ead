"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import run_start_mask

CHUNK_BYTES = 1024**2
BATCH_BYTES = 3 * CHUNK_BYTES
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, pa.Array | np.ndarray | list]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few chunks, unless the session already sets a limit.

    Batches use off-heap memory in both the JVM and the Python worker, and allocators retain their peak allocation.
    The setting is left on the session because Spark reads it only at execution time.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def _iter_run_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise([*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)])


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes or list elements in ``column``. Rows are never split."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        # Add a fixed per-row overhead, since even empty rows have a cost.
        row_sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 256
        for start, end in _iter_run_bounds(np.cumsum(row_sizes) // size):
            yield batch[start:end]
    pa.default_memory_pool().release_unused()


def iter_groups(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of an integer key column. The input must be sorted by that column."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_column].to_numpy()
            yield from (
                (keys[start], batch[start:end]) for start, end in _iter_run_bounds(keys)
            )

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        first, *rest = (batch_slice for _, batch_slice in group)
        yield pa.concat_batches([first, *rest]) if rest else first
    pa.default_memory_pool().release_unused()


def as_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_chunks(
    df: DataFrame,
    transform: Callable[[pa.Array], Columns],
    added_ddl: str,
    column: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``column`` with the ``added_ddl`` columns by applying a row-preserving ``transform`` to each chunk."""
    limit_arrow_batch_size(df.sparkSession)
    passthrough_schema = df.drop(column).schema
    passthrough_columns = passthrough_schema.names
    added_schema = as_arrow_schema(added_ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, column, size):
            result = pa.RecordBatch.from_pydict(transform(chunk[column]), added_schema)
            yield pa.record_batch(
                [*chunk.select(passthrough_columns).columns, *result.columns],
                [*passthrough_columns, *added_schema.names],
            )

    return df.mapInArrow(
        process_partition,
        StructType([*passthrough_schema, *StructType.fromDDL(added_ddl)]),
    )
