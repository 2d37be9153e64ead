"""Pairwise comparison of each group's probes and targets, in tiles of bounded size.

Both sides of a group are split into slices, and each (probe slice, target slice) pair forms one
tile. A small group fits in a single tile; a large one is distributed across the cluster. Tiles emit
only their search results, never the full set of candidate pairs.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, when

from tillhouse.llm.batches import iter_groups
from tillhouse.operators.joins import skew_aware_join, disable_broadcast
from tillhouse.session import shuffle_partitions

_TILES_PER_BATCH = 256


def assign_tiles(
    df: DataFrame, group_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Replicate each row for every ``tile`` it belongs to. Requires ``doc_id`` and ``is_probe`` columns.

    The integer ``weight`` of the rows in a slice sums to approximately ``capacity``.
    """
    is_probe = col("is_probe")
    slice_counts = df.groupBy(group_col).agg(
        ceil(F.sum(when(is_probe, weight)) / capacity).alias("probe_slices"),
        ceil(F.sum(when(~is_probe, weight)) / capacity).alias("target_slices"),
    )
    replicated = skew_aware_join(
        df, disable_broadcast(slice_counts.dropna()), [group_col]
    ).selectExpr(
        *df.columns,
        "pmod(xxhash64(doc_id, is_probe), if(is_probe, probe_slices, target_slices)) AS own",
        "explode(sequence(0L, if(is_probe, target_slices, probe_slices) - 1)) AS other",
    )
    tile = expr(
        f"if(is_probe, xxhash64({group_col}, own, other), xxhash64({group_col}, other, own))"
    )
    return replicated.select(tile.alias("tile"), *df.columns)


def search_tiles(
    df: DataFrame, search: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Apply ``search`` to each tile. It must return a 2 x N integer array, whose rows become ``one`` and ``other``."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = map(search, iter_groups(batches, "tile"))
        while result_batch := list(islice(results, _TILES_PER_BATCH)):
            yield pa.record_batch(
                list(np.concatenate(result_batch, axis=1)), ["one", "other"]
            )

    # Tiles cost far more to process than their byte size suggests, so Spark must not coalesce these partitions.
    partitioned = df.repartition(
        shuffle_partitions(df.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(search_partition, "one long, other long")
