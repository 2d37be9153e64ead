"""Aggregation on high-cardinality keys with bounded partition sizes.

Spark partially aggregates each input split in a hash table. If few rows share a key, that table holds
nearly the whole split, which for well-compressed files is tens of millions of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull, when, xxhash64

from tillhouse.operators.stacking import union_by_name
from tillhouse.session import shuffle_partitions

ROWS_PER_TASK = 500_000

# A task that both joins and aggregates also buffers its rows for sorting, so it gets half as many.
JOINED_ROWS_PER_TASK = ROWS_PER_TASK // 2

# Sample size for hot key detection. It affects only partitioning, not results.
_SAMPLES_PER_TASK = 200


def _find_hot_keys(rows: DataFrame, key_expr: Column) -> list[int]:
    """Return the key values estimated to exceed half a task's rows, so at most two per task."""
    sample_counts = (
        rows.sample(_SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0)
        .groupBy(key_expr.alias("value"))
        .count()
    )
    return sorted(
        row.value
        for row in sample_counts.filter(col("count") > _SAMPLES_PER_TASK / 2).collect()
    )


def aggregate_in_balanced_partitions(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which must group by ``keys`` and may also group by low-cardinality columns.

    Eagerly counts the rows and repartitions them by key, about ``ROWS_PER_TASK`` per partition. Hot
    keys skip the repartition and are aggregated map-side, so no single task receives all their rows.
    """
    num_partitions = ceil(rows.count() / ROWS_PER_TASK)
    if num_partitions <= 1:
        return aggregate(rows)
    num_partitions = max(
        num_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    key_hash = xxhash64(*keys)
    hot_key_hashes = _find_hot_keys(rows, key_hash)
    if not hot_key_hashes:
        return aggregate(rows.repartition(num_partitions, *keys))
    is_hot_key = key_hash.isin(hot_key_hashes)
    return aggregate(
        rows.filter(~is_hot_key).repartition(num_partitions, *keys)
    ).unionByName(aggregate(rows.filter(is_hot_key)))


def summed_alike(rows: DataFrame, figures: Sequence[str]) -> DataFrame:
    """Sum the ``figures`` columns, grouping by all other columns."""
    keys = [name for name in rows.columns if name not in figures]
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in figures))


class KeyPartitioner(NamedTuple):
    """Co-partitions tables by one key, so joins and aggregations on it need only one shuffle per table."""

    key: str
    tasks: int
    heavy: list

    @classmethod
    def of(cls, key: str, *tables: DataFrame) -> KeyPartitioner:
        """Sample the keys in one pass to choose the partition count and find hot keys (over half a partition)."""
        keys = union_by_name(df.select(key) for df in tables).dropna()
        sample_counts = (
            keys.sample(_SAMPLES_PER_TASK / JOINED_ROWS_PER_TASK, seed=0)
            .groupBy(key)
            .count()
        )
        hot_key = when(col("count") > _SAMPLES_PER_TASK / 2, col(key))
        sample_size, hot_keys = sample_counts.agg(
            F.sum("count"), collect_list(hot_key)
        ).first()
        num_partitions = max(
            ceil((sample_size or 0) / _SAMPLES_PER_TASK),
            shuffle_partitions(keys.sparkSession),
        )
        return cls(key, num_partitions, sorted(hot_keys))

    def deal(self, rows: DataFrame, figures: Sequence[str]) -> DataFrame:
        """Drop null keys, pre-aggregate hot keys with ``summed_alike``, and repartition by key."""
        rows = rows.filter(isnotnull(self.key))
        if self.heavy:
            is_hot_key = col(self.key).isin(self.heavy)
            rows = rows.filter(~is_hot_key).unionByName(
                summed_alike(rows.filter(is_hot_key), figures)
            )
        return rows.repartition(self.tasks, self.key)
