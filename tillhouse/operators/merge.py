"""Upserts of deduplicated rows into a table that may have null or duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, isnull, struct, when

from tillhouse.operators.joins import skew_aware_join


def classify_changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the change type as ``origin`` to ``source``, which must have one row per key.

    It is 'inserted' if no target row has the key, 'unchanged' if all matching target rows equal the
    source row, and 'updated' otherwise.
    """
    values = struct(*(name for name in target.columns if name not in keys))
    matched = skew_aware_join(
        target, source.select(*keys, values.alias("incoming")), keys
    )
    comparison = matched.groupBy(*keys).agg(
        bool_and(values.eqNullSafe(col("incoming"))).alias("same")
    )
    change_type = (
        when(isnull("same"), "inserted")
        .when(col("same"), "unchanged")
        .otherwise("updated")
    )
    return source.join(comparison, list(keys), "left").select(
        *target.columns, change_type.alias("origin")
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes``, replacing all target rows with a matching key. Unmatched rows stay, including duplicates."""
    unmatched = skew_aware_join(target, changes.select(*keys), keys, "left_anti")
    return unmatched.unionByName(changes.select(*target.columns))


def with_merge_origin(
    merged: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each row's ``origin`` to the merged table, using 'kept' for rows with no matching change."""
    return skew_aware_join(
        merged, changes.select(*keys, "origin"), keys, "left"
    ).fillna({"origin": "kept"})
