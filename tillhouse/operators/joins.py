"""Skew-aware joins to lookups with few rows per key, and range filters that prune a table before a join."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that grows with the data, so neither side is broadcast.

    Spark estimates size from compressed files and ignores the rows added by ``explode``, so an estimate
    of a few megabytes can take a gigabyte of memory. A sort-merge join spills to disk instead.
    """
    return df.hint("merge")


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``df.join(lookup, keys, how)`` in a way that lets Spark split hot keys across tasks.

    Adaptive query execution splits a skewed join only if both sides read directly from a shuffle. A
    lookup that was just aggregated by the join key doesn't, so a hot key would stay in one task.
    Null-safe equality forces a separate shuffle for the join. Null keys still never match,
    because they are filtered out of the lookup first. A small lookup is broadcast as usual.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    if how in ("inner", "left_semi"):
        df = df.filter(keys_not_null)
    aliases = {key: f"lookup_{key}" for key in keys}
    aliased_lookup = lookup.filter(keys_not_null).withColumnsRenamed(aliases)
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(aliased_lookup, join_condition, how).drop(*aliases.values())


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key exists in ``lookup``, which may contain duplicate keys."""
    return skew_aware_join(df, lookup.select(*keys).distinct(), keys, "left_semi")


def flag_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key exists in ``lookup``."""
    lookup_keys = lookup.select(*keys).distinct().withColumn(flag_col, lit(True))
    return skew_aware_join(df, lookup_keys, keys, "left").withColumn(
        flag_col, isnotnull(flag_col)
    )


def build_range_filter(df: DataFrame, column: str) -> Callable[[str], Column]:
    """Return a function that tests whether a column is between the min and max of ``column`` in ``df``.

    Bill numbers and message IDs increase over time, so a join with recent rows can skip historical
    files. The filter never drops a row that could match, regardless of the value distribution.
    """
    data_type = df.schema[column].dataType
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    lower_bound, upper_bound = (lit(bound).cast(data_type) for bound in bounds)
    return lambda target_col: col(target_col).between(lower_bound, upper_bound)


def filter_to_key_range(target: DataFrame, source: DataFrame, column: str) -> DataFrame:
    """Filter ``target`` to the min/max range of the shared ``column`` in ``source``."""
    return target.filter(build_range_filter(source, column)(column))
