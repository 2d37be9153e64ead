"""Helpers that union results from several tables into one DataFrame."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_table_name(
    dfs_by_table: Mapping[str, DataFrame], name_column: str = "table_name"
) -> DataFrame:
    """Union one DataFrame per table, adding the table name as the first column."""
    return union_by_name(
        df.select(lit(name).alias(name_column), "*")
        for name, df in dfs_by_table.items()
    )
