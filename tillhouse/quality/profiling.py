"""Table previews, row counts and column profiles."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, grouping, inline, when

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.text import get_string_columns
from tillhouse.operators.grouping import aggregate_in_balanced_partitions


def preview(rows: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows.

    The rows are collected eagerly because a limit inside a larger plan would open every file.
    """
    return rows.sparkSession.createDataFrame(
        rows.limit(num_rows).toArrow(), rows.schema
    )


def repeat_counts(rows: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and exact duplicate row counts."""

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*rows.columns).agg(count("*").alias("copies"))

    occurrences = aggregate_in_balanced_partitions(
        rows, rows.columns, count_occurrences
    )
    counts = occurrences.agg(
        sum_or_zero("copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return counts.withColumn("repeated_rows", expr("row_count - distinct_rows"))


def describe_columns(
    rows: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str, str], list[str]],
) -> DataFrame:
    """Return one row of metrics per column, even for an empty table, using one scan and one shuffle of value counts.

    ``build_metrics`` takes a column name and a SQL expression for the frequency of each of its values,
    and returns aliased SQL aggregate expressions over those values.
    """
    counted_column = coalesce(
        *(when(grouping(column) == 0, column) for column in columns)
    )
    value_counts = rows.groupingSets([[column] for column in columns], *columns).agg(
        counted_column.alias("counted_column"), count("*").alias("copies")
    )

    def build_metrics_struct(column: str) -> str:
        metric_exprs = build_metrics(
            column, f"if(counted_column = '{column}', copies, NULL)"
        )
        return f"struct('{column}' AS column_name, {', '.join(metric_exprs)})"

    return value_counts.selectExpr(
        f"array({', '.join(map(build_metrics_struct, columns))}) AS described"
    ).select(inline("described"))


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, min and max, plus empty count and max length for strings."""
    string_columns = get_string_columns(rows)

    def build_metrics(column: str, frequency: str) -> list[str]:
        empty_count = (
            f"coalesce(sum(if({column} = '', {frequency}, 0)), 0)"
            if column in string_columns
            else "NULL"
        )
        max_length = f"max(length({column}))" if column in string_columns else "NULL"
        return [
            f"coalesce(sum({frequency}), 0) AS row_count",
            f"coalesce(sum(if({column} IS NULL, {frequency}, 0)), 0) AS null_count",
            f"count({column}) AS distinct_count",
            f"string(min({column})) AS min_value",
            f"string(max({column})) AS max_value",
            f"bigint({empty_count}) AS empty_count",
            f"int({max_length}) AS max_length",
        ]

    return describe_columns(rows, rows.columns, build_metrics)
