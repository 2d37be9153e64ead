"""Helpers for fixed-width strings: trailing spaces are padding, and all other characters are significant."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import rtrim


def get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def strip_padding(df: DataFrame) -> DataFrame:
    """Trim trailing spaces from every string column so that codes of different widths compare equal."""
    string_columns = get_string_columns(df)
    return (
        df.withColumns({name: rtrim(name) for name in string_columns})
        if string_columns
        else df
    )


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
