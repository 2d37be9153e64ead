"""Read delivered UTF-8 files into DataFrames of numbered lines.

Coupon files are stored directly in their directory. Each monthly snapshot has its own directory,
``target_table=<table>/delivered_on=<yyyy-MM-dd>``, with one or more files. Every file starts with a
header. A very large file may instead arrive as part files, split at line boundaries, in a directory
``file_name=<name>``; the parts are ordered by name and only the first has a header.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.storage.scratch import materialize

COUPON_FILE_KEY = ("file_name",)
LOOKUP_FILE_KEY = ("target_table", "delivered_on")


def _scan(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read every line under ``folder``, with its file path (``piece``) and input split offset (``split``)."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("piece"),
        col("_metadata.file_block_start").alias("split"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _extract_partition_value(key: str) -> Column:
    """Extract a ``key=value`` partition value, which is percent-encoded in the directory name and again in the URI."""
    return _percent_decode(
        _percent_decode(
            nullif(regexp_extract("piece", f".*/{key}=([^/]+)/", 1), lit(""))
        )
    )


def _number_lines(raw_df: DataFrame, **file_key: Column) -> DataFrame:
    """Number each file's lines from 1 without shuffling a whole file into one task.

    Lines keep their order within a split, so a line's number is its position in the split plus the line count
    of the file's earlier splits. Numbering continues across files that share a key, but each header is line 1.

    The scan is materialized first, which keeps those positions stable and ensures that validation and loading
    see the same bytes even if a producer replaces a file in between.
    """
    lines_df = materialize(raw_df.withColumn("place", monotonically_increasing_id()))
    splits_df = lines_df.groupBy("piece", "split").agg(
        F.max("place").alias("last_place"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*file_key).orderBy("piece", "split")
    )
    source_file = regexp_replace("piece", r"(/file_name=[^/]+)/[^/]+\z", "$1")
    is_first_split = (
        row_number().over(
            Window.partitionBy(*file_key, source_file).orderBy("piece", "split")
        )
        == 1
    )
    offsets_df = splits_df.withColumns(file_key).select(
        "piece",
        "split",
        *file_key,
        (cumulative_lines - col("last_place")).alias("shift"),
        when(is_first_split, expr("last_place - lines + 1")).alias("header_place"),
    )
    joined_df = lines_df.join(materialize(offsets_df), ["piece", "split"])
    return joined_df.selectExpr(
        *file_key, "if(place = header_place, 1, place + shift) AS line_no", "line_text"
    )


def number_coupon_lines(raw_df: DataFrame) -> DataFrame:
    """Number the lines of scanned coupon files, returning ``file_name``, ``line_no`` and ``line_text``."""
    file_name = coalesce(
        _extract_partition_value("file_name"),
        _percent_decode(substring_index("piece", "/", -1)),
    )
    return _number_lines(raw_df, file_name=file_name)


def read_coupon_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all coupon files in ``folder`` as numbered lines."""
    return number_coupon_lines(_scan(spark.read, folder))


def stream_coupon_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream coupon files as they land, for ``number_coupon_lines``. Producers must move each file in atomically."""
    return _scan(spark.readStream, folder)


def read_lookup_files(
    spark: SparkSession, folder: str, target_table: str | None = None
) -> DataFrame:
    """Read the monthly snapshots of one table or all tables.

    The result has the columns ``target_table``, ``delivered_on``, ``line_no`` and ``line_text``.
    """
    raw_df = _scan(spark.read, folder)
    return _number_lines(
        (
            raw_df.filter(col("piece").contains(f"/target_table={target_table}/"))
            if target_table
            else raw_df
        ),
        target_table=_extract_partition_value("target_table"),
        delivered_on=_extract_partition_value("delivered_on").cast("date"),
    )
