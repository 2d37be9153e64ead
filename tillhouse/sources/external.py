"""Expose the seven sources as Spark SQL views that query the data in place.

The views are defined as SQL text, which Spark resolves again for every query. They cache neither rows
nor file listings, so each query sees everything delivered so far.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.text import to_sql_literal
from tillhouse.operators.stacking import union_with_table_name
from tillhouse.quality.profiling import preview
from tillhouse.schemas import COUPONS, FACTS, LOOKUPS, TEXT, TableSpec
from tillhouse.sources.database import Database
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.delimited import REJECT_LIMIT, parsing_query


def _quote_path(path: str) -> str:
    return f"`{path.replace('`', '``')}`"


def _create_temp_view(spark: SparkSession, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def _lines_query(folder: str, subfolder: str = "/") -> str:
    """Build a query that reads the lines of the files under ``folder`` whose paths contain ``subfolder``.

    ``line_no`` is 1 for headers and 2 otherwise. A header is the first line of the first split of a file's first part.
    """
    scan = rf"""
        SELECT _metadata.file_path AS piece, _metadata.file_block_start AS split,
               monotonically_increasing_id() AS place,
               regexp_replace(_metadata.file_path, r'(/file_name=[^/]+)/[^/]+\z', '$1') AS file_name,
               regexp_replace(value, r'\r\z', '') AS line_text
        FROM text.{_quote_path(folder)} WITH ('recursiveFileLookup' = 'true', 'lineSep' = '\n')
        WHERE contains(_metadata.file_path, {to_sql_literal(subfolder)})"""
    return f"""
        SELECT file_name, if(piece = first_piece AND split = 0 AND place = first_place, 1, 2) AS line_no, line_text
        FROM (SELECT *, min(place) OVER (PARTITION BY piece, split) AS first_place FROM ({scan}))
        JOIN (SELECT file_name AS known_file, min(piece) AS first_piece FROM ({scan}) GROUP BY ALL)
          ON file_name <=> known_file"""


def create_file_views(
    spark: SparkSession,
    name: str,
    relation: str,
    spec: TableSpec,
    reject_limit: int = REJECT_LIMIT,
) -> None:
    """Create three temporary views over a relation of ``file_name``, ``line_no`` and ``line_text``.

    ``<name>`` has the well-formed lines of the files under the reject limit, in the table's schema.
    ``<name>_lines`` has every parsed line, and ``<name>_files`` has each file's validation result.
    """
    _create_temp_view(spark, f"{name}_lines", parsing_query(relation, spec))
    quality_aggs = f"count_if(well_formed) AS good_lines, count(reason) AS malformed_lines, count(reason) < {reject_limit}"
    _create_temp_view(
        spark,
        f"{name}_files",
        f"SELECT file_name, {quality_aggs} AS readable FROM {name}_lines GROUP BY file_name",
    )
    readable_join = f"SEMI JOIN {name}_files files ON lines.file_name <=> files.file_name AND readable"
    _create_temp_view(
        spark,
        name,
        f"SELECT {', '.join(spec.columns)} FROM {name}_lines lines {readable_join} WHERE well_formed",
    )


class ExternalTables:
    """Registers the sources as views (``traffic_ext``, ``stores_ext`` and so on) and inspects them."""

    def __init__(self, spark: SparkSession, suffix: str = "_ext"):
        self.spark = spark
        self.suffix = suffix

    def declare_facts(self, source: Dataset | Database) -> None:
        """Register views for the three fact tables over a Parquet dataset or a database."""
        for spec in FACTS:
            if isinstance(source, Database):
                source.scan(spec).createOrReplaceTempView(spec.name + self.suffix)
                continue
            columns = ", ".join(
                (
                    f"rtrim({name}) AS {name}"
                    if dtype == TEXT
                    else f"CAST({name} AS {dtype.simpleString()}) AS {name}"
                )
                for name, dtype in spec.without_widths().columns.items()
            )
            _create_temp_view(
                self.spark,
                spec.name + self.suffix,
                f"SELECT {columns} FROM parquet.{_quote_path(source.path(spec))}",
            )

    def declare_files(self, folder: str, reject_limit: int = REJECT_LIMIT) -> None:
        """Register views for the four lookup tables over all files in ``<folder>/coupons`` and ``<folder>/lookups``."""
        for spec in LOOKUPS:
            if spec.name == COUPONS.name:
                lines_sql = _lines_query(f"{folder}/coupons")
            else:
                lines_sql = _lines_query(
                    f"{folder}/lookups", f"/target_table={spec.name}/"
                )
            create_file_views(
                self.spark,
                spec.name + self.suffix,
                f"({lines_sql})",
                spec,
                reject_limit,
            )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(spec.name + self.suffix)

    def preview(self, spec: TableSpec) -> DataFrame:
        return preview(self.read(spec))

    def check(self) -> DataFrame:
        """Count each table's rows, distinct values in its first column, malformed lines and rejected files."""
        counts_by_table = {}
        for spec in (*FACTS, *LOOKUPS):
            key = next(iter(spec.columns))
            counts_df = self.read(spec).agg(
                count("*").alias("row_count"),
                count_distinct(key).alias("distinct_keys"),
            )
            if spec in LOOKUPS:
                files_df = self.spark.table(f"{spec.name}{self.suffix}_files")
                errors_df = files_df.selectExpr(
                    "malformed_lines", "int(NOT readable) AS refused_files"
                )
                counts_df = counts_df.unionByName(errors_df, allowMissingColumns=True)
            counts_by_table[spec.name] = counts_df
        metrics = ("row_count", "distinct_keys", "malformed_lines", "refused_files")
        return (
            union_with_table_name(counts_by_table)
            .groupBy("table_name")
            .agg(*(sum_or_zero(name).alias(name) for name in metrics))
        )
