"""Overwrite the lookup tables from delivered files, validating each file in full before loading.

Each load also writes ``<table>_files``, with each file's line counts and validation result, and
``<table>_rejects``, with the raw malformed lines.
"""

import logging
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import DataType

from tillhouse.schemas import BIGINT, BOOLEAN, COUPONS, DATE, TEXT, TableSpec
from tillhouse.session import run_concurrently
from tillhouse.sources.delimited import (
    STRICT_REJECT_LIMIT,
    summarize_file_quality,
    parse_lines,
)
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class FileLoadResult(NamedTuple):
    rows: int
    rejected_lines: int
    refused_files: DataFrame


def _source_file_column(spec: TableSpec) -> dict[str, DataType]:
    """Return the column that identifies a source file: file name for coupons, delivery date for monthly snapshots."""
    return {"file_name": TEXT} if spec.name == COUPONS.name else {"delivered_on": DATE}


def with_source_file_column(spec: TableSpec) -> TableSpec:
    """Return the lookup table spec with a column identifying each row's source file."""
    return replace(spec, columns={**_source_file_column(spec), **spec.columns})


def files_table(spec: TableSpec) -> TableSpec:
    quality_columns = {
        "good_lines": BIGINT,
        "malformed_lines": BIGINT,
        "readable": BOOLEAN,
    }
    return TableSpec(
        f"{spec.name}_files", {**_source_file_column(spec), **quality_columns}
    )


def rejects_table(spec: TableSpec) -> TableSpec:
    reject_columns = {"line_no": BIGINT, "line_text": TEXT, "reason": TEXT}
    return TableSpec(
        f"{spec.name}_rejects", {**_source_file_column(spec), **reject_columns}
    )


class ValidatedFiles(NamedTuple):
    """A delivery's well-formed lines, per-file validation results and malformed line count."""

    good_lines: DataFrame
    files: DataFrame
    rejected_lines: int

    def readable_lines(self) -> DataFrame:
        return self.good_lines.join(
            self.files.filter("readable"), self.files.columns[0], "left_semi"
        )

    def outcome(self, row_count: int) -> FileLoadResult:
        return FileLoadResult(
            row_count, self.rejected_lines, self.files.filter("NOT readable")
        )


def validate_files(
    warehouse: Warehouse, lines: DataFrame, spec: TableSpec, reject_limit: int
) -> ValidatedFiles:
    """Parse a delivery once and write its per-file validation results and malformed lines."""
    malformed_text = when(isnotnull("reason"), col("line_text"))
    parsed = materialize(
        parse_lines(lines, spec).withColumn("line_text", malformed_text)
    )
    files = warehouse.table(files_table(spec))
    rejects = warehouse.table(rejects_table(spec))
    row_counts = run_concurrently(
        warehouse.spark,
        {
            "files": lambda: files.replace(
                summarize_file_quality(
                    parsed, list(_source_file_column(spec)), reject_limit
                )
            ),
            "rejects": lambda: rejects.replace(parsed.filter("reason IS NOT NULL")),
        },
    )
    if row_counts["rejects"]:
        logger.warning(
            "%d malformed lines; table %s names the refused files",
            row_counts["rejects"],
            files.spec.name,
        )
    return ValidatedFiles(
        parsed.filter("well_formed"), files.read(), row_counts["rejects"]
    )


def load_coupons(
    warehouse: Warehouse, lines: DataFrame, reject_limit: int = STRICT_REJECT_LIMIT
) -> FileLoadResult:
    """Overwrite the coupons table with the well-formed lines of all files below the reject limit."""
    validated = validate_files(warehouse, lines, COUPONS, reject_limit)
    row_count = warehouse.table(with_source_file_column(COUPONS)).replace(
        validated.readable_lines()
    )
    logger.info("loaded %d rows into %s", row_count, COUPONS.name)
    return validated.outcome(row_count)


def load_monthly_snapshot(
    warehouse: Warehouse,
    lines: DataFrame,
    spec: TableSpec,
    up_to: date | None = None,
    reject_limit: int = STRICT_REJECT_LIMIT,
) -> FileLoadResult:
    """Overwrite stores, promotions or promotion types with the latest delivery below the reject limit.

    Each delivery is a full snapshot, so this is equivalent to loading them in date order and skipping
    rejected ones. If all are rejected, the table is unchanged. Deliveries after ``up_to`` are ignored.
    """
    lines = lines.filter(col("target_table") == spec.name)
    if up_to is not None:
        lines = lines.filter(col("delivered_on") <= up_to)
    validated = validate_files(warehouse, lines, spec, reject_limit)
    latest_date = (
        validated.files.filter("readable").agg(F.max("delivered_on")).first()[0]
    )
    if latest_date is None:
        logger.warning(
            "no readable delivery of %s; the table keeps its rows", spec.name
        )
        return validated.outcome(0)
    row_count = warehouse.table(with_source_file_column(spec)).replace(
        validated.good_lines.filter(col("delivered_on") == latest_date)
    )
    logger.info(
        "loaded %d rows into %s from the delivery of %s",
        row_count,
        spec.name,
        latest_date,
    )
    return validated.outcome(row_count)
