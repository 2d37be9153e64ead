"""Compact the fact tables, list folders that are safe to delete, and check row counts and skew."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.plans.fact_loads import UNIT_COLUMNS
from tillhouse.quality.skew import compute_segment_totals
from tillhouse.schemas import FACTS
from tillhouse.session import run_concurrently
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class CompactionResult(NamedTuple):
    files_before: int
    files_after: int
    removable_folders: list[str]


class MaintenanceResult(NamedTuple):
    compactions: dict[str, CompactionResult]
    segments: DataFrame


def _compact_table(table: Table) -> CompactionResult:
    rows_before = table.read().count()
    files_before = table.file_count()
    table.compact()
    if (rows_after := table.read().count()) != rows_before:
        raise RuntimeError(
            f"{table.spec.name} has {rows_after} rows after compaction, but had {rows_before}"
        )
    result = CompactionResult(
        files_before, table.file_count(), table.superseded_folders()
    )
    logger.info(
        "compacted %s from %d data files to %d",
        table.spec.name,
        result.files_before,
        result.files_after,
    )
    for folder in result.removable_folders:
        logger.info("may be removed: %s", folder)
    return result


def maintain_warehouse(warehouse: Warehouse) -> MaintenanceResult:
    """Compact each fact table and compute its row counts and skew.

    Requires no source data and must not run concurrently with a load. An interrupted compaction leaves
    its table unchanged, and loads that don't overlap any other aren't rewritten. No files are deleted.
    """
    compactions = {
        spec.name: partial(_compact_table, warehouse.table(spec)) for spec in FACTS
    }
    results = run_concurrently(warehouse.spark, compactions)
    return MaintenanceResult(
        results,
        compute_segment_totals(
            {spec.name: warehouse.read(spec) for spec in FACTS}, UNIT_COLUMNS
        ),
    )
