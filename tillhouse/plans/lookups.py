"""File-based and table-based sources for the warehouse's lookup tables."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.file_loads import load_coupons, load_monthly_snapshot
from tillhouse.schemas import COUPONS, TableSpec
from tillhouse.sources.dataset import TableReader
from tillhouse.sources.delimited import STRICT_REJECT_LIMIT
from tillhouse.sources.files import read_coupon_files, read_lookup_files
from tillhouse.storage.warehouse import Warehouse


class LookupSource(Protocol):
    def reload(self, warehouse: Warehouse, spec: TableSpec, up_to: date | None) -> int:
        """Overwrite a lookup table with its data as of ``up_to`` and return the number of rows loaded."""


@dataclass(frozen=True)
class DeliveredLookups:
    """Loads lookups from semicolon-delimited files under ``<folder>/lookups`` and ``<folder>/coupons``."""

    folder: str
    reject_limit: int = STRICT_REJECT_LIMIT

    def lines(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read all files delivered for a table as raw lines with line numbers."""
        if spec.name == COUPONS.name:
            return read_coupon_files(spark, f"{self.folder}/coupons")
        return read_lookup_files(spark, f"{self.folder}/lookups", spec.name)

    def reload(self, warehouse: Warehouse, spec: TableSpec, up_to: date | None) -> int:
        lines = self.lines(warehouse.spark, spec)
        if spec.name == COUPONS.name:
            return load_coupons(warehouse, lines, self.reject_limit).rows
        return load_monthly_snapshot(
            warehouse, lines, spec, up_to, self.reject_limit
        ).rows


@dataclass(frozen=True)
class TableLookupSource:
    """Loads lookups from tables maintained by an upstream system."""

    source: TableReader

    def reload(self, warehouse: Warehouse, spec: TableSpec, up_to: date | None) -> int:
        return warehouse.table(spec).replace(self.source.read(spec))
