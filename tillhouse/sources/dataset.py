"""Read a directory of source tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import strip_padding
from tillhouse.periods import Period
from tillhouse.schemas import TableSpec
from tillhouse.storage.warehouse import Warehouse

WAREHOUSE_PREFIX = "warehouse:"

# A stream processes its backlog in micro-batches of about this size.
BYTES_PER_TRIGGER = 64 * 1024**3


class TableReader(Protocol):
    """Interface for reading tables with unpadded strings, implemented by ``Dataset`` and ``Warehouse``."""

    def read(self, spec: TableSpec) -> DataFrame: ...


class FactSource(Protocol):
    """Interface for reading a date window of a fact table, implemented by ``Dataset`` and ``Database``."""

    def read_window(self, spec: TableSpec, window: Period) -> DataFrame: ...


def _unpad_unless_free_text(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df if spec.free_text else strip_padding(df)


class Dataset:
    """Reads source tables with their declared schemas. Pass ``warehouse:<path>`` to read from a warehouse."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def raw(self, spec: TableSpec) -> DataFrame:
        """Read the table exactly as stored, including padding."""
        if self.folder.startswith(WAREHOUSE_PREFIX):
            table = Warehouse(
                self.spark, self.folder.removeprefix(WAREHOUSE_PREFIX)
            ).table(spec)
            if not table.loads():
                raise LookupError(f"the warehouse has no table {spec.name}")
            return table.read()
        return self.spark.read.schema(spec.schema).parquet(self.path(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        return _unpad_unless_free_text(self.raw(spec), spec)

    def read_all(self, *specs: TableSpec) -> list[DataFrame]:
        return [self.read(spec) for spec in specs]

    def read_window(self, spec: TableSpec, window: Period) -> DataFrame:
        return self.read(spec).filter(window.contains(spec.date_column))

    def stream(self, spec: TableSpec) -> DataFrame:
        """Read the table as a stream that also picks up files added to its directory later."""
        reader = self.spark.readStream.schema(spec.schema).option(
            "maxBytesPerTrigger", BYTES_PER_TRIGGER
        )
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        return _unpad_unless_free_text(
            reader.parquet(f"{self.folder}/{{{spec.name}.parquet}}"), spec
        )
