"""A collection of tables under one root folder on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import BILLS_HEAD, BILLS_ITEM, TableSpec
from tillhouse.storage.bucketed import BucketedTable
from tillhouse.storage.filesystem import glob_paths, touch
from tillhouse.storage.scratch import scratch_path
from tillhouse.storage.table import Table

_BILL_TABLES = {BILLS_HEAD.name, BILLS_ITEM.name}


class Warehouse:
    """Provides access to tables by their ``TableSpec``. It is stateless, so any session can open it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in temporary scratch storage, for experiments and ad hoc queries."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def colocate_bills(self, buckets: int) -> None:
        """Bucket bill headers and lines identically by bill number, for every load in any session.

        This must be set before either table is first written. Repeating it with the same bucket count is a no-op.
        """
        current_buckets = self.bill_buckets()
        if (
            buckets < 1
            or current_buckets != buckets
            and (current_buckets or _BILL_TABLES & set(self.table_names()))
        ):
            raise ValueError(
                f"the bill tables can't be stored in {buckets} buckets; their layout is chosen once"
            )
        touch(self.spark, f"{self.root}/_bill_buckets={buckets}")

    def bill_buckets(self) -> int:
        """Return the bucket count of the bill tables, or 0 if they are partitioned by day."""
        markers = glob_paths(self.spark, f"{self.root}/_bill_buckets=*")
        return int(markers[0].rpartition("=")[2]) if markers else 0

    def table(self, spec: TableSpec) -> Table:
        path = f"{self.root}/{spec.name}"
        if spec.name in _BILL_TABLES and (buckets := self.bill_buckets()):
            return BucketedTable(self.spark, path, spec, "billnum", buckets)
        return Table(self.spark, path, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        self.table(spec).replace(df)
        return self.read(spec)

    def table_names(self) -> list[str]:
        markers = glob_paths(self.spark, f"{self.root}/*/load=*/_SUCCESS")
        return sorted({marker.split("/")[-3] for marker in markers})
