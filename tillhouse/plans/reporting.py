"""Build the store report table for a period and publish it for dashboards."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.marts.store_report import (
    REPORT,
    SalesTables,
    roll_up_bill_metrics,
    report_table,
    compute_store_report,
)
from tillhouse.periods import Period
from tillhouse.plans.audit_log import AuditLog
from tillhouse.plans.colocation import colocated_bill_figures
from tillhouse.schemas import BIGINT, DOUBLE, INT, MONEY, TableSpec
from tillhouse.sources.database import Database
from tillhouse.storage.warehouse import Warehouse

REPORT_JOB = "Store report build"

# Dashboards expect monetary amounts as doubles and counts as 32-bit integers.
_SERVING_TYPES = {MONEY: DOUBLE, BIGINT: INT}
SERVING = TableSpec(
    "serving",
    {name: _SERVING_TYPES.get(dtype, dtype) for name, dtype in REPORT.columns.items()},
)


def serving_table(period: Period) -> TableSpec:
    """Return the spec of the per-period serving table used by backfills."""
    return replace(SERVING, name=f"{SERVING.name}_{period.label}")


def store_report_rows(warehouse: Warehouse, period: Period, report: DataFrame) -> int:
    return warehouse.table(report_table(period)).replace(
        report.sortWithinPartitions("plant", "plant_txt")
    )


def build_report(
    warehouse: Warehouse,
    start: date | str,
    end: date | str,
    tables: SalesTables | None = None,
) -> int:
    """Create or overwrite ``report_<start>_to_<end>`` and return its row count.

    Reads from the warehouse unless ``tables`` is given. Invalid dates are rejected before
    anything is written, and the run is recorded in the audit log.
    """
    period = Period.of(start, end)

    def write_report() -> int:
        if tables or not warehouse.bill_buckets():
            return store_report_rows(
                warehouse,
                period,
                compute_store_report(tables or SalesTables.of(warehouse), period),
            )
        with colocated_bill_figures(warehouse, period) as bill_metrics:
            return store_report_rows(
                warehouse,
                period,
                roll_up_bill_metrics(bill_metrics, SalesTables.of(warehouse)),
            )

    return AuditLog(warehouse).logged(REPORT_JOB, write_report)


def publish_report(
    warehouse: Warehouse,
    start: date | str,
    end: date | str,
    database: Database | None = None,
    target: TableSpec = SERVING,
) -> int:
    """Copy a stored report to the serving table, ordered by store, and verify that the row counts match.

    A count that overflows a 32-bit integer fails the copy and leaves the serving table unchanged. If
    ``database`` is given, the serving table is also exported to it under the same name.
    """
    source = warehouse.table(report_table(Period.of(start, end)))
    if not source.loads():
        raise LookupError(f"table {source.spec.name} has not been built")
    report = source.read()
    published_count = warehouse.table(target).replace(
        report.orderBy("plant", "plant_txt")
    )
    if database:
        database.replace(target, warehouse.read(target))
        published_count = database.scan(target).count()
    expected_count = report.count()
    if published_count != expected_count:
        raise RuntimeError(
            f"the serving table has {published_count} rows, but {source.spec.name} has {expected_count}"
        )
    return published_count
