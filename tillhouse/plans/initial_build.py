"""Run the initial warehouse build, from table creation to the published report."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.functions.amounts import gross
from tillhouse.marts.store_report import REPORT, report_table
from tillhouse.periods import Period
from tillhouse.plans.audit_log import LOGS
from tillhouse.plans.fact_loads import append_window
from tillhouse.plans.lookups import LookupSource
from tillhouse.plans.reporting import SERVING, build_report, publish_report
from tillhouse.plans.views import list_stored_tables
from tillhouse.schemas import BIGINT, BILLS_ITEM, FACTS, LOOKUPS, MONEY, TRAFFIC
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import FactSource
from tillhouse.storage.warehouse import Warehouse


def create_tables(warehouse: Warehouse) -> None:
    """Recreate the seven fact and lookup tables and the audit log, and truncate any derived tables."""
    tables = [
        warehouse.table(spec)
        for spec in (*FACTS, *LOOKUPS, LOGS, *list_stored_tables(warehouse))
    ]
    run_concurrently(
        warehouse.spark, {table.spec.name: table.recreate for table in tables}
    )


def build_warehouse(
    warehouse: Warehouse,
    lookups: LookupSource,
    facts: FactSource,
    start: date | str,
    end: date | str,
) -> DataFrame:
    """Create the tables, load the lookups and the period's facts, then build and publish the report.

    Returns the result of ``compute_control_totals``. The build is idempotent.
    """
    period = Period.of(start, end)
    create_tables(warehouse)
    lookup_loads = {
        spec.name: partial(lookups.reload, warehouse, spec, None) for spec in LOOKUPS
    }
    fact_loads = {
        spec.name: partial(append_window, warehouse, facts, spec, start, end)
        for spec in FACTS
    }
    run_concurrently(warehouse.spark, lookup_loads | fact_loads)
    build_report(warehouse, start, end)
    publish_report(warehouse, start, end)
    return compute_control_totals(warehouse, period)


def compute_control_totals(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return row counts per table, with revenue and visitor totals to reconcile the facts with the period's report."""
    specs = {spec.name: spec for spec in (*FACTS, *LOOKUPS, SERVING, LOGS)} | {
        REPORT.name: report_table(period)
    }
    revenue_exprs = {BILLS_ITEM.name: F.sum(gross()), REPORT.name: F.sum("revenue")}
    visitor_exprs = {TRAFFIC.name: F.sum("quantity"), REPORT.name: F.sum("traffic")}
    totals = [
        warehouse.read(spec).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            revenue_exprs.get(name, lit(None)).cast(MONEY).alias("revenue"),
            visitor_exprs.get(name, lit(None)).cast(BIGINT).alias("visitors"),
        )
        for name, spec in specs.items()
    ]
    return reduce(DataFrame.unionByName, totals)
