"""Discover warehouse tables and register them as Spark SQL temporary views."""

import re

from tillhouse.marts.daily import DAILY_REPORT
from tillhouse.marts.store_report import report_table
from tillhouse.periods import Period
from tillhouse.plans.audit_log import LOGS
from tillhouse.plans.backfill import PERIOD_REPORTS, REJECTED_REQUESTS
from tillhouse.plans.cumulative import (
    CUMULATIVE_REPORT,
    MONTH_MEMBERS,
    RUNNING_TOTALS,
    CUMULATIVE_VISITORS,
)
from tillhouse.plans.fact_loads import refused_table
from tillhouse.plans.file_loads import files_table, rejects_table
from tillhouse.plans.merges import (
    COUPON_CHANGES,
    NULL_KEY_COUPONS,
    TRAFFIC_CHANGES,
    INVALID_MESSAGES,
    LATEST_MESSAGES,
)
from tillhouse.plans.monthly import FINISHED_STEPS
from tillhouse.plans.promo_versions import PROMO_HISTORY
from tillhouse.plans.reporting import SERVING, serving_table
from tillhouse.schemas import FACTS, LOOKUPS, TableSpec
from tillhouse.storage.warehouse import Warehouse

_TABLES = {
    spec.name: spec
    for spec in (
        *FACTS,
        *map(refused_table, FACTS),
        *LOOKUPS,
        *map(files_table, LOOKUPS),
        *map(rejects_table, LOOKUPS),
        SERVING,
        PERIOD_REPORTS,
        REJECTED_REQUESTS,
        *(CUMULATIVE_REPORT, MONTH_MEMBERS, RUNNING_TOTALS, CUMULATIVE_VISITORS),
        *(
            TRAFFIC_CHANGES,
            LATEST_MESSAGES,
            INVALID_MESSAGES,
            COUPON_CHANGES,
            NULL_KEY_COUPONS,
        ),
        DAILY_REPORT,
        PROMO_HISTORY,
        LOGS,
        FINISHED_STEPS,
    )
}
_PERIOD_TABLES = {"report": report_table, "serving": serving_table}
_PERIOD_TABLE_PATTERN = re.compile(r"(report|serving)_([0-9]{8}_to_[0-9]{8})")


def list_stored_tables(warehouse: Warehouse) -> list[TableSpec]:
    """Return specs for the tables written by load, merge and report jobs. Streaming jobs manage their own tables."""
    specs = []
    for name in warehouse.table_names():
        if period_match := _PERIOD_TABLE_PATTERN.fullmatch(name):
            specs.append(
                _PERIOD_TABLES[period_match[1]](Period.from_label(period_match[2]))
            )
        elif name in _TABLES:
            specs.append(_TABLES[name])
    return specs


def register_warehouse(warehouse: Warehouse) -> list[str]:
    """Create a temporary view for each table from ``list_stored_tables`` and return the view names."""
    specs = list_stored_tables(warehouse)
    for spec in specs:
        warehouse.read(spec).createOrReplaceTempView(spec.name)
    return [spec.name for spec in specs]
