"""Backfill store reports for multiple requested periods in a single job."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.marts.requests import (
    PERIOD_COLUMNS,
    build_period_reports,
    parse_request_periods,
)
from tillhouse.marts.store_report import REPORT, SalesTables, report_table
from tillhouse.operators.stacking import union_by_name
from tillhouse.periods import Period
from tillhouse.plans.audit_log import AuditLog
from tillhouse.plans.reporting import (
    REPORT_JOB,
    publish_report,
    serving_table,
    store_report_rows,
)
from tillhouse.schemas import BIGINT, BOOLEAN, DATE, INT, MONEY, TEXT, TableSpec
from tillhouse.session import run_concurrently
from tillhouse.sources.database import Database
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

PERIOD_REPORTS = TableSpec(
    "period_reports", {"start_date": DATE, "end_date": DATE, **REPORT.columns}
)
REJECTED_REQUESTS = TableSpec(
    "report_requests_refused",
    {"request_id": BIGINT, "start_date": DATE, "end_date": DATE, "status": TEXT},
)
_TOTAL_COLUMNS = {"revenue": MONEY, "discount": MONEY, "bills_num": INT}
_PUBLISHED_ROWS = TableSpec(
    "published",
    {"table_name": TEXT, "in_report": BOOLEAN, "served": BOOLEAN, **_TOTAL_COLUMNS},
)


class BackfillResult(NamedTuple):
    reports: DataFrame
    refused_requests: int


def backfill_reports(
    warehouse: Warehouse, requests: DataFrame, tables: SalesTables | None = None
) -> BackfillResult:
    """Write the report for each valid requested period and return the report rows per request.

    Existing reports for the requested periods are overwritten, or cleared if a period no longer has
    sales. Other periods are preserved. Requests with invalid or reversed dates go to a rejects table.
    """
    parsed_requests = parse_request_periods(requests)
    rejected_count = warehouse.table(REJECTED_REQUESTS).replace(
        parsed_requests.filter("status != 'ok'")
    )
    if rejected_count:
        logger.warning(
            "%d report requests were refused; see table %s",
            rejected_count,
            REJECTED_REQUESTS.name,
        )

    valid_requests = parsed_requests.filter("status = 'ok'").select(
        "request_id", *PERIOD_COLUMNS
    )
    target = warehouse.table(PERIOD_REPORTS)
    min_date, max_date = valid_requests.agg(
        F.min("start_date"), F.max("end_date")
    ).first()
    if min_date is not None:
        periods = valid_requests.select(*PERIOD_COLUMNS).distinct()
        sales = (tables or SalesTables.of(warehouse)).posted_in(
            Period(min_date, max_date)
        )
        other_periods = target.read().join(periods, PERIOD_COLUMNS, "left_anti")
        target.replace(other_periods.unionByName(build_period_reports(sales, periods)))
    return BackfillResult(
        valid_requests.join(target.read(), PERIOD_COLUMNS).select(
            "request_id", *PERIOD_REPORTS.columns
        ),
        rejected_count,
    )


def _publish_period(
    warehouse: Warehouse, period: Period, database: Database | None
) -> DataFrame:
    """Write the report and serving tables for one backfilled period and return the rows read back from both."""
    period_filter = (
        f"string(start_date) = '{period.start}' AND string(end_date) = '{period.end}'"
    )
    period_df = warehouse.read(PERIOD_REPORTS).filter(period_filter)
    AuditLog(warehouse).logged(
        f"{REPORT_JOB} {period.label}",
        partial(store_report_rows, warehouse, period, period_df),
    )
    publish_report(warehouse, period.start, period.end, database, serving_table(period))
    report_df = warehouse.read(report_table(period)).selectExpr(
        "true AS in_report", "revenue", "discount"
    )
    serving_df = warehouse.read(serving_table(period)).selectExpr(
        "true AS served", "bills_num"
    )
    return union_by_name([report_df, serving_df]).withColumn(
        "table_name", lit(report_table(period).name)
    )


def publish_backfill(
    warehouse: Warehouse,
    requests: DataFrame,
    tables: SalesTables | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Backfill, publish a report and serving table per period, and return their row counts and totals.

    Sales are read once for all periods. A period with no line items gets two empty tables. Rerunning
    all or some of the requests is idempotent.
    """
    backfill_reports(warehouse, requests, tables)
    valid_requests = parse_request_periods(requests).filter("status = 'ok'")
    request_counts = valid_requests.groupBy("table_name", *PERIOD_COLUMNS).agg(
        count("*").alias("requests")
    )
    periods = [
        Period.of(*row)
        for row in request_counts.select(
            *(col(name).cast(TEXT) for name in PERIOD_COLUMNS)
        ).collect()
    ]
    steps = {
        period.label: partial(_publish_period, warehouse, period, database)
        for period in periods
    }
    empty_df = warehouse.spark.range(0).to(_PUBLISHED_ROWS.schema)
    published_df = union_by_name(
        [empty_df, *run_concurrently(warehouse.spark, steps).values()]
    )
    return (
        request_counts.join(published_df, "table_name", "left")
        .groupBy(*request_counts.columns)
        .agg(
            count("in_report").alias("report_rows"),
            count("served").alias("serving_rows"),
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        )
    )
