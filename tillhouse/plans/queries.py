"""Run jobs against a directory of source tables in a scratch warehouse and return their output."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.store_report import SalesTables, report_table
from tillhouse.operators.stacking import union_by_name
from tillhouse.periods import FIRST_PERIOD, REPORTING_START, Period
from tillhouse.plans.audit_log import AuditLog, sessionize_job_runs
from tillhouse.plans.backfill import backfill_reports, publish_backfill
from tillhouse.plans.colocation import compute_header_day_totals
from tillhouse.plans.cumulative import CUMULATIVE_REPORT, refresh_cumulative_months
from tillhouse.plans.lookups import TableLookupSource
from tillhouse.plans.maintenance import maintain_warehouse
from tillhouse.plans.merges import merge_coupons, merge_traffic
from tillhouse.plans.promo_versions import (
    PROMO_HISTORY,
    build_promo_history,
    compute_promo_versions,
)
from tillhouse.plans.reporting import SERVING, build_report, publish_report
from tillhouse.plans.restatement import restate_discounts
from tillhouse.schemas import (
    BILLS_HEAD,
    BILLS_ITEM,
    COUPON_FILE_LINES,
    COUPONS,
    FACTS,
    LOG_CALLS,
    LOOKUP_FILE_LINES,
    PROMOS,
    REPORT_REQUESTS,
    STORES,
    TRAFFIC,
    TRAFFIC_FEED,
)
from tillhouse.session import run_concurrently, shuffle_partitions
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

LAST_CUMULATIVE_MONTH = date(2021, 5, 1)
FIRST_HALF_YEAR = Period.of("2020-12-01", "2021-05-31")
MIDWINTER_PERIOD = Period.of("2021-01-15", "2021-02-15")


def store_sales_mart(
    spark: SparkSession, data_dir: str, period: Period = FIRST_PERIOD
) -> DataFrame:
    """Return the per-store report for a period: revenue, discounts, goods sold, bills, footfall and derived ratios."""
    warehouse = Warehouse.scratch(spark)
    build_report(
        warehouse, period.start, period.end, SalesTables.of(Dataset(spark, data_dir))
    )
    return warehouse.read(report_table(period))


def serving_copy(
    spark: SparkSession, data_dir: str, period: Period = FIRST_PERIOD
) -> DataFrame:
    """Return the store report as published to the dashboard serving table."""
    warehouse = Warehouse.scratch(spark)
    build_report(
        warehouse, period.start, period.end, SalesTables.of(Dataset(spark, data_dir))
    )
    publish_report(warehouse, period.start, period.end)
    return warehouse.read(SERVING)


def mart_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store report for each valid report request."""
    dataset = Dataset(spark, data_dir)
    return backfill_reports(
        Warehouse.scratch(spark), dataset.read(REPORT_REQUESTS), SalesTables.of(dataset)
    ).reports


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, last_month: date = LAST_CUMULATIVE_MONTH
) -> DataFrame:
    """Return the month-end snapshots of the cumulative store report."""
    warehouse = Warehouse.scratch(spark)
    tables = SalesTables.of(Dataset(spark, data_dir))
    refresh_cumulative_months(warehouse, Period(REPORTING_START, last_month), tables)
    return warehouse.read(CUMULATIVE_REPORT)


def traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the counter feed into the footfall table and return the result."""
    warehouse = Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    warehouse.table(TRAFFIC).replace(dataset.read(TRAFFIC))
    return merge_traffic(warehouse, dataset.read(TRAFFIC_FEED))


def coupons_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next delivery into the coupon table and return the result."""
    warehouse = Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    warehouse.table(COUPONS).replace(dataset.read(COUPONS))
    return merge_coupons(warehouse, dataset.read(COUPON_FILE_LINES))


def promo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each promotion's terms with its effective date range."""
    warehouse = Warehouse.scratch(spark)
    build_promo_history(warehouse, Dataset(spark, data_dir).read(LOOKUP_FILE_LINES))
    return warehouse.read(PROMO_HISTORY)


def _create_colocated_warehouse(spark: SparkSession) -> Warehouse:
    """Create a bucketed scratch warehouse, capped at a few buckets per core since each load writes a file per bucket."""
    warehouse = Warehouse.scratch(spark)
    warehouse.colocate_bills(
        min(shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism)
    )
    return warehouse


def bills_colocated_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by header store and day, using copies of the bill tables bucketed by bill number."""
    warehouse = _create_colocated_warehouse(spark)
    dataset = Dataset(spark, data_dir)
    loads = {
        spec.name: partial(warehouse.table(spec).append, dataset.raw(spec))
        for spec in (BILLS_HEAD, BILLS_ITEM)
    }
    run_concurrently(spark, loads)
    return compute_header_day_totals(warehouse)


def backfill_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish report and serving tables for each valid requested period and return their row counts and totals."""
    dataset = Dataset(spark, data_dir)
    return publish_backfill(
        Warehouse.scratch(spark), dataset.read(REPORT_REQUESTS), SalesTables.of(dataset)
    )


def discount_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion's monthly discounts under point-in-time terms and current terms."""
    lookup_lines, *sales = Dataset(spark, data_dir).read_all(
        LOOKUP_FILE_LINES, COUPONS, BILLS_ITEM
    )
    return restate_discounts(materialize(compute_promo_versions(lookup_lines)), *sales)


def audit_log_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the jobs' log calls to the audit log and return its contents."""
    audit_log = AuditLog(Warehouse.scratch(spark))
    audit_log.append_calls(Dataset(spark, data_dir).read(LOG_CALLS))
    return audit_log.read()


def job_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged job run with its duration, rows inserted, errors and status."""
    return sessionize_job_runs(Dataset(spark, data_dir).read(LOG_CALLS))
