"""Entry points that compute each report from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.bills import build_bill_totals
from tillhouse.marts.daily import (
    DAILY_REPORT,
    build_daily_report,
    compute_complete_day_conversion,
    compute_rolling_store_kpis,
)
from tillhouse.marts.monthly_sales import (
    SALES_CUBE,
    rank_best_sellers,
    compute_like_for_like_growth,
    build_sales_cube,
    rank_stores_by_month,
)
from tillhouse.marts.report_detail import (
    REPORT_LINES,
    build_corrected_report,
    build_report_lines,
    build_revenue_bridge,
)
from tillhouse.marts.requests import parse_request_periods
from tillhouse.marts.store_report import SalesTables
from tillhouse.periods import FIRST_PERIOD, Period
from tillhouse.schemas import (
    BILLS_HEAD,
    BILLS_ITEM,
    COUPONS,
    REPORT_REQUESTS,
    STORES,
    TRAFFIC,
)
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.warehouse import Warehouse


def report_request_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report request's period, validation status and table name."""
    return parse_request_periods(Dataset(spark, data_dir).read(REPORT_REQUESTS))


def enriched_bill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store report's line items, enriched with store, coupon, promotion and discount."""
    return Warehouse.scratch(spark).store(
        REPORT_LINES, build_report_lines(SalesTables.of(Dataset(spark, data_dir)))
    )


def store_sales_mart_corrected(
    spark: SparkSession, data_dir: str, period: Period = FIRST_PERIOD
) -> DataFrame:
    """Return the store report with deduplicated lines, exact percentage discounts and traffic filtered to the period."""
    return build_corrected_report(SalesTables.of(Dataset(spark, data_dir)), period)


def mart_revenue_bridge(
    spark: SparkSession, data_dir: str, period: Period = FIRST_PERIOD
) -> DataFrame:
    """Return the revenue dropped or duplicated by each join in the store report."""
    return build_revenue_bridge(SalesTables.of(Dataset(spark, data_dir)), period)


def daily_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, coupons, traffic and derived ratios per store and day."""
    warehouse = Warehouse.scratch(spark)
    build_daily_report(warehouse, SalesTables.of(Dataset(spark, data_dir)))
    return warehouse.read(DAILY_REPORT)


def rolling_store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's revenue, bill count, traffic and conversion over a rolling 7-day window."""
    return compute_rolling_store_kpis(
        *Dataset(spark, data_dir).read_all(STORES, BILLS_HEAD, BILLS_ITEM, TRAFFIC)
    )


def bill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bill, with its total reconciled against the point-of-sale total."""
    return build_bill_totals(
        *Dataset(spark, data_dir).read_all(BILLS_HEAD, BILLS_ITEM, COUPONS)
    )


def sales_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by store, month and coupon use, including all subtotals."""
    cube = build_sales_cube(
        *Dataset(spark, data_dir).read_all(STORES, BILLS_HEAD, BILLS_ITEM, COUPONS)
    )
    return Warehouse.scratch(spark).store(SALES_CUBE, cube)


def store_month_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores ranked by monthly revenue, with chain share, growth and year-to-date revenue."""
    return rank_stores_by_month(
        *Dataset(spark, data_dir).read_all(STORES, BILLS_HEAD, BILLS_ITEM)
    )


def top_materials_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles by revenue per store and month."""
    return rank_best_sellers(
        *Dataset(spark, data_dir).read_all(STORES, BILLS_HEAD, BILLS_ITEM)
    )


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain's monthly like-for-like growth, with openings and closures reported separately."""
    return compute_like_for_like_growth(
        *Dataset(spark, data_dir).read_all(STORES, BILLS_HEAD, BILLS_ITEM)
    )


def counted_days_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly conversion over days when every active counter reported all opening hours."""
    return compute_complete_day_conversion(
        *Dataset(spark, data_dir).read_all(STORES, BILLS_HEAD, TRAFFIC)
    )
