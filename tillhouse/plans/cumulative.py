"""Incrementally refresh the cumulative store report, reading each month's line items only once."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.dates import month_start
from tillhouse.marts.store_report import (
    REPORT,
    ADDITIVE_METRICS,
    SalesTables,
    finalize_report,
    compute_bill_and_coupon_metrics,
    sum_metrics,
)
from tillhouse.operators.joins import disable_broadcast
from tillhouse.operators.stacking import union_by_name
from tillhouse.periods import REPORTING_START, Period
from tillhouse.schemas import BIGINT, DATE, MONEY, TEXT, TableSpec
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize, materialize_with_metrics
from tillhouse.storage.warehouse import Warehouse

_COUNT_METRICS = ("bills_num", "goods_with_promo")
_METRIC_COLUMNS = {
    "revenue": MONEY,
    "discount": MONEY,
    "goods_sold": BIGINT,
    **dict.fromkeys(_COUNT_METRICS, BIGINT),
}
_MEMBER_COLUMNS = {"plant": TEXT, "billnum": BIGINT, "coupon_num": TEXT}

# State tables: monthly contributions per member (a bill or coupon number) and running totals per store.
MONTH_MEMBERS = TableSpec(
    "cumulative_members", {"period_end": DATE, **_MEMBER_COLUMNS, **_METRIC_COLUMNS}
)
RUNNING_TOTALS = TableSpec(
    "cumulative_totals", {"period_end": DATE, "plant": TEXT, **_METRIC_COLUMNS}
)
CUMULATIVE_VISITORS = TableSpec(
    "cumulative_visitors", {"period_end": DATE, "plant": TEXT, "quantity": BIGINT}
)
CUMULATIVE_REPORT = TableSpec(
    "cumulative_report", {"period_end": DATE, **REPORT.columns}
)


def _compute_month_members(
    month_sales: SalesTables, prior_members: DataFrame
) -> DataFrame:
    """Aggregate the month by store and bill or coupon number. Only new members add to the distinct counts.

    Prior members are scanned once and filtered to the row where each was first counted. Prior bills
    are also pruned to this month's bill number range.
    """
    metrics = compute_bill_and_coupon_metrics(month_sales)
    coupon_keys = (
        metrics.filter("coupon_num IS NOT NULL")
        .select("plant", "coupon_num")
        .distinct()
    )
    members = union_by_name([metrics.filter("bills_num IS NOT NULL"), coupon_keys])
    current_members, bill_range = materialize_with_metrics(
        members, first=F.min("billnum"), last=F.max("billnum")
    )
    in_range = col("billnum").between(lit(bill_range["first"]), lit(bill_range["last"]))
    first_occurrences = prior_members.filter(
        (in_range & expr("bills_num = 1")) | expr("goods_with_promo = 1")
    )
    known_keys = first_occurrences.select(
        *(col(name).alias(f"known_{name}") for name in _MEMBER_COLUMNS)
    )
    join_condition = expr(
        "plant = known_plant AND billnum <=> known_billnum AND coupon_num <=> known_coupon_num"
    )
    return current_members.join(
        disable_broadcast(known_keys), join_condition, "left"
    ).select(
        *_MEMBER_COLUMNS,
        *ADDITIVE_METRICS,
        expr("known_plant IS NULL AND billnum IS NOT NULL")
        .cast(BIGINT)
        .alias("bills_num"),
        expr("known_plant IS NULL AND coupon_num IS NOT NULL")
        .cast(BIGINT)
        .alias("goods_with_promo"),
    )


def _get_running_totals(
    warehouse: Warehouse, tables: SalesTables, month: Period
) -> DataFrame:
    """Write and return month-end running totals per store. Sales aren't reread if the month's members are stored."""
    members_table, totals_table = map(warehouse.table, (MONTH_MEMBERS, RUNNING_TOTALS))
    period_end = col("period_end")
    if not members_table.has_load(month.label):
        month_members = _compute_month_members(
            tables.posted_in(month), members_table.read().filter(period_end < month.end)
        )
        members_table.append(
            month_members.withColumn("period_end", lit(month.end)), month.label
        )

    increment = (
        members_table.read()
        .filter(period_end == month.end)
        .select(*RUNNING_TOTALS.columns)
    )
    previous_totals = totals_table.read().filter(
        period_end == month.start - timedelta(days=1)
    )
    running_totals = (
        previous_totals.unionByName(increment)
        .groupBy("plant")
        .agg(*sum_metrics(*_COUNT_METRICS))
    )
    totals_table.append(
        running_totals.withColumn("period_end", lit(month.end)), month.label
    )
    return totals_table.read().filter(period_end == month.end)


def _get_all_time_visitors(
    warehouse: Warehouse, traffic: DataFrame, month: Period
) -> DataFrame:
    """Write month-end running footfall totals per store and return them with any later or undated readings."""
    target = warehouse.table(CUMULATIVE_VISITORS)
    day = col("traffic_date")
    period_end = col("period_end")
    increment = traffic.filter(
        day <= month.end
        if month.start == REPORTING_START
        else month.contains("traffic_date")
    )
    by_store = union_by_name(
        [target.read().filter(period_end == month.start - timedelta(days=1)), increment]
    ).groupBy("plant")
    target.append(
        by_store.agg(
            F.sum("quantity").alias("quantity"), lit(month.end).alias("period_end")
        ),
        month.label,
    )
    return union_by_name(
        [
            target.read().filter(period_end == month.end),
            traffic.filter(day.isNull() | (day > month.end)),
        ]
    )


def refresh_cumulative_report(
    warehouse: Warehouse, day: date | str, tables: SalesTables | None = None
) -> int:
    """Add the month containing ``day`` to the cumulative report and return the new snapshot's row count.

    Months must be applied in order from ``REPORTING_START``. The refresh is idempotent, and rerunning
    it completes an interrupted run. Later changes to an applied month's line items and footfall
    are not picked up.
    """
    month = Period.month_of(day)
    report = warehouse.table(CUMULATIVE_REPORT)
    previous_month = Period.month_of(month.start - timedelta(days=1))
    if month.start != REPORTING_START and not report.has_load(previous_month.label):
        raise ValueError(
            f"the month ending {previous_month.end} must be applied before the one ending {month.end}"
        )

    tables = tables or SalesTables.of(warehouse)
    steps = {
        "totals": partial(_get_running_totals, warehouse, tables, month),
        "visitors": partial(_get_all_time_visitors, warehouse, tables.traffic, month),
    }
    totals, visitors = run_concurrently(warehouse.spark, steps).values()
    return report.append(
        finalize_report(totals, tables.stores, visitors, ["period_end"]), month.label
    )


def refresh_cumulative_months(
    warehouse: Warehouse, period: Period, tables: SalesTables | None = None
) -> None:
    """Refresh the cumulative report sequentially for each month that overlaps the period.

    Every snapshot includes all-time footfall, so readings are pre-aggregated by store and month once per run.
    """
    tables = tables or SalesTables.of(warehouse)
    by_store_month = tables.traffic.groupBy(
        "plant", month_start("traffic_date").alias("traffic_date")
    )
    monthly_visitors = materialize(
        by_store_month.agg(F.sum("quantity").alias("quantity"))
    )
    for month in period.months():
        refresh_cumulative_report(
            warehouse, month.start, tables._replace(traffic=monthly_visitors)
        )
