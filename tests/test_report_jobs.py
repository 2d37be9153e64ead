"""Test the single-period, backfill, monthly cumulative and daily report jobs."""

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from tests.made_up import DAY, InMemoryDataset, make_dataframe, line
from tillhouse.marts.daily import DAILY_REPORT, build_daily_report
from tillhouse.marts.store_report import SalesTables, report_table
from tillhouse.periods import FIRST_PERIOD, Period
from tillhouse.plans.audit_log import LOGS, AuditLog
from tillhouse.plans.backfill import PERIOD_REPORTS, backfill_reports, publish_backfill
from tillhouse.plans.cumulative import CUMULATIVE_REPORT, refresh_cumulative_report
from tillhouse.plans.initial_build import create_tables
from tillhouse.plans.reporting import SERVING, build_report, publish_report
from tillhouse.schemas import REPORT_REQUESTS
from tillhouse.sources.database import Database

FEBRUARY_DAY = date(2021, 2, 3)


def sales(spark, lines, **extra_tables) -> SalesTables:
    stores = [("K2", "Mill"), ("K1", "Hall")]
    headers = [(1, "K1", DAY), (2, "K2", DAY)]
    return SalesTables.of(
        InMemoryDataset(
            spark, stores=stores, bills_head=headers, bills_item=lines, **extra_tables
        )
    )


def test_report_is_overwritten_logged_and_published_in_store_order(spark, warehouse):
    assert build_report(warehouse, "20210101", "20210228", sales(spark, [line()])) == 1
    assert (
        build_report(
            warehouse,
            "2021-01-01",
            "2021-02-28",
            sales(spark, [line(2), line(1, netval=1)]),
        )
        == 2
    )
    assert (
        publish_report(warehouse, "20210101", "20210228")
        == publish_report(warehouse, "20210101", "20210228")
        == 2
    )

    assert warehouse.table_names() == ["logs", "report_20210101_to_20210228", "serving"]
    serving_df = warehouse.read(SERVING).select("plant", "revenue", "discount")
    assert serving_df.collect() == [("K1", 21, None), ("K2", 120, None)]
    messages = [entry.log_msg for entry in sorted(warehouse.read(LOGS).collect())]
    assert messages == [
        "Start job",
        "1 rows inserted",
        "End job",
        "Start job",
        "2 rows inserted",
        "End job",
    ]


def test_publish_replaces_database_table_atomically(
    spark, warehouse, in_process_database
):
    database = Database(spark, in_process_database)
    build_report(warehouse, "20210101", "20210228", sales(spark, [line()]))
    for _ in range(2):
        assert publish_report(warehouse, "20210101", "20210228", database) == 1
    with pytest.raises(Exception, match="made-up failure"):
        database.replace(
            SERVING,
            warehouse.read(SERVING).withColumn("plant", raise_error("made-up failure")),
        )
    assert database.scan(SERVING).collect() == warehouse.read(SERVING).collect()


def test_rejects_invalid_dates_and_missing_reports(warehouse):
    with pytest.raises(ValueError):
        build_report(warehouse, "20210101", "20210230")
    with pytest.raises(LookupError):
        publish_report(warehouse, "20210101", "20210228")
    assert warehouse.table_names() == []


def test_publish_fails_on_int32_overflow_with_ansi_mode_disabled(
    spark, warehouse, settings
):
    settings({"spark.sql.ansi.enabled": "false"})
    build_report(
        warehouse, FIRST_PERIOD.start, FIRST_PERIOD.end, sales(spark, [line(qty=2**31)])
    )
    assert warehouse.read(report_table(FIRST_PERIOD)).first().goods_sold == 2**31
    with pytest.raises(Exception, match="OVERFLOW"):
        publish_report(warehouse, FIRST_PERIOD.start, FIRST_PERIOD.end)
    assert warehouse.read(SERVING).isEmpty()


def test_backfill_overwrites_only_requested_periods(spark, warehouse):
    january = (1, DAY, None, None)
    jan_to_feb = (2, None, None, "20210228")
    first_run = backfill_reports(
        warehouse,
        make_dataframe(
            spark, REPORT_REQUESTS, [january, jan_to_feb, (3, None, None, None)]
        ),
        sales(spark, [line()]),
    )
    assert (first_run.reports.count(), first_run.refused_requests) == (2, 1)
    backfill_reports(
        warehouse, make_dataframe(spark, REPORT_REQUESTS, [january]), sales(spark, [])
    )
    assert warehouse.read(PERIOD_REPORTS).select("end_date", "revenue").collect() == [
        (FIRST_PERIOD.end, 120)
    ]


def test_cumulative_refresh_is_incremental_and_idempotent(spark, warehouse):
    coupons = [(None, None, "C1", "P1", 7, 1)]
    february_sales = sales(spark, [line(calday=FEBRUARY_DAY)], coupons=coupons)
    with pytest.raises(ValueError, match="must be applied before"):
        refresh_cumulative_report(warehouse, FEBRUARY_DAY, february_sales)
    refresh_cumulative_report(warehouse, DAY, sales(spark, [line()], coupons=coupons))
    for _ in range(2):
        refresh_cumulative_report(warehouse, FEBRUARY_DAY, february_sales)
    snapshots = warehouse.read(CUMULATIVE_REPORT).select(
        "revenue", "bills_num", "goods_with_promo"
    )
    assert sorted(snapshots.collect()) == [(120, 1, 1), (240, 1, 1)]


def test_empty_month_carries_cumulative_totals_forward(spark, warehouse):
    tables = sales(spark, [line()])
    for day in (DAY, FEBRUARY_DAY):
        refresh_cumulative_report(warehouse, day, tables)
    unreadable_tables = tables._replace(
        bills_item=tables.bills_item.filter("raise_error('read again') IS NULL")
    )
    assert refresh_cumulative_report(warehouse, DAY, unreadable_tables) == 1
    assert (
        warehouse.read(CUMULATIVE_REPORT).select("revenue", "bills_num").collect()
        == [(120, 1)] * 2
    )


def test_daily_rebuild_overwrites_only_requested_day(spark, warehouse):
    build_daily_report(
        warehouse, sales(spark, [line(), line(2), line(calday=FEBRUARY_DAY)])
    )
    updated_sales = sales(spark, [line(netval=1), line(netval=1, calday=FEBRUARY_DAY)])
    assert build_daily_report(warehouse, updated_sales, Period(DAY, DAY)) == 1
    daily_revenue = warehouse.read(DAILY_REPORT).select("report_day", "revenue")
    assert sorted(daily_revenue.collect()) == [(DAY, 21), (FEBRUARY_DAY, 120)]


def test_recreating_tables_clears_derived_reports(spark, warehouse):
    refresh_cumulative_report(warehouse, DAY, sales(spark, [line()]))
    build_daily_report(warehouse, sales(spark, [line()]))
    create_tables(warehouse)
    refresh_cumulative_report(warehouse, DAY, sales(spark, [line(netval=500)]))
    assert [row.revenue for row in warehouse.read(CUMULATIVE_REPORT).collect()] == [520]
    assert warehouse.read(DAILY_REPORT).isEmpty()


def test_publish_backfill_creates_report_and_serving_tables_per_period(
    spark, warehouse
):
    requests = [
        (1, DAY, None, None),
        (2, None, "2021-01-01", "20210131"),
        (3, None, "20210301", "20210301"),
    ]
    summary = publish_backfill(
        warehouse,
        make_dataframe(spark, REPORT_REQUESTS, requests),
        sales(spark, [line(), line(2)]),
    )
    assert sorted(summary.drop("start_date", "end_date").collect()) == [
        ("report_20210101_to_20210131", 2, 2, 2, 240, None, 2),
        ("report_20210301_to_20210301", 1, 0, 0, None, None, None),
    ]
    assert {"serving_20210101_to_20210131", "serving_20210301_to_20210301"} <= set(
        warehouse.table_names()
    )
    assert sorted(
        (run.rows_inserted, run.status) for run in AuditLog(warehouse).runs().collect()
    ) == [
        (0, "finished"),
        (2, "finished"),
    ]
