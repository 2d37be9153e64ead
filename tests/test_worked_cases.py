"""Query tests on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from math import log

import pytest

from tests.made_up import DAY, line, write_tables
from tillhouse.analytics import queries as analytics
from tillhouse.marts import queries as marts
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.streaming import queries as streams

JANUARY, FEBRUARY, MARCH, APRIL = (date(2021, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def result(spark, tmp_path):
    """Run a query on the given tables and return the selected columns as sorted tuples, nulls first."""

    def run_query(query, columns: str, **tables) -> list[tuple]:
        rows = (
            query(spark, write_tables(tmp_path, **tables))
            .select(*columns.split())
            .collect()
        )
        return sorted(
            map(tuple, rows),
            key=lambda row: [(value is not None, value) for value in row],
        )

    return run_query


def make_lookup_file_lines(target: str, files: dict[date, list[str]]) -> list[tuple]:
    return [
        (target, day, *line)
        for day, lines in files.items()
        for line in enumerate(["header", *lines], 1)
    ]


def test_header_only_delivery_removes_all_previous_rows(result):
    files = {
        JANUARY: ["K1;Hall", "K2;Mill"],
        FEBRUARY: ["K1;Hall", "too;many;fields"],
        MARCH: [],
        APRIL: ["K1;Hall"],
    }
    columns = "delivered_on readable added_rows removed_rows"
    assert result(
        quality.lookup_delivery_changes,
        columns,
        lookup_file_lines=make_lookup_file_lines("stores", files),
    ) == [
        (JANUARY, True, 2, 0),
        (FEBRUARY, False, 0, 0),
        (MARCH, True, 0, 2),
        (APRIL, True, 1, 0),
    ]


def test_like_for_like_excludes_stores_opened_or_closed_in_either_month(result):
    sales = {
        "OLD": {(1, 1): 100, (2, 1): 50, (2, 28): 60, (3, 31): 132},
        "NEW": {(1, 20): 10, (2, 15): 40, (3, 31): 48},
        "GONE": {(1, 1): 70, (2, 5): 7},
    }
    bills = [
        (plant, date(2021, *day), amount)
        for plant, days in sales.items()
        for day, amount in days.items()
    ]
    assert result(
        marts.like_for_like_growth,
        "sale_month comparable_stores opened_revenue closed_revenue like_for_like_growth",
        stores=[(plant, None) for plant in sales],
        bills_head=[(bill, plant, day) for bill, (plant, day, _) in enumerate(bills)],
        bills_item=[
            line(bill, netval=amount, tax=0, calday=day)
            for bill, (_, day, amount) in enumerate(bills)
        ],
    ) == [
        (JANUARY, 0, 180, 0, None),
        (FEBRUARY, 1, 30, 63, pytest.approx(0.1)),
        (MARCH, 2, 0, 7, pytest.approx(0.2)),
    ]


def test_discount_restatement_compares_historical_and_current_terms(result):
    files = {FEBRUARY: ["P1;;1;7;5", "P2;;2;7;250"], MARCH: ["P1;;1;7;8"]}
    assert result(
        plans.discount_restatement,
        "sale_month coupon_promo redemptions unlisted_then unlisted_now discount_then discount_now restated",
        lookup_file_lines=make_lookup_file_lines("promos", files),
        coupons=[
            (None, None, number, code, 7, 1)
            for number, code in (("C1", "P1"), ("C2", "P1 "), ("C3", "P2"))
        ],
        bills_item=[
            line(calday=DAY),
            line(calday=FEBRUARY),
            line(calday=FEBRUARY),
            line(tax=None),
        ],
    ) == [
        (JANUARY, "P1", 1, 1, 0, 0, 8, 8),
        (JANUARY, "P2", 1, 1, 1, 0, 0, 0),
        (FEBRUARY, "P1", 2, 0, 0, 10, 16, 6),
        (FEBRUARY, "P2", 2, 0, 2, 480, 0, -480),
    ]


NEXT_DAY = date(2021, 1, 16)
STORES = [("K1", "Hall"), ("K2", "Mill")]
# Bill 1 has headers in both stores, a duplicate line and a line posted in February. Bill 3 has no header.
SALES = {
    "stores": STORES,
    "bills_head": [
        (1, "K2", DAY),
        (1, "K1 ", NEXT_DAY),
        (2, "K2", DAY),
        (2, "K2", DAY),
    ],
    "bills_item": [
        line(1, 7, 2, 100, 20),
        line(1, 7, 2, 100, 20),
        line(1, 8, 1, 50, 10, FEBRUARY),
        line(2, 7, 1, 70, 10, NEXT_DAY),
        line(3, 9, 1, 20, 0),
    ],
    "coupons": [
        (None, None, "C1", "P1", 7, 1),
        (None, None, "C2", "P2", 7, 1),
        (None, None, "C2", "P2", 5, 2),
    ],
    "promos": [("P1", None, 1, 7, 15), ("P2", None, 2, 7, 25)],
    "traffic": [
        ("K1", DAY, time, "F1", count)
        for time, count in (("090000", 4), ("093000", 6), ("120000", 2))
    ],
}
CASES = {
    marts.bill_totals: (
        "billnum line_rows materials gross coupons_used",
        [(1, 3, 2, 300, 2), (2, 1, 1, 80, 1), (3, 1, 1, 20, 0)],
    ),
    marts.store_month_ranking: (
        "plant sale_month revenue month_rank chain_share growth year_to_date",
        [
            ("K1", JANUARY, 240, 1, 0.75, None, 240),
            ("K1", FEBRUARY, 60, 1, 1, -0.75, 300),
            ("K2", JANUARY, 80, 2, 0.25, None, 80),
        ],
    ),
    marts.top_materials_by_store: (
        "plant sale_month place material revenue bills_num",
        [
            ("K1", JANUARY, 1, 7, 240, 1),
            ("K1", FEBRUARY, 1, 8, 60, 1),
            ("K2", JANUARY, 1, 7, 80, 1),
        ],
    ),
    marts.store_sales_mart_corrected: (
        "plant revenue discount goods_sold traffic",
        [("K1", 180, 30, 3, 12), ("K2", 80, 0, 1, 0)],
    ),
    marts.daily_store_report: (
        "plant report_day revenue bills_num coupons_used traffic",
        [
            ("K1", DAY, 240, 1, 2, 12),
            ("K1", FEBRUARY, 60, 1, 0, 0),
            ("K2", NEXT_DAY, 80, 1, 0, 0),
        ],
    ),
    quality.bill_header_conflicts: (
        "billnum kind excess_revenue",
        [(1, "plant_conflict", 300), (2, "repeat", 80)],
    ),
    quality.late_line_report: (
        "lag_days line_rows revenue other_month_revenue",
        [(0, 2, 240, 0), (1, 1, 80, 0), (17, 1, 60, 60)],
    ),
    analytics.material_abc_classes: (
        "material revenue cumulative_share abc_class",
        [(7, 320, 0.8, "A"), (8, 60, 0.95, "B"), (9, 20, 1, "C")],
    ),
    analytics.price_change_history: (
        "material first_day price units previous_price",
        [
            (7, DAY, 60, 4, None),
            (7, NEXT_DAY, 80, 1, 60),
            (8, FEBRUARY, 60, 1, None),
            (9, DAY, 20, 1, None),
        ],
    ),
    analytics.promo_performance: (
        "coupon_promo coupons_used bills revenue report_cost exact_cost",
        [("P1", 1, 1, 240, 30, 30), ("P2", 1, 1, 240, 0, 60)],
    ),
    analytics.traffic_heatmap: (
        "weekday_no hour_of_day visitors share is_peak",
        [(5, 9, 6, 0.75, True), (5, 12, 2, 0.25, False)],
    ),
    analytics.traffic_missing_hours: (
        "first_hour last_hour hours_missing",
        [(10, 11, 2), (13, 21, 9)],
    ),
    analytics.coupon_sharing_rings: (
        "bill ring_id ring_bills shared_numbers",
        [(1, 1, 2, 1), (2, 1, 2, 1)],
    ),
    marts.mart_revenue_bridge: (
        "stage_no row_count revenue dropped_revenue added_revenue",
        [
            (1, 5, 400, 0, 0),
            (2, 8, 760, 20, 380),
            (3, 8, 760, 0, 0),
            (4, 12, 1240, 0, 480),
            (5, 12, 1240, 0, 0),
        ],
    ),
    marts.rolling_store_kpis: (
        "plant report_day revenue_7d bills_7d traffic_7d",
        [
            *(("K1", date(2021, 1, day), 240, 1, 12) for day in range(15, 22)),
            *(("K1", date(2021, 1, day), 0, 0, 0) for day in range(22, 32)),
            ("K1", FEBRUARY, 60, 1, 0),
            ("K2", NEXT_DAY, 80, 1, 0),
        ],
    ),
    quality.table_counts: (
        "table_name row_count repeated_rows",
        [
            ("bills_head", 4, 1),
            ("bills_item", 5, 1),
            ("coupons", 3, 0),
            ("promo_types", 0, 0),
            ("promos", 2, 0),
            ("stores", 2, 0),
            ("traffic", 3, 0),
        ],
    ),
    quality.referential_integrity_report: (
        "child_table parent_table null_key_rows orphan_rows single_rows multiple_rows",
        [
            ("bills_head", "bills_item", 0, 0, 2, 2),
            ("bills_head", "stores", 0, 0, 4, 0),
            ("bills_item", "bills_head", 0, 1, 0, 4),
            ("coupons", "bills_item", 0, 1, 0, 2),
            ("coupons", "promos", 0, 0, 3, 0),
            ("coupons", "stores", 3, 0, 0, 0),
            ("promos", "promo_types", 0, 2, 0, 0),
            ("traffic", "stores", 0, 0, 3, 0),
        ],
    ),
    quality.coupon_redemption_checks: (
        "coupon_num bill no_line wrong_store wrong_material reused",
        [
            ("C1", 1, False, True, False, False),
            ("C2", 1, False, True, False, True),
            ("C2", 2, True, True, True, True),
        ],
    ),
    quality.bill_lines_clean: (
        "billnum material copies verdict",
        [
            (1, 7, 2, "position_conflict"),
            (1, 8, 1, "position_conflict"),
            (2, 7, 1, "ok"),
            (3, 9, 1, "no_header"),
        ],
    ),
    quality.traffic_clean: (
        "traffic_time verdict",
        [("090000", "superseded"), ("093000", "ok"), ("120000", "ok")],
    ),
    quality.key_skew_report: (
        "table_name column_name distinct_values top_value top_rows",
        [
            ("bills_head", "billnum", 2, "1", 2),
            ("bills_head", "calday", 2, "2021-01-15", 3),
            ("bills_head", "plant", 2, "K2", 3),
            ("bills_item", "billnum", 3, "1", 3),
            ("bills_item", "calday", 3, "2021-01-15", 3),
            ("bills_item", "material", 3, "7", 3),
            ("traffic", "frame_id", 1, "F1", 3),
            ("traffic", "plant", 1, "K1", 3),
            ("traffic", "traffic_date", 1, "2021-01-15", 3),
        ],
    ),
    quality.distribution_skew_report: (
        "table_name segments max_rows empty_segments",
        [
            (table, segments, max_rows, segments - key_count)
            for table, max_rows, key_count in (
                ("bills_head", 2, 2),
                ("bills_item", 3, 3),
                ("traffic", 3, 1),
            )
            for segments in (8, 64, 512)
        ],
    ),
}


@pytest.mark.parametrize("query", CASES)
def test_query_returns_expected_rows(result, query):
    columns, expected = CASES[query]
    assert result(query, columns, **SALES) == expected


def test_cube_counts_each_bill_once_per_subtotal(result):
    rows = result(
        marts.sales_dashboard_cube,
        "plant sale_month with_coupon revenue bills_num",
        **SALES,
    )
    cells = {row[:3]: row[3:] for row in rows}
    assert len(rows) == 19
    assert cells[None, None, None] == (380, 2) and cells[None, None, False] == (140, 2)
    assert cells["K1", None, None] == (300, 1) and cells["K1", JANUARY, True] == (
        240,
        1,
    )


def test_uplift_baseline_covers_exactly_four_weeks(result):
    pre_promo_lines = [
        line(3, qty=14, calday=DAY - timedelta(days=28)),
        line(4, qty=99, calday=DAY - timedelta(days=29)),
    ]
    tables = {
        "bills_item": [
            line(1, qty=2),
            line(2, qty=4, calday=NEXT_DAY),
            *pre_promo_lines,
        ],
        "coupons": [(None, None, "C1", "P1", 7, bill) for bill in (1, 1, 2)],
        "promos": SALES["promos"],
    }
    assert result(
        analytics.promo_uplift, "units_during units_before uplift", **tables
    ) == [(6, 14, 6)]


def test_elasticity_is_minus_two_when_doubling_price_quarters_demand(result):
    lines = [
        line(week, material, qty, qty * price, 0, DAY + timedelta(weeks=week))
        for material, weeks in ((7, 8), (8, 7))
        for week, (qty, price) in zip(range(weeks), [(16, 1), (4, 2)] * 4)
    ]
    (fit,) = result(
        analytics.price_elasticity,
        "material weeks elasticity intercept",
        bills_item=lines,
    )
    assert fit == pytest.approx((7, 8, -2, log(16)))


def test_anomaly_requires_min_readings_and_score_above_threshold(result):
    counts = {
        "SPIKE": [10, 12, 14, 16, 100],
        "EDGE": [10, 10, 10, 16],
        "FEW": [1, 1, 100],
    }
    traffic = [
        ("K1", DAY + timedelta(days=day), "100000", counter, count)
        for counter, daily_counts in counts.items()
        for day, count in enumerate(daily_counts)
    ]
    actual = result(
        analytics.traffic_anomalies,
        "frame_id quantity usual spread score",
        stores=STORES,
        traffic=traffic,
    )
    assert actual == [("SPIKE", 100, 14, 2, 43)]


def test_imputed_hour_scales_with_daily_traffic(result):
    normal_day = [("K1", DAY, f"{hour:02}0000", "F1", hour) for hour in range(9, 22)]
    busy_day = [
        ("K1", NEXT_DAY, f"{hour:02}0000", "F1", 2 * hour)
        for hour in range(9, 22)
        if hour != 12
    ]
    actual = result(
        analytics.traffic_gap_fill,
        "traffic_date hour_of_day estimate",
        stores=STORES,
        traffic=normal_day + busy_day,
    )
    assert actual == [(NEXT_DAY, 12, pytest.approx(24))]


def test_deleted_and_reinserted_promotion_starts_new_version(result):
    files = {
        JANUARY: ["P1;;1;7;9", "P1;;1;7;5"],
        FEBRUARY: ["malformed"],
        MARCH: [],
        APRIL: ["P1;;1;7;5"],
    }
    columns = "version_no discount valid_from valid_to"
    actual = result(
        plans.promo_history,
        columns,
        lookup_file_lines=make_lookup_file_lines("promos", files),
    )
    assert actual == [(1, 5, JANUARY, MARCH), (2, 5, APRIL, None)]


def at(minutes: int) -> datetime:
    return datetime(2021, 1, 15, 10) + timedelta(minutes=minutes)


def logged(*calls: tuple[int, str, str]) -> list[tuple]:
    return [
        (call_id, at(minute), level, message, "Load", None)
        for call_id, (minute, level, message) in enumerate(calls)
    ]


def test_job_runs_are_delimited_by_start_messages(result):
    finished = [
        (1, "info", "Start job"),
        (2, "INFO", "12 rows inserted"),
        (2, "warn", "x"),
        (3, "INFO", "End job"),
    ]
    failed = [(4, "INFO", "Start job"), (5, "Error", "End job")]
    calls = logged(
        (0, "ERROR", "before any run"), *finished, *failed, (6, "INFO", "Start job")
    )
    assert result(
        plans.job_run_durations,
        "start_call_id seconds rows_inserted errors status",
        log_calls=calls,
    ) == [
        (1, 120, 12, 0, "finished"),
        (5, None, None, 1, "failed"),
        (7, None, None, 0, "open"),
    ]


def test_error_burst_window_end_is_exclusive(result):
    calls = logged(
        (0, "ERROR", ""),
        (10, "error", ""),
        (30, "INFO", ""),
        (59, "ERROR", ""),
        (60, "ERROR", ""),
    )
    assert result(
        streams.stream_error_bursts, "window_start errors calls", log_calls=calls
    ) == [(at(0), 3, 4)]


def test_gap_of_exactly_ninety_minutes_does_not_split_session(result):
    feed = [
        (minute, at(minute), "K1", None, None, "F1", None)
        for minute in (181, 0, 90, 90)
    ]
    actual = result(
        streams.stream_counter_sessions,
        "first_sent_at messages silence_seconds",
        traffic_feed=feed,
    )
    assert actual == [(at(0), 2, None), (at(181), 1, 91 * 60)]
