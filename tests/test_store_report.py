"""Tests for the store report's calculation rules, with one store per case and hand-calculated expected values."""

from datetime import date

import pytest

from tests.made_up import DAY, InMemoryDataset, line
from tillhouse.marts.report_detail import build_corrected_report, build_revenue_bridge
from tillhouse.marts.store_report import SalesTables, compute_store_report
from tillhouse.periods import FIRST_PERIOD

PROMOS = [
    ("SUM50", "", 1, 7, 50),
    ("PCT20", "", 2, 7, 20),
    ("PCT240", "", 2, 7, 240),
    ("MINUS150", "", None, 7, -150),
    ("TWICE", "", 1, 7, 50),
    ("TWICE", "", 1, 7, 50),
    ("OTHER", "", 1, 8, 50),
]

# By default, each case's store has one bill with one line: 2 units for 100 plus 20 tax.
CASES = {
    "no coupon": (
        {},
        {
            "revenue": 120,
            "discount": None,
            "revenue_no_discounts": None,
            "goods_with_discount": 0,
        },
    ),
    "fixed sum": (
        {"codes": ["SUM50"]},
        {"discount": 50, "revenue_no_discounts": 70, "goods_with_discount": 0.5},
    ),
    "percentage below 100": (
        {"codes": ["PCT20"]},
        {"discount": 0, "revenue_no_discounts": 120},
    ),
    "percentage from 100": (
        {"codes": ["PCT240"]},
        {"discount": 240, "revenue_no_discounts": -120},
    ),
    "negative percentage without a type": ({"codes": ["MINUS150"]}, {"discount": -120}),
    "unlisted code": ({"codes": ["sum50"]}, {"discount": None, "goods_with_promo": 1}),
    "two coupons on a line": (
        {"codes": ["SUM50", "SUM50"]},
        {
            "revenue": 240,
            "goods_sold": 4,
            "bills_num": 1,
            "discount": 100,
            "goods_with_promo": 2,
            "avg_bill": 240,
        },
    ),
    "code listed twice": (
        {"codes": ["TWICE"]},
        {"revenue": 240, "discount": 100, "goods_with_promo": 1},
    ),
    "code of another article": ({"codes": ["OTHER"]}, {"discount": 50}),
    "article twice on a bill": (
        {"codes": ["SUM50"], "lines": [{}, {}]},
        {"discount": 100, "goods_with_promo": 1},
    ),
    "fixed sum on a line without tax": (
        {"codes": ["SUM50"], "lines": [{"tax": None}]},
        {"revenue": None, "discount": 50, "revenue_no_discounts": None},
    ),
    "two headers": (
        {"headers": 2, "codes": ["SUM50"]},
        {"revenue": 240, "discount": 100, "bills_num": 1},
    ),
    "store listed twice": (
        {"listings": 2, "visitors": 10},
        {"revenue": 240, "bills_num": 1, "traffic": 10},
    ),
    "no footfall": ({}, {"traffic": 0, "conversion": None, "arpu": None}),
    "footfall outside the period": (
        {"visitors": 10},
        {"traffic": 10, "conversion": 0.1, "arpu": 12},
    ),
    "first and last day": (
        {"lines": [{"calday": FIRST_PERIOD.start}, {"calday": FIRST_PERIOD.end}]},
        {"revenue": 240},
    ),
    "zero units": (
        {"lines": [{"qty": 0}]},
        {"goods_with_discount": None, "avg_number_goods": 0},
    ),
    "line outside the period": (
        {"lines": [{"calday": date(2020, 12, 31)}, {"calday": None}]},
        None,
    ),
    "store without bills": ({"headers": 0}, None),
    "unlisted store": ({"listings": 0}, None),
}


@pytest.fixture(scope="module")
def tables(spark) -> SalesTables:
    rows = {
        "stores": [],
        "bills_head": [],
        "bills_item": [],
        "coupons": [],
        "traffic": [],
    }
    for bill, (plant, (setup, _)) in enumerate(CASES.items()):
        rows["stores"] += [(plant + "   ", "Hall")] * setup.get("listings", 1)
        rows["bills_head"] += [(bill, plant, date(2019, 1, 1))] * setup.get(
            "headers", 1
        )
        rows["bills_item"] += [
            line(bill, billitem=i, **overrides)
            for i, overrides in enumerate(setup.get("lines", [{}]))
        ]
        rows["coupons"] += [
            (None, None, f"C{i}", code, 7, bill)
            for i, code in enumerate(setup.get("codes", []))
        ]
        if "visitors" in setup:
            rows["traffic"].append(
                (plant, DAY.replace(year=2019), "090000", "F1", setup["visitors"])
            )
    return SalesTables.of(InMemoryDataset(spark, promos=PROMOS, **rows))


@pytest.fixture(scope="module")
def report(tables) -> dict:
    return {
        row.plant: row for row in compute_store_report(tables, FIRST_PERIOD).collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_report_matches_expected_metrics(report, case):
    expected = CASES[case][1]
    if expected is None:
        assert case not in report
    else:
        assert {name: report[case][name] for name in expected} == expected


def test_revenue_bridge_reconciles_with_report(tables, report):
    stages = sorted(build_revenue_bridge(tables, FIRST_PERIOD).collect())
    assert stages[-1].revenue == sum(row.revenue or 0 for row in report.values())
    for before, after in zip(stages, stages[1:]):
        assert (
            after.revenue
            == before.revenue - after.dropped_revenue + after.added_revenue
        )
        assert (
            after.row_count == before.row_count - after.dropped_rows + after.added_rows
        )


def test_corrected_report_fixes_discounts_traffic_and_double_counting(tables):
    corrected = {
        row.plant: row for row in build_corrected_report(tables, FIRST_PERIOD).collect()
    }
    assert corrected["percentage below 100"].discount == 24
    assert corrected["no coupon"].net_revenue == 120
    assert corrected["footfall outside the period"].traffic == 0
    for case in ("two coupons on a line", "code listed twice", "two headers"):
        assert (corrected[case].revenue, corrected[case].discount) == (120, 50)
