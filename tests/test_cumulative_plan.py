"""Tests that a multi-month refresh avoids redundant scans of traffic and prior state, and counts everything once."""

from datetime import date

from tests.made_up import DAY, line, write_tables
from tillhouse.plans.queries import mart_incremental_refresh

FEBRUARY = date(2021, 2, 28)
MARCH = date(2021, 3, 1)


def test_scans_traffic_once_per_run_and_prior_state_once_per_month(
    spark, sample_dir, stored_plans
):
    mart_incremental_refresh(spark, sample_dir, FEBRUARY)
    scans = [
        node
        for plan in stored_plans
        for node in plan.splitlines()
        if "FileScan" in node
    ]
    assert sum("quantity:int" in scan for scan in scans) == 1
    assert sum("period_end" in scan and "coupon_num" in scan for scan in scans) == 1


def test_matches_store_report_for_recurring_keys_nulls_and_undated_traffic(
    spark, tmp_path
):
    readings = [
        (date(2020, 12, 31), 1),
        (DAY, 2),
        (DAY, 2),
        (FEBRUARY, None),
        (None, 10),
        (date(2022, 1, 1), 100),
    ]
    data_dir = write_tables(
        tmp_path,
        stores=[("K1", "Hall"), ("K2", None)],
        bills_head=[
            (1, "K1", DAY),
            (2, "K1", None),
            (2, "K2", DAY),
            (2, None, DAY),
            (None, "K1", DAY),
        ],
        bills_item=[
            *(line(calday=day) for day in (DAY, FEBRUARY, MARCH, None)),
            line(2, calday=MARCH),
            line(None),
        ],
        coupons=[
            (None, None, coupon_num, "P1", 7, bill)
            for coupon_num, bill in [("C1", 1), ("C1", 1), ("C1", 2), (None, 2)]
        ],
        traffic=[
            (plant, day, "090000", "F1", visitors)
            for day, visitors in readings
            for plant in ("K1", None)
        ],
    )
    snapshots = mart_incremental_refresh(spark, data_dir, MARCH)
    assert sorted(
        snapshots.select(
            "plant", "revenue", "bills_num", "goods_with_promo", "traffic"
        ).collect()
    ) == [
        ("K1", 240, 1, 1, 115),
        ("K1", 480, 1, 1, 115),
        ("K1", 960, 2, 1, 115),
        ("K2", 240, 1, 1, 0),
    ]
