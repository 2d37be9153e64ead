from datetime import date, datetime

import pytest
from pyspark.sql.functions import raise_error

from tests.made_up import DAY, make_dataframe
from tillhouse.plans.merges import (
    NULL_KEY_COUPONS,
    INVALID_MESSAGES,
    merge_coupons,
    merge_traffic,
)
from tillhouse.schemas import COUPON_FILE_LINES, COUPONS, TRAFFIC, TRAFFIC_FEED

NOON = datetime(2021, 1, 15, 12)
EXISTING_ROWS = [
    ("K1", DAY, "090000", "F1", 1),
    ("K1", DAY, "090000", "F1", 2),
    ("K1", date(2020, 1, 1), "090000", "F1", 3),
]
FEED_ROWS = [
    (2, NOON, "K1", "2021-01-15", "090000", "F1", 20),
    (1, NOON, "K1", "2021-01-15", "090000", "F1", 30),
    (3, NOON.replace(hour=11), "K1", "2021-01-15", "090000", "F1", 40),
    (4, NOON.replace(hour=13), "K1", "2021-01-15", "090000", "F1", -1),
    (5, NOON, "K1", "2021-01-15", "100000", "F1", 5),
]


def test_merge_upserts_latest_valid_message_and_is_idempotent(spark, warehouse):
    warehouse.table(TRAFFIC).append(make_dataframe(spark, TRAFFIC, EXISTING_ROWS))
    feed = make_dataframe(spark, TRAFFIC_FEED, FEED_ROWS * 2)
    merged = merge_traffic(warehouse, feed).select("quantity", "origin")
    assert sorted(merged.collect()) == [(3, "kept"), (5, "inserted"), (20, "updated")]
    assert sorted(row.quantity for row in merge_traffic(warehouse, feed).collect()) == [
        3,
        5,
        20,
    ]
    assert {row.message_id for row in warehouse.read(INVALID_MESSAGES).collect()} == {4}


def test_failed_merge_leaves_table_unchanged(spark, warehouse, monkeypatch):
    def failing_apply_changes(target_df, *_):
        return target_df.withColumn("quantity", raise_error("made-up failure"))

    monkeypatch.setattr("tillhouse.plans.merges.apply_changes", failing_apply_changes)
    warehouse.table(TRAFFIC).append(make_dataframe(spark, TRAFFIC, EXISTING_ROWS))
    with pytest.raises(Exception, match="made-up failure"):
        merge_traffic(warehouse, make_dataframe(spark, TRAFFIC_FEED, FEED_ROWS))
    assert sorted(warehouse.read(TRAFFIC).collect()) == sorted(EXISTING_ROWS)


def test_merge_upserts_last_coupon_line_and_quarantines_null_keys(spark, warehouse):
    warehouse.table(COUPONS).append(
        make_dataframe(spark, COUPONS, [("K1", None, "C1", "old", 7, 1)] * 2)
    )
    rows = [
        ("a", 9, "K1;;C1;early;7;1"),
        ("b", 2, "K1;;C1;late;7;1"),
        ("b", 3, "K1;;;keyless;7;1"),
    ]
    lines = make_dataframe(spark, COUPON_FILE_LINES, rows)
    for origin in ("updated", "unchanged"):
        assert merge_coupons(warehouse, lines).collect() == [
            ("K1", None, "C1", "late", 7, 1, origin)
        ]
    assert [row.coupon_promo for row in warehouse.read(NULL_KEY_COUPONS).collect()] == [
        "keyless"
    ]


def test_replayed_stale_message_does_not_overwrite_newer_value(spark, warehouse):
    stale_message = (1, NOON, "K1", "2021-01-15", "090000", "F1", 99)
    correction = FEED_ROWS[0]
    for messages in ([stale_message, correction], [stale_message]):
        merged = merge_traffic(warehouse, make_dataframe(spark, TRAFFIC_FEED, messages))
        assert [row.quantity for row in merged.collect()] == [20]


def test_merge_rewrites_only_affected_dates(spark, warehouse):
    table = warehouse.table(TRAFFIC)
    table.append(make_dataframe(spark, TRAFFIC, EXISTING_ROWS))
    late_message = (9, NOON, "K1", "2019-01-01", "090000", "F1", 7)
    merged = merge_traffic(
        warehouse, make_dataframe(spark, TRAFFIC_FEED, [late_message, FEED_ROWS[0]])
    )
    assert sorted(row.quantity for row in merged.collect()) == [3, 7, 20]
    assert sorted(
        row.quantity for row in table.read_load(table.loads()[-1]).collect()
    ) == [7, 20]


def test_merge_rewrites_only_affected_buckets(spark, warehouse):
    table = warehouse.table(COUPONS)
    bills = [None, 1, 5_000_001, 5_000_002]
    table.append(
        make_dataframe(
            spark, COUPONS, [("K1", None, "C1", "old", 7, bill) for bill in bills]
        )
    )
    merged = merge_coupons(
        warehouse,
        make_dataframe(spark, COUPON_FILE_LINES, [("a", 2, "K1;;C1;new;7;5000001")]),
    )
    assert sorted(row.coupon_promo for row in merged.collect()) == [
        "new",
        "old",
        "old",
        "old",
    ]
    assert (
        sorted(row.bill for row in table.read_load(table.loads()[-1]).collect())
        == bills[2:]
    )
