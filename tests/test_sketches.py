"""Test that approximate queries stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.compare import query, collect_rows
from tillhouse.analytics import queries
from tillhouse.analytics.sketches import (
    BILL_PERCENTILES,
    find_heavy_hitters,
    sample_bills,
)
from tillhouse.operators.sql import WITH_TABLES
from tillhouse.quality.queries import source_preview
from tillhouse.schemas import FACTS


@pytest.fixture(params=["larger_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent_at_every_rollup_level(
    spark, data_dir
):
    exact_rows = query(
        data_dir,
        f"""{WITH_TABLES}
        SELECT plant, date_trunc('month', calday)::DATE AS month, count(*), count(DISTINCT billnum),
               count(DISTINCT material)
        FROM store_lines WHERE calday IS NOT NULL GROUP BY CUBE (plant, month) HAVING count(*) > 0""",
    )
    estimates = {
        row[:2]: row
        for row in collect_rows(queries.approx_distinct_rollup(spark, data_dir))
    }
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        assert estimates[row[:2]][2] == row[2]
        assert estimates[row[:2]][3:] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    statement = f"""{WITH_TABLES}
        SELECT plant, list(value ORDER BY value)
        FROM (SELECT plant, billnum, sum(gross) AS value FROM store_lines WHERE gross IS NOT NULL GROUP BY ALL)
        GROUP BY plant"""
    bill_values = dict(query(data_dir, statement))
    quantiles = queries.approx_bill_value_quantiles(spark, data_dir).collect()
    assert len(quantiles) == len(bill_values) * len(BILL_PERCENTILES)
    for plant, percentile, bill_count, value in quantiles:
        lower_rank = bisect_left(bill_values[plant], value)
        upper_rank = bisect_right(bill_values[plant], value)
        assert bill_count == len(bill_values[plant]) and lower_rank < upper_rank
        assert (
            lower_rank * 100 <= (percentile + 1) * bill_count
            and upper_rank * 100 >= (percentile - 1) * bill_count
        )


def assert_heavy_hitters(actual: list, exact_counts: dict) -> None:
    totals = Counter()
    for (month, _), count in exact_counts.items():
        totals[month] += count
    assert {row[:2] for row in actual} >= {
        key for key, count in exact_counts.items() if count * 200 >= totals[key[0]]
    }
    for month, material, month_total, estimate in actual:
        assert (
            month_total == totals[month]
            and exact_counts[month, material] * 250 >= month_total
        )
        assert abs(estimate - exact_counts[month, material]) * 1000 <= month_total


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    statement = """SELECT date_trunc('month', calday)::DATE, material, count(*) FROM bills_item
                   WHERE material IS NOT NULL AND calday IS NOT NULL GROUP BY ALL"""
    exact_counts = {row[:2]: row[2] for row in query(data_dir, statement)}
    assert_heavy_hitters(
        collect_rows(queries.approx_heavy_materials(spark, data_dir)), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    material_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 WHEN id % 3 = 2 THEN -3 ELSE id END"
    lines = spark.range(300_000).selectExpr(
        "DATE '2021-01-01' AS calday", f"{material_expr} AS material"
    )
    assert_heavy_hitters(
        collect_rows(find_heavy_hitters(lines)), Counter(collect_rows(lines))
    )


def test_sample_contains_all_lines_for_about_ten_percent_of_bills(spark, data_dir):
    lines = query(data_dir, "FROM bills_item WHERE billnum IS NOT NULL")
    sample = collect_rows(queries.bill_sample(spark, data_dir))
    sampled_bills = {row[0] for row in sample}
    assert Counter(sample) == Counter(row for row in lines if row[0] in sampled_bills)
    bills_by_month = [
        {row[0] for row in lines if row[-1] and row[-1].month == month}
        for month in range(1, 13)
    ]
    for bills in ({row[0] for row in lines}, *bills_by_month):
        assert (
            abs(len(bills & sampled_bills) - len(bills) / 10)
            <= 1.2 * math.sqrt(len(bills)) + 1
        )


def test_sample_membership_is_independent_of_other_bills(spark):
    small_sample, large_sample = (
        sample_bills(spark.range(count).toDF("billnum")) for count in (500, 5000)
    )
    assert sorted(small_sample.collect()) == sorted(
        large_sample.filter(col("billnum") < 500).collect()
    )


def test_preview_returns_unmodified_source_rows(spark, data_dir):
    preview = source_preview(spark, data_dir).collect()
    for spec in FACTS:
        source_rows = query(data_dir, f"FROM {spec.name}")
        preview_rows = [
            tuple(row[name] for name in spec.columns)
            for row in preview
            if row.table_name == spec.name
        ]
        assert len(preview_rows) == min(len(source_rows), 10) and Counter(
            preview_rows
        ) <= Counter(source_rows)
