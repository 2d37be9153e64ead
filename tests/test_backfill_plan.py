"""Tests that multi-period reports shuffle each bill once and match the single-period report."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.compare import assert_same_rows, collect_rows
from tillhouse.marts.requests import PERIOD_COLUMNS, build_period_reports
from tillhouse.marts.store_report import SalesTables, compute_store_report
from tillhouse.operators.grouping import JOINED_ROWS_PER_TASK, KeyPartitioner
from tillhouse.periods import Period
from tillhouse.sources.dataset import Dataset

SPRING = Period(date(2021, 2, 1), date(2021, 4, 30))


def build_spring_report(spark, tables):
    periods = spark.createDataFrame([(SPRING.start, SPRING.end)], PERIOD_COLUMNS)
    return build_period_reports(tables, periods).drop(*PERIOD_COLUMNS)


def test_lines_and_headers_are_shuffled_once(
    spark, sample_dir, as_at_scale, stored_plans
):
    report = build_spring_report(spark, SalesTables.of(Dataset(spark, sample_dir)))
    plan_nodes = "\n".join(
        [*stored_plans, report._jdf.queryExecution().executedPlan().toString()]
    ).splitlines()
    # One shuffle for the line items, one for the headers, and two for the coupon terms.
    assert sum("Exchange" in node and "billnum" in node for node in plan_nodes) == 4


@pytest.mark.parametrize("heavy", [[], list(range(0, 70, 2))])
def test_hot_keys_do_not_change_null_and_duplicate_handling(
    spark, messy_dir, monkeypatch, heavy
):
    monkeypatch.setattr(
        KeyPartitioner, "of", lambda key, *tables: KeyPartitioner(key, 3, heavy)
    )
    tables = SalesTables.of(Dataset(spark, messy_dir))
    expected = collect_rows(compute_store_report(tables, SPRING))
    assert expected
    assert_same_rows(collect_rows(build_spring_report(spark, tables)), expected)


def test_partition_count_scales_with_rows_without_hot_key_skew(spark):
    df = spark.range(6_000_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "1 AS copies"
    )
    partitioner = KeyPartitioner.of("key", df)
    assert partitioner.heavy == [0]
    partition_stats = (
        partitioner.deal(df, ["copies"])
        .groupBy(spark_partition_id())
        .agg(count("*"), F.sum("copies"))
        .collect()
    )
    assert (
        max(row_count for _, row_count, _ in partition_stats)
        < 1.2 * JOINED_ROWS_PER_TASK
    )
    assert sum(copies for _, _, copies in partition_stats) == 4_000_000
    assert KeyPartitioner.of("key", df.limit(0)) == ("key", 8, [])
