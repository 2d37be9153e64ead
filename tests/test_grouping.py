"""Tests that high-cardinality aggregations scale by adding partitions, keeping partition size bounded."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.made_up import DAY, make_dataframe
from tillhouse.operators import grouping
from tillhouse.operators.footfall import deduplicate_hourly_readings
from tillhouse.quality.integrity import count_foreign_key_matches
from tillhouse.quality.profiling import repeat_counts
from tillhouse.schemas import STORES
from tillhouse.storage.scratch import materialize


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1000)


def assert_repartitioned_before_grouping(df, min_partitions: int) -> None:
    """Assert that the plan shuffles into at least ``min_partitions`` partitions before partial aggregation."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    exchange_match = re.search(
        r"partial_.*\n(?:.*Project.*\n)*.*Exchange hashpartitioning\(.*, (\d+)\)", plan
    )
    assert exchange_match and int(exchange_match[1]) >= min_partitions, plan


def test_counts_duplicates_in_bounded_partitions(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "if(id < 20000, id div 2, NULL) AS a", "string(NULL) AS b"
    )
    counts = repeat_counts(df)
    assert_repartitioned_before_grouping(counts, 30)
    assert counts.collect() == [(30_000, 10_001, 19_999)]


def test_spreads_hot_key_across_partitions(spark):
    df = spark.range(30_000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    counts = grouping.aggregate_in_balanced_partitions(
        df,
        ["key"],
        lambda subset: subset.withColumn("task", spark_partition_id())
        .groupBy("key", "task")
        .count(),
    )
    assert counts.agg(F.sum("count"), F.max("count")).collect() == [(30_000, 1000)]


def test_deduplicates_hourly_readings_in_bounded_partitions(spark, as_at_scale):
    traffic = spark.range(26_000, numPartitions=1).selectExpr(
        "'K1' AS plant",
        "string(id div 26) AS frame_id",
        f"DATE '{DAY}' AS traffic_date",
        "format_string('%02d0000', 9 + id % 13) AS traffic_time",
        "int(1 + id % 2) AS quantity",
    )
    readings = deduplicate_hourly_readings(
        materialize(traffic), materialize(make_dataframe(spark, STORES, [("K1", None)]))
    )
    assert_repartitioned_before_grouping(readings, 26)
    assert readings.groupBy("quantity").count().collect() == [(2, 13_000)]


def test_counts_foreign_key_matches_in_bounded_partitions(spark):
    lines = spark.range(20_000, numPartitions=1).selectExpr(
        "if(id < 15000, id, NULL) AS billnum"
    )
    headers = spark.range(10_000, numPartitions=1).selectExpr("id % 9000 AS billnum")
    counts = count_foreign_key_matches(
        {"lines": lines, "headers": headers}, "lines", "headers", ["billnum"]
    )
    assert_repartitioned_before_grouping(counts, 30)
    assert counts.collect() == [(20_000, 5000, 6000, 8000, 1000, 6000)]
