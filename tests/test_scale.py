"""Test that query plans scale when broadcast joins are unavailable and keys are heavily skewed."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from tests.made_up import DAY, InMemoryDataset, make_dataframe, line
from tillhouse.analytics.baskets import compute_pair_metrics, find_frequent_itemsets
from tillhouse.analytics.coupon_rings import find_sharing_rings
from tillhouse.analytics.footfall import estimate_missing_hours
from tillhouse.marts.store_report import (
    SalesTables,
    bill_figures,
    report_table,
    compute_store_report,
)
from tillhouse.operators.cooccurrence import Baskets
from tillhouse.operators.joins import skew_aware_join
from tillhouse.periods import FIRST_PERIOD, cumulative_period
from tillhouse.plans.colocation import (
    colocated_bill_figures,
    colocated_bills,
    compute_header_day_totals,
)
from tillhouse.plans.lookups import TableLookupSource
from tillhouse.plans.monthly import MonthlyJob
from tillhouse.schemas import BILLS_HEAD, BILLS_ITEM, STORES
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def generate_bill_lines(spark, num_rows: int, billnum_expr: str, material_expr: str):
    amounts = [
        f"CAST({value} AS DECIMAL(17, 2)) AS {name}"
        for name, value in (("netval", 1), ("tax", 0))
    ]
    keys = [
        f"bigint({billnum_expr}) AS billnum",
        f"bigint({material_expr}) AS material",
    ]
    return spark.range(num_rows).selectExpr(
        *keys, "1L AS qty", *amounts, f"DATE '{DAY}' AS calday"
    )


def test_skew_join_optimization_applies_with_aggregated_lookup(
    spark, as_at_scale, settings
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    joined = (
        skew_aware_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("load"), F.max("count"))
    )
    assert "skew=true" in get_final_plan(joined)


def test_report_scans_lines_once_and_partially_aggregates_before_shuffle(
    spark, sample_dir, as_at_scale
):
    nodes = get_final_plan(
        bill_figures(SalesTables.of(Dataset(spark, sample_dir)).posted_in(FIRST_PERIOD))
    ).splitlines()
    (scan_index,) = [
        i for i, node in enumerate(nodes) if "FileScan" in node and "netval" in node
    ]
    shuffle_index = max(
        i for i, node in enumerate(nodes[:scan_index]) if "Exchange" in node
    )
    assert "partial_sum" in nodes[shuffle_index + 1]
    assert not any(
        "ObjectHashAggregate" in node or "SortAggregate" in node for node in nodes
    )


def test_report_prunes_date_partitions_and_pushes_down_bill_filters(
    spark, warehouse, sample_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    lines = [line(41), line(42), line(43, calday=date(2021, 3, 1))]
    warehouse.table(BILLS_ITEM).append(make_dataframe(spark, BILLS_ITEM, lines))
    tables = SalesTables.of(Dataset(spark, sample_dir))._replace(
        bills_item=warehouse.read(BILLS_ITEM)
    )
    dfs = bill_figures(tables.posted_in(FIRST_PERIOD)), compute_store_report(
        tables, FIRST_PERIOD
    )
    plan = "\n".join(df._jdf.queryExecution().sparkPlan().toString() for df in dfs)
    line_scans = [
        node for node in plan.splitlines() if "FileScan" in node and "netval" in node
    ]
    assert line_scans and all(
        "<= 2021-02-28" in scan.split("PartitionFilters")[1] for scan in line_scans
    )
    assert "LessThanOrEqual(billnum,42)" in plan and "LessThanOrEqual(bill,42)" in plan
    assert "rpa_sat" not in plan and "Expand" not in plan


def test_report_does_not_broadcast_bill_tables_even_when_small(spark, broadcast_joins):
    lookups = {
        "promos": [("P1", None, 1, 7, 5)],
        "coupons": [(None, None, "C1", "P1", 7, 1)],
    }
    source = InMemoryDataset(
        spark, bills_head=[(1, "K1", DAY)], bills_item=[line()], **lookups
    )
    bills = materialize(
        bill_figures(SalesTables(*map(materialize, SalesTables.of(source))))
    )
    assert bills.filter("material IS NULL").select(
        "plant", "revenue", "discount"
    ).collect() == [("K1", 120, 5)]
    assert broadcast_joins and all("coupon_promo" in join for join in broadcast_joins)


def test_report_avoids_join_explosion_on_duplicate_bill_keys(spark, as_at_scale):
    copies = 100_000
    lookups = InMemoryDataset(
        spark, stores=[("K1", "Hall")], promos=[("P1", None, 1, 7, 2)] * 3
    )
    tables = SalesTables.of(lookups)._replace(
        bills_item=generate_bill_lines(spark, copies, "1", "7"),
        bills_head=spark.range(copies).selectExpr("1L AS billnum", "'K1' AS plant"),
        coupons=spark.range(copies).selectExpr(
            "1L AS bill",
            "7L AS material",
            "string(id) AS coupon_num",
            "'P1' AS coupon_promo",
        ),
    )
    report = compute_store_report(tables, FIRST_PERIOD).select(
        "revenue", "discount", "bills_num", "goods_with_promo"
    )
    assert report.collect() == [(3 * copies**3, 6 * copies**3, 1, copies)]


def test_colocated_bills_join_without_shuffle_and_exclude_skewed_keys_from_buckets(
    spark, as_at_scale, warehouse
):
    lines = generate_bill_lines(
        spark, 3000, "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 2 THEN id END", "7"
    )
    headers = spark.range(3000).selectExpr(
        "id AS billnum", "'K1' AS plant", f"DATE '{DAY}' AS calday"
    )
    warehouse.colocate_bills(8)
    warehouse.table(BILLS_HEAD).append(headers)
    assert warehouse.table(BILLS_ITEM).append(lines.to(BILLS_ITEM.schema)) == 3000

    with warehouse.table(BILLS_ITEM).bucketed_rows() as bucketed_df:
        assert bucketed_df.count() == 3000 - 1002
    with colocated_bills(warehouse) as (non_skewed, skewed):
        assert "Exchange" not in get_final_plan(
            non_skewed.bills_head.join(non_skewed.bills_item, "billnum")
        )
        assert dict(skewed.bills_item.groupBy("billnum").count().collect()) == {0: 1000}
    assert compute_header_day_totals(warehouse).collect() == [
        ("K1", DAY, 2998, 1999, 2998, 2998)
    ]


def test_monthly_job_preserves_colocation_and_report_joins_bills_without_shuffle(
    spark, as_at_scale, warehouse
):
    february = date(2021, 2, 1)
    # Bill 1 is a skewed key only in February, and February 1 falls in both load windows.
    lines = [line(bill, calday=day) for bill in range(20) for day in (DAY, february)]
    lines += [line(1, calday=february.replace(day=9))] * 30
    coupons = [
        (None, None, "C1", "P1", 7, 2),
        *((None, None, "C2", "P1", 8, bill) for bill in range(20)),
    ]
    lookups = {
        "stores": [("K1", "Hall")],
        "promos": [("P1", None, 1, 7, 5)],
        "coupons": coupons,
    }
    source = InMemoryDataset(
        spark,
        bills_head=[(bill, "K1", DAY) for bill in range(20)],
        bills_item=lines,
        **lookups,
    )
    warehouse.colocate_bills(4)
    for run_date in (february, date(2021, 3, 1)):
        MonthlyJob(
            Warehouse(spark, warehouse.root), TableLookupSource(source), source
        ).run(run_date)
    period = cumulative_period(run_date)
    assert warehouse.read(report_table(period)).select(
        "revenue", "discount", "bills_num"
    ).collect() == [(8400, 10, 20)]

    with colocated_bill_figures(warehouse, period) as bills:
        # The subplan for non-skewed bills ends at the second bucketed scan.
        lines_plan, headers_plan, _ = get_final_plan(bills).split(
            "SelectedBucketsCount"
        )
    assert (
        "Exchange" not in lines_plan
        and "Exchange" not in headers_plan.split("FileScan")[-2]
    )
    with pytest.raises(ValueError, match="chosen once"):
        warehouse.colocate_bills(8)


def test_pair_metrics_avoid_pair_explosion_for_basket_with_all_articles(spark):
    num_articles = 100_000
    wide_basket = generate_bill_lines(spark, num_articles, "-1", "id")
    two_item_baskets = generate_bill_lines(
        spark, 4 * num_articles, "id div 2", f"id % {num_articles}"
    )
    pairs = compute_pair_metrics(Baskets.of(wide_basket.unionByName(two_item_baskets)))
    assert pairs.groupBy("baskets_both").count().collect() == [(5, num_articles // 2)]


def test_frequent_itemsets_avoid_enumerating_subsets_of_wide_basket(spark):
    lines = generate_bill_lines(spark, 1000, "-1", "id").unionByName(
        generate_bill_lines(spark, 2000, "id div 4", "id % 1000")
    )
    assert dict(
        find_frequent_itemsets(Baskets.of(lines)).groupBy("set_size").count().collect()
    ) == {2: 1500, 3: 1000, 4: 250}


def test_placeholder_coupon_number_forms_one_ring_without_pair_explosion(spark):
    coupons = spark.range(200_000).selectExpr("'C0' AS coupon_num", "id AS bill")
    assert find_sharing_rings(coupons).drop("bill").distinct().collect() == [
        (0, 200_000, 1)
    ]


def test_imputation_handles_every_pattern_of_missing_hours(spark):
    hours = spark.range(1, 2**13).select(
        "id", explode(sequence(lit(9), lit(21))).alias("hour")
    )
    traffic = hours.filter("getbit(id, hour - 9) = 1").selectExpr(
        "'K1' AS plant",
        "string(id) AS frame_id",
        f"DATE '{DAY}' AS traffic_date",
        "format_string('%02d0000', hour) AS traffic_time",
        "hour AS quantity",
    )
    imputed_df = estimate_missing_hours(
        traffic, make_dataframe(spark, STORES, [("K1", None)])
    )
    gap_count, max_error = imputed_df.selectExpr(
        "count(*)", "max(abs(estimate - hour_of_day))"
    ).first()
    assert gap_count == 13 * 2**12 - 13 and max_error == pytest.approx(0, abs=1e-6)
