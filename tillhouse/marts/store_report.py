"""The per-store sales report.

The report is defined on the join of stores, bill headers, bill lines, coupons and promotions, in
which duplicate rows and multiple matches fan out each line. That join is never materialized here.
Each table is pre-aggregated by its join key with a row count, and the counts are multiplied, so
the work stays linear even if one bill, article or promotion is duplicated on both sides of a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    when,
)

from tillhouse.functions.amounts import (
    add_ignoring_nulls,
    gross,
    is_fixed_sum,
    zero_if_null,
    safe_divide,
    truncated_discount_rate,
)
from tillhouse.operators.grouping import KeyPartitioner, summed_alike
from tillhouse.operators.joins import (
    skew_aware_join,
    build_range_filter,
    disable_broadcast,
)
from tillhouse.operators.sales import (
    PURCHASE_KEY,
    rename_bill_to_billnum,
    aggregate_per_bill,
    aggregate_with_coupon_numbers,
)
from tillhouse.periods import Period
from tillhouse.schemas import (
    BIGINT,
    BILLS_HEAD,
    BILLS_ITEM,
    COUPONS,
    DOUBLE,
    MONEY,
    PROMOS,
    STORES,
    TEXT,
    TRAFFIC,
    TableSpec,
)
from tillhouse.sources.dataset import TableReader
from tillhouse.storage.scratch import materialize

REPORT = TableSpec(
    "report",
    {
        "plant": TEXT,
        "plant_txt": TEXT,
        "revenue": MONEY,
        "discount": MONEY,
        "revenue_no_discounts": MONEY,
        "goods_sold": BIGINT,
        "bills_num": BIGINT,
        "traffic": BIGINT,
        "goods_with_promo": BIGINT,
        "goods_with_discount": DOUBLE,
        "avg_number_goods": DOUBLE,
        "conversion": DOUBLE,
        "avg_bill": DOUBLE,
        "arpu": DOUBLE,
    },
)

# Metrics that scale with join fan-out; bills and coupon numbers are distinct counts, so they don't.
ADDITIVE_METRICS = ("revenue", "discount", "goods_sold")


class SalesTables(NamedTuple):
    """The report's six source tables, with padding trimmed from text columns."""

    stores: DataFrame
    bills_head: DataFrame
    bills_item: DataFrame
    coupons: DataFrame
    promos: DataFrame
    traffic: DataFrame

    @classmethod
    def of(cls, source: TableReader) -> SalesTables:
        return cls(
            *map(
                source.read, (STORES, BILLS_HEAD, BILLS_ITEM, COUPONS, PROMOS, TRAFFIC)
            )
        )

    def posted_in(self, period: Period) -> SalesTables:
        """Filter bill lines to the period, and headers and coupons to those lines' bill number range.

        Headers aren't filtered by their own date, which may fall outside the period. Footfall keeps all dates.
        """
        lines = self.bills_item.filter(period.contains("calday"))
        in_range = build_range_filter(lines, "billnum")
        headers = self.bills_head.filter(in_range("billnum"))
        coupons = self.coupons.filter(in_range("bill"))
        return self._replace(bills_item=lines, bills_head=headers, coupons=coupons)

    def narrowed_to_lines(self) -> SalesTables:
        """Semi-join headers and coupons to the bill numbers present in the lines.

        This is worthwhile for periods of a few days, where late-posted lines make the bill number range span weeks.
        """
        bill_keys = materialize(self.bills_item.select("billnum").distinct())
        coupons = self.coupons.join(bill_keys.toDF("bill"), "bill", "left_semi")
        return self._replace(
            bills_head=self.bills_head.join(bill_keys, "billnum", "left_semi"),
            coupons=coupons,
        )


def report_table(period: Period) -> TableSpec:
    return replace(REPORT, name=f"report_{period.label}")


def sum_metrics(*extra_metrics: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in (*ADDITIVE_METRICS, *extra_metrics)]


def _scale_by_row_count(df: DataFrame) -> DataFrame:
    scaled_metrics = {
        name: expr(f"{name} * copies")
        for name in df.columns
        if name in ADDITIVE_METRICS
    }
    return df.withColumns(scaled_metrics).drop("copies")


def aggregate_coupon_terms(coupons: DataFrame, promos: DataFrame) -> DataFrame:
    """Aggregate the join fan-out and discount terms of coupons and promotions per bill and article.

    Each line fans out to ``coupon_rows`` rows after the coupon join and ``promo_rows`` rows after the promotion
    join. The total discount across these rows is ``fixed_sum`` plus ``gross_share`` times the line's amount.
    """
    promo_terms = promos.groupBy("coupon_promo").agg(
        count("*").alias("promo_rows"),
        F.sum(when(is_fixed_sum(), col("discount"))).alias("fixed_sum"),
        F.sum(when(~is_fixed_sum(), truncated_discount_rate())).alias("gross_share"),
    )
    coupons_with_terms = skew_aware_join(
        rename_bill_to_billnum(coupons), promo_terms, ["coupon_promo"], "left"
    )
    return coupons_with_terms.groupBy(*PURCHASE_KEY).agg(
        count("*").alias("coupon_rows"),
        F.sum(coalesce("promo_rows", lit(1))).alias("promo_rows"),
        F.sum("fixed_sum").alias("fixed_sum"),
        F.sum("gross_share").alias("gross_share"),
    )


def bill_figures(
    tables: SalesTables,
    by: Sequence[str] = (),
    buckets: int = 0,
    shares: KeyPartitioner | None = None,
) -> DataFrame:
    """Compute the report metrics per bill, ``plant`` and bill line columns in ``by``, using ``aggregate_per_bill``.

    Lines are scanned once and aggregated per bill and article, joined to ``aggregate_coupon_terms`` (also one
    row per key), then aggregated per bill before the header join. If headers and lines are bucketed by bill
    into ``buckets`` buckets, only the coupon terms are shuffled. If ``shares`` is a partitioner keyed by bill,
    one shuffle co-partitions them in the same way, and only skewed bills are pre-aggregated.
    """
    combine_rows, buckets = (
        (shares.deal, shares.tasks) if shares else (summed_alike, buckets)
    )
    lines = tables.bills_item.select(
        *PURCHASE_KEY, *by, lit(1).alias("lines"), gross().alias("gross"), "qty"
    )
    purchases = combine_rows(lines, ["lines", "gross", "qty"])
    terms = aggregate_coupon_terms(tables.coupons, tables.promos)
    joined = purchases.join(
        disable_broadcast(terms.repartition(buckets, "billnum") if buckets else terms),
        PURCHASE_KEY,
        "left",
    )
    discount = add_ignoring_nulls(
        col("fixed_sum").cast(MONEY) * col("lines"), expr("gross * gross_share")
    )
    revenue, goods_sold = (
        expr(f"{metric} * coalesce(promo_rows, 1)") for metric in ("gross", "qty")
    )
    bills = aggregate_per_bill(
        joined,
        by,
        bool(buckets),
        revenue=revenue,
        discount=discount,
        goods_sold=goods_sold,
    )
    headers = tables.bills_head.filter("plant IS NOT NULL").select(
        "billnum", "plant", lit(1).alias("copies")
    )
    header_counts = summed_alike(
        shares.deal(headers, ["copies"]) if shares else headers, ["copies"]
    )
    return _scale_by_row_count(bills.join(disable_broadcast(header_counts), "billnum"))


def finalize_report(
    totals: DataFrame, stores: DataFrame, traffic: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add store names, footfall and ratios to totals grouped by ``by`` and plant.

    ``totals`` must contain the additive metrics, ``bills_num`` and ``goods_with_promo``.
    """
    store_names = stores.groupBy("plant", "plant_txt").agg(count("*").alias("copies"))
    visitors = traffic.groupBy("plant").agg(F.sum("quantity").alias("traffic"))
    enriched = _scale_by_row_count(totals.join(store_names, "plant")).join(
        visitors, "plant", "left"
    )
    return enriched.withColumn("traffic", zero_if_null("traffic")).select(
        *by,
        "plant",
        "plant_txt",
        col("revenue").cast(MONEY),
        col("discount").cast(MONEY),
        expr("revenue - discount").cast(MONEY).alias("revenue_no_discounts"),
        "goods_sold",
        "bills_num",
        "traffic",
        "goods_with_promo",
        safe_divide("goods_with_promo", "goods_sold").alias("goods_with_discount"),
        safe_divide("goods_sold", "bills_num").alias("avg_number_goods"),
        safe_divide("bills_num", "traffic").alias("conversion"),
        safe_divide("revenue", "bills_num").alias("avg_bill"),
        safe_divide("revenue", "traffic").alias("arpu"),
    )


def roll_up_bill_metrics(bills: DataFrame, tables: SalesTables) -> DataFrame:
    """Roll up the output of ``bill_figures`` into the store report."""
    bills_with_count = bills.withColumn("bills_num", lit(1))
    by_store = aggregate_with_coupon_numbers(
        bills_with_count, tables.coupons, ["plant"], [*ADDITIVE_METRICS, "bills_num"]
    ).groupBy("plant")
    totals = by_store.agg(
        *sum_metrics("bills_num"),
        count_distinct("coupon_num").alias("goods_with_promo"),
    )
    return finalize_report(totals, tables.stores, tables.traffic)


def compute_bill_and_coupon_metrics(
    tables: SalesTables,
    by: Sequence[str] = (),
    shares: KeyPartitioner | None = None,
    **dimensions: Column,
) -> DataFrame:
    """Return, per ``plant`` and ``by``, one metrics row for each ``billnum`` plus separate ``coupon_num`` rows.

    Optional ``dimensions``, which are columns derived from ``bill_figures``, replace ``billnum`` as the grouping
    key: bills with the same values are aggregated into one row and counted in ``bills_num``.
    """
    bills = bill_figures(tables, by, shares=shares).withColumns(
        {"bills_num": lit(1), **dimensions}
    )
    bill_cols = [*dimensions] or ["billnum"]
    metrics = aggregate_with_coupon_numbers(
        bills,
        tables.coupons,
        ["plant", *bill_cols, *by],
        [*ADDITIVE_METRICS, "bills_num"],
    )
    return metrics.withColumns(
        {name: when(isnull("coupon_num"), col(name)) for name in bill_cols}
    )


def compute_store_report(tables: SalesTables, period: Period) -> DataFrame:
    """Compute the report, with one row per store and name that has lines posted in the period.

    Three conventions keep it comparable with the chain's published figures: discount percentages are truncated
    to multiples of 100, ``discount`` is null for a store without any promotion, and ``traffic``
    covers all stored dates. ``build_corrected_report`` does not apply these conventions.
    """
    tables = tables.posted_in(period)
    return roll_up_bill_metrics(bill_figures(tables), tables)
