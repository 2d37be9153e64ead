"""Store report detail views: enriched line items, a per-join revenue reconciliation, and a corrected report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.amounts import (
    gross,
    is_fixed_sum,
    zero_if_null,
    percent_of,
    safe_divide,
    sum_or_zero,
    truncated_discount_rate,
)
from tillhouse.marts.store_report import SalesTables, aggregate_coupon_terms
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sales import (
    PURCHASE_KEY,
    resolve_bill_stores,
    rename_bill_to_billnum,
)
from tillhouse.periods import Period
from tillhouse.schemas import BIGINT, DATE, EXACT_MONEY, INT, MONEY, TEXT, TableSpec

REPORT_LINES = TableSpec(
    "enriched_bill_lines",
    {
        "plant": TEXT,
        "plant_txt": TEXT,
        "billnum": BIGINT,
        "billitem": BIGINT,
        "head_day": DATE,
        "line_day": DATE,
        "material": BIGINT,
        "qty": BIGINT,
        "coupon_num": TEXT,
        "coupon_promo": TEXT,
        "promo_type": INT,
        "gross": MONEY,
        "line_discount": MONEY,
    },
    date_column="line_day",
    by_day=True,
)


def build_report_lines(tables: SalesTables) -> DataFrame:
    """Join lines to all matching headers, stores, coupons and promotions, giving the rows the store report aggregates."""
    headers = tables.bills_head.withColumnRenamed("calday", "head_day").join(
        tables.stores, "plant"
    )
    offers = rename_bill_to_billnum(tables.coupons).select(
        *PURCHASE_KEY, "coupon_num", "coupon_promo"
    )
    offers = offers.join(
        tables.promos.select("coupon_promo", "promo_type", "discount"),
        "coupon_promo",
        "left",
    )
    lines = tables.bills_item.withColumnRenamed("calday", "line_day").withColumn(
        "gross", gross()
    )
    discount = when(is_fixed_sum(), col("discount")).otherwise(
        truncated_discount_rate() * col("gross")
    )
    joined = lines.join(headers, "billnum").join(offers, PURCHASE_KEY, "left")
    return REPORT_LINES.conform(joined.withColumn("line_discount", discount))


def build_revenue_bridge(tables: SalesTables, period: Period) -> DataFrame:
    """Reconcile the period's raw line revenue to the report, showing what each of the four joins drops or duplicates.

    Join fan-out is derived from row counts per key, so the line-level joins are never materialized.
    """
    tables = tables.posted_in(period)
    purchases = tables.bills_item.groupBy(*PURCHASE_KEY).agg(
        count("*").alias("lines"), F.sum(gross()).alias("gross")
    )
    store_counts = tables.stores.groupBy("plant").agg(count("*").alias("listings"))
    header_counts = (
        skew_aware_join(tables.bills_head, store_counts, ["plant"], "left")
        .groupBy("billnum")
        .agg(
            count("*").alias("headers"),
            count("listings").alias("listed_headers"),
            F.sum("listings").alias("store_rows"),
        )
    )
    enriched_purchases = purchases.join(
        aggregate_coupon_terms(tables.coupons, tables.promos), PURCHASE_KEY, "left"
    )
    match_counts = skew_aware_join(
        enriched_purchases, header_counts, ["billnum"], "left"
    ).fillna(
        {
            "headers": 0,
            "listed_headers": 0,
            "store_rows": 0,
            "coupon_rows": 1,
            "promo_rows": 1,
        }
    )

    # Row counts per source line at each stage: (input, retained, output). Left joins also retain unmatched rows.
    stages = {
        "lines": ("1", "1", "1"),
        "bills_head": ("1", "least(headers, 1)", "headers"),
        "stores": ("headers", "listed_headers", "store_rows"),
        "coupons": ("store_rows", "store_rows", "store_rows * coupon_rows"),
        "promos": (
            "store_rows * coupon_rows",
            "store_rows * coupon_rows",
            "store_rows * promo_rows",
        ),
    }

    def build_weighted_sums(
        weight_expr: str, rows_alias: str, revenue_alias: str
    ) -> list[Column]:
        return [
            sum_or_zero(expr(f"lines * ({weight_expr})")).alias(rows_alias),
            sum_or_zero(expr(f"gross * ({weight_expr})"))
            .cast(MONEY)
            .alias(revenue_alias),
        ]

    stage_metrics = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            *build_weighted_sums(output_rows, "row_count", "revenue"),
            *build_weighted_sums(
                f"{input_rows} - {retained_rows}", "dropped_rows", "dropped_revenue"
            ),
            *build_weighted_sums(
                f"{output_rows} - {retained_rows}", "added_rows", "added_revenue"
            ),
        )
        for stage_no, (stage, (input_rows, retained_rows, output_rows)) in enumerate(
            stages.items(), 1
        )
    ]
    return match_counts.agg(array(*stage_metrics).alias("stages")).select(
        inline("stages")
    )


def _compute_best_offer_discounts(
    lines: DataFrame, coupons: DataFrame, promos: DataFrame
) -> DataFrame:
    """Return the total ``discount`` per bill with an offer, applying the largest coupon discount to each distinct line."""
    percentage = when(~is_fixed_sum(), col("discount"))
    # Returns have negative amounts, so the lowest percentage gives the largest value. Keep both min and max.
    promo_discounts = promos.groupBy("coupon_promo").agg(
        F.max(when(is_fixed_sum(), col("discount"))).alias("top_sum"),
        F.max(percentage).alias("top_percent"),
        F.min(percentage).alias("low_percent"),
    )
    offers = (
        skew_aware_join(
            rename_bill_to_billnum(coupons), promo_discounts, ["coupon_promo"]
        )
        .groupBy(*PURCHASE_KEY)
        .agg(
            F.max("top_sum").alias("top_sum"),
            F.max("top_percent").alias("top_percent"),
            F.min("low_percent").alias("low_percent"),
        )
    )
    best_offer = greatest(
        "top_sum",
        percent_of("top_percent", gross()),
        percent_of("low_percent", gross()),
    )
    return (
        skew_aware_join(lines, offers, PURCHASE_KEY)
        .distinct()
        .groupBy("billnum")
        .agg(F.sum(best_offer).alias("discount"))
    )


def build_corrected_report(tables: SalesTables, period: Period) -> DataFrame:
    """Build the store report with its double counting, discount and traffic errors corrected.

    Rows are deduplicated, each bill is assigned to one store, each line gets only its best offer
    without truncating percentages, and traffic is filtered to the period.
    """
    tables = tables.posted_in(period)
    lines = tables.bills_item.filter(isnotnull("billnum") & gross().isNotNull())
    bills = (
        lines.distinct()
        .groupBy("billnum")
        .agg(F.sum(gross()).alias("revenue"), F.sum("qty").alias("goods_sold"))
        .join(
            _compute_best_offer_discounts(lines, tables.coupons, tables.promos),
            "billnum",
            "left",
        )
    )
    sales = (
        bills.join(resolve_bill_stores(tables.stores, tables.bills_head), "billnum")
        .groupBy("plant")
        .agg(
            F.sum("revenue").cast(MONEY).alias("revenue"),
            sum_or_zero("discount").cast(EXACT_MONEY).alias("discount"),
            sum_or_zero("goods_sold").alias("goods_sold"),
            count("*").alias("bills_num"),
        )
    )
    readings = tables.traffic.filter(period.contains("traffic_date")).distinct()
    store_traffic = readings.groupBy("plant").agg(F.sum("quantity").alias("traffic"))
    return sales.join(store_traffic, "plant", "left").select(
        "plant",
        "revenue",
        "discount",
        expr("revenue - discount").cast(EXACT_MONEY).alias("net_revenue"),
        "goods_sold",
        "bills_num",
        zero_if_null("traffic").alias("traffic"),
        safe_divide("bills_num", "traffic").alias("conversion"),
        safe_divide("revenue", "bills_num").alias("avg_bill"),
        safe_divide("revenue", "traffic").alias("arpu"),
    )
