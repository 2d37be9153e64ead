"""Cross-table checks for referential integrity, header conflicts, invalid coupon redemptions and late postings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    expr,
    lit,
    when,
)

from tillhouse.functions.amounts import gross, sum_money, zero_if_null, sum_or_zero
from tillhouse.functions.dates import (
    COMPACT_FORMAT,
    DOTTED_FORMAT,
    ISO_FORMAT,
    month_start,
    parse_date,
)
from tillhouse.operators.grouping import aggregate_in_balanced_partitions
from tillhouse.operators.joins import skew_aware_join, flag_matches, semi_join
from tillhouse.operators.sales import (
    PURCHASE_KEY,
    get_lines_with_coupons,
    rename_bill_to_billnum,
)
from tillhouse.operators.stacking import union_with_table_name, union_by_name
from tillhouse.schemas import MONEY
from tillhouse.storage.scratch import materialize

# (child table, parent table, join key)
FOREIGN_KEYS = (
    ("bills_item", "bills_head", ["billnum"]),
    ("bills_head", "bills_item", ["billnum"]),
    ("bills_head", "stores", ["plant"]),
    ("traffic", "stores", ["plant"]),
    ("coupons", "stores", ["plant"]),
    ("coupons", "bills_item", PURCHASE_KEY),
    ("coupons", "promos", ["coupon_promo"]),
    ("promos", "promo_types", ["promo_type"]),
)


def _count_rows_per_key(
    tables: Mapping[str, DataFrame], table_names: list[str], key: list[str]
) -> DataFrame:
    """Count rows per key, with one count column for each table in ``table_names``."""

    def count_by_table(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(
            *(count_if(col("table_name") == name).alias(name) for name in table_names)
        )

    keys_df = union_with_table_name(
        {name: tables[name].select(*key) for name in table_names}
    )
    # Bill cardinality grows with sales. Store and promotion keys have low cardinality and are aggregated map-side.
    return (
        aggregate_in_balanced_partitions(keys_df, key, count_by_table)
        if "billnum" in key
        else count_by_table(keys_df)
    )


def count_foreign_key_matches(
    tables: Mapping[str, DataFrame], child: str, parent: str, join_key: list[str]
) -> DataFrame:
    """Return a one-row summary of child rows by number of matching parent rows, using per-key counts, not a join."""
    # Sort the table names so a relationship and its reverse have the same plan and reuse one shuffle.
    key_counts = _count_rows_per_key(tables, sorted([child, parent]), join_key).filter(
        f"{child} > 0"
    )
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in join_key)
    match_counts = key_counts.selectExpr(
        f"{child} AS children", f"if({key_not_null}, {parent}, NULL) AS partners"
    )
    return match_counts.selectExpr(
        "coalesce(sum(children), 0) AS child_rows",
        "coalesce(sum(children) FILTER (WHERE partners IS NULL), 0) AS null_key_rows",
        "coalesce(sum(children) FILTER (WHERE partners = 0), 0) AS orphan_rows",
        "coalesce(sum(children) FILTER (WHERE partners = 1), 0) AS single_rows",
        "coalesce(sum(children) FILTER (WHERE partners > 1), 0) AS multiple_rows",
        "count_if(partners = 0) AS orphan_keys",
    )


def build_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``count_foreign_key_matches`` for every foreign key. ``tables`` holds the seven tables, keyed by name."""
    tables = {**tables, "coupons": rename_bill_to_billnum(tables["coupons"])}
    return union_by_name(
        count_foreign_key_matches(tables, child, parent, join_key).select(
            lit(child).alias("child_table"), lit(parent).alias("parent_table"), "*"
        )
        for child, parent, join_key in FOREIGN_KEYS
    )


def find_header_conflicts(bills_head: DataFrame, bills_item: DataFrame) -> DataFrame:
    """Return bills with multiple headers, the conflict type and the excess revenue caused by join fan-out."""
    duplicate_bills = bills_head.groupBy("billnum").agg(count("*").alias("header_rows"))
    # Few bills are affected, so materializing them first usually avoids shuffling the bill lines.
    duplicate_bills = materialize(
        duplicate_bills.filter("header_rows > 1 AND billnum IS NOT NULL")
    )
    header_stats = (
        skew_aware_join(bills_head, duplicate_bills, ["billnum"])
        .groupBy("billnum", "header_rows")
        .agg(
            count_distinct("plant").alias("plants"),
            count_distinct("calday").alias("days"),
        )
    )
    line_totals = (
        skew_aware_join(bills_item, duplicate_bills, ["billnum"], "left_semi")
        .groupBy("billnum")
        .agg(count("*").alias("line_rows"), F.sum(gross()).alias("gross"))
    )
    conflict_type = (
        when(col("plants") > 1, "plant_conflict")
        .when(col("days") > 1, "day_conflict")
        .otherwise("repeat")
    )
    return header_stats.join(line_totals, "billnum", "left").select(
        *header_stats.columns,
        conflict_type.alias("kind"),
        zero_if_null("line_rows").alias("line_rows"),
        zero_if_null(expr("(header_rows - 1) * gross"))
        .cast(MONEY)
        .alias("excess_revenue"),
    )


def validate_redemptions(
    coupons: DataFrame, bills_head: DataFrame, bills_item: DataFrame, promos: DataFrame
) -> DataFrame:
    """Validate each coupon row against its sale and return it with seven independent violation flags."""
    lines = get_lines_with_coupons(bills_item, coupons)
    coupons = rename_bill_to_billnum(coupons)
    headers = materialize(
        semi_join(bills_head, coupons, ["billnum"]).withColumnRenamed(
            "calday", "used_on"
        )
    )
    flagged_coupons = coupons.withColumn(
        "used_on", parse_date("coupon_day", COMPACT_FORMAT, ISO_FORMAT, DOTTED_FORMAT)
    )
    for flag, reference_df, join_key in (
        ("has_promo", promos, ["coupon_promo"]),
        ("fits_promo", promos, ["coupon_promo", "material"]),
        ("has_bill", headers, ["billnum"]),
        ("fits_store", headers, ["billnum", "plant"]),
        ("fits_day", headers, ["billnum", "used_on"]),
        ("has_line", lines, PURCHASE_KEY),
    ):
        flagged_coupons = flag_matches(flagged_coupons, reference_df, join_key, flag)
    reused_coupons = (
        coupons.groupBy("coupon_num")
        .agg(expr("min(billnum) < max(billnum) AS reused"))
        .filter("reused")
    )
    return skew_aware_join(
        flagged_coupons, reused_coupons, ["coupon_num"], "left"
    ).selectExpr(
        "coupon_num",
        "billnum AS bill",
        "material",
        "used_on",
        "NOT has_bill AS no_bill",
        "NOT has_line AS no_line",
        "has_bill AND NOT fits_store AS wrong_store",
        "has_bill AND NOT fits_day AS wrong_day",
        "NOT has_promo AS no_promo",
        "has_promo AND NOT fits_promo AS wrong_material",
        "reused IS NOT NULL AS reused",
    )


def compute_posting_lags(bills_item: DataFrame, bills_head: DataFrame) -> DataFrame:
    """Aggregate bill lines by sale month and posting lag in days, including totals posted in a different month."""
    sale_dates = (
        bills_head.filter("calday IS NOT NULL")
        .groupBy("billnum")
        .agg(F.min("calday").alias("sale_day"))
    )
    postings = (
        bills_item.filter("calday IS NOT NULL")
        .groupBy("billnum", "calday")
        .agg(count("*").alias("lines"), F.sum(gross()).alias("gross"))
    )
    is_cross_month = month_start("calday") != month_start("sale_day")
    return (
        postings.join(sale_dates, "billnum")
        .groupBy(
            month_start("sale_day").alias("sale_month"),
            date_diff("calday", "sale_day").alias("lag_days"),
        )
        .agg(
            F.sum("lines").alias("line_rows"),
            count("*").alias("bills"),
            sum_money("gross").alias("revenue"),
            sum_or_zero(when(is_cross_month, col("lines"))).alias("other_month_rows"),
            sum_money(when(is_cross_month, col("gross"))).alias("other_month_revenue"),
        )
    )
