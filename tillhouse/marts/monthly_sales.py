"""Sales by store and month: the dashboard cube, the store ranking, growth and the best-selling articles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    lag,
    rank,
    row_number,
    when,
    year,
)

from tillhouse.functions.amounts import gross, sum_money, safe_divide, sum_or_zero
from tillhouse.functions.dates import month_start
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.sales import (
    PURCHASE_KEY,
    resolve_bill_stores,
    get_lines_with_coupons,
    filter_listed_stores,
    aggregate_store_bill_days,
)
from tillhouse.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, MONEY, TEXT, TableSpec

SALES_CUBE = TableSpec(
    "sales_dashboard_cube",
    {
        "plant": TEXT,
        "sale_month": DATE,
        "with_coupon": BOOLEAN,
        "revenue": MONEY,
        "goods_sold": BIGINT,
        "bills_num": BIGINT,
        "avg_bill": DOUBLE,
    },
)


def _sale_month() -> Column:
    return month_start("calday").alias("sale_month")


def _aggregate_bill_cells(lines: DataFrame, coupons: DataFrame) -> DataFrame:
    """Aggregate by bill, month and coupon use, flagging each bill's first row overall, per month and per coupon use.

    All lines are first counted as non-coupon sales, then offsetting entries reclassify the few with
    coupons. This lets most lines be partially aggregated per bill before any shuffle.
    """

    def explode_signed_entries(df: DataFrame, *entries: str) -> DataFrame:
        signed_entries = expr(f"inline(array({', '.join(entries)}))").alias(
            "with_coupon", "sign"
        )
        return df.select(
            "billnum", _sale_month(), gross().alias("gross"), "qty", signed_entries
        )

    cells = (
        explode_signed_entries(lines, "(false, 1)")
        .unionByName(
            explode_signed_entries(
                get_lines_with_coupons(lines, coupons), "(false, -1)", "(true, 1)"
            )
        )
        .groupBy("billnum", "sale_month", "with_coupon")
        .agg(
            expr("sum(sign * gross) AS revenue"),
            expr("sum(sign * qty) AS goods_sold"),
            expr("sum(sign) AS lines"),
        )
        .filter("lines > 0")
    )
    bill_window = Window.partitionBy("billnum").orderBy("sale_month", "with_coupon")
    row_num = row_number().over(bill_window)
    coupon_row_num = count_if("with_coupon").over(bill_window)
    return cells.withColumns(
        {
            "first_of_all": row_num == 1,
            "first_in_month": ~lag("sale_month")
            .over(bill_window)
            .eqNullSafe(col("sale_month")),
            "first_by_coupon_use": when(col("with_coupon"), coupon_row_num).otherwise(
                row_num - coupon_row_num
            )
            == 1,
        }
    )


def build_sales_cube(
    stores: DataFrame, bills_head: DataFrame, bills_item: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Build a sales cube by store, month and coupon use; rolled-up dimensions are null in subtotal rows.

    Distinct bill counts are exact without expanding the lines for all eight grouping sets. A bill has
    one store and at most two cells per month, so one cell is flagged to count the bill in each group.
    The cube then runs over a few pre-aggregated rows per store and month.
    """
    dimensions = ["plant", "sale_month", "with_coupon"]
    flag_columns = ("first_in_month", "first_by_coupon_use", "first_of_all")
    cells = (
        _aggregate_bill_cells(bills_item.filter("calday IS NOT NULL"), coupons)
        .join(resolve_bill_stores(stores, bills_head), "billnum")
        .groupBy(*dimensions)
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("goods_sold").alias("goods_sold"),
            count("*").alias("bills"),
            *(count_if(flag).alias(flag) for flag in flag_columns),
        )
    )
    by_month = grouping("sale_month") == 0
    by_coupon_use = grouping("with_coupon") == 0
    bill_count = (
        when(by_month & by_coupon_use, F.sum("bills"))
        .when(by_month, F.sum("first_in_month"))
        .when(by_coupon_use, F.sum("first_by_coupon_use"))
        .otherwise(F.sum("first_of_all"))
    )
    cube = cells.cube(*dimensions).agg(
        sum_money("revenue").alias("revenue"),
        sum_or_zero("goods_sold").alias("goods_sold"),
        bill_count.alias("bills_num"),
    )
    return cube.withColumn("avg_bill", safe_divide("revenue", "bills_num"))


def rank_stores_by_month(
    stores: DataFrame, bills_head: DataFrame, bills_item: DataFrame
) -> DataFrame:
    """Rank stores by monthly revenue, adding chain share, month-over-month growth and year-to-date revenue."""
    monthly_revenue = (
        aggregate_store_bill_days(stores, bills_head, bills_item)
        .groupBy("plant", _sale_month())
        .agg(sum_money("revenue").alias("revenue"))
    )
    month_window = Window.partitionBy("sale_month")
    store_window = Window.partitionBy("plant").orderBy("sale_month")
    ytd_window = Window.partitionBy("plant", year("sale_month")).orderBy("sale_month")
    is_consecutive_month = lag("sale_month").over(store_window) == add_months(
        "sale_month", -1
    )
    previous_revenue = when(is_consecutive_month, lag("revenue").over(store_window))
    return monthly_revenue.withColumns(
        {
            "month_rank": rank().over(month_window.orderBy(desc("revenue"))),
            "chain_share": safe_divide("revenue", F.sum("revenue").over(month_window)),
            "previous_revenue": previous_revenue,
            "growth": safe_divide(col("revenue") - previous_revenue, previous_revenue),
            "year_to_date": F.sum("revenue").over(ytd_window),
        }
    )


def compute_like_for_like_growth(
    stores: DataFrame, bills_head: DataFrame, bills_item: DataFrame
) -> DataFrame:
    """Break down the chain's month-over-month revenue change into comparable stores, openings and closures.

    A store is comparable if it has lines in both months and was open throughout: its headers begin no
    later than the chain's in the earlier month, and end no earlier than the chain's in the later one.
    Like-for-like growth is split further into bill count and average bill growth. ``opened_revenue`` is
    the gain from newly opened stores, and ``closed_revenue`` is the loss from the other non-comparable
    stores, so the three components reconcile to the total change. Returns one row per month with lines.
    """
    headers = filter_listed_stores(bills_head.filter("calday IS NOT NULL"), stores)
    date_ranges = headers.groupBy("plant", _sale_month()).agg(
        F.min("calday").alias("since"), F.max("calday").alias("until")
    )
    store_window = Window.partitionBy("plant")
    month_window = Window.partitionBy("sale_month")
    open_flags = date_ranges.select(
        "plant",
        "sale_month",
        (F.min("since").over(store_window) <= F.min("since").over(month_window)).alias(
            "open_at_start"
        ),
        (F.max("until").over(store_window) >= F.max("until").over(month_window)).alias(
            "open_at_end"
        ),
    )
    monthly_sales = (
        bills_item.filter("calday IS NOT NULL")
        .groupBy("billnum", _sale_month())
        .agg(F.sum(gross()).alias("revenue"))
        .join(resolve_bill_stores(stores, bills_head), "billnum")
        .groupBy("plant", "sale_month")
        .agg(sum_money("revenue").alias("revenue"), count("*").alias("bills"))
        .join(open_flags, ["plant", "sale_month"], "left")
    )
    previous_month_sales = monthly_sales.selectExpr(
        "plant",
        "add_months(sale_month, 1) AS sale_month",
        *(
            f"{column} AS {column}_before"
            for column in ("revenue", "bills", "open_at_start")
        ),
    )
    is_closed = ~col("open_at_end").eqNullSafe(True)
    is_new = ~is_closed & ~col("open_at_start_before").eqNullSafe(True)
    is_comparable = ~is_new & ~is_closed

    def sum_for_stores(column: str, store_filter: Column = is_comparable) -> Column:
        return sum_or_zero(when(store_filter, col(column)))

    avg_bill = safe_divide(sum_for_stores("revenue"), sum_for_stores("bills"))
    previous_avg_bill = safe_divide(
        sum_for_stores("revenue_before"), sum_for_stores("bills_before")
    )
    return (
        monthly_sales.join(previous_month_sales, ["plant", "sale_month"], "full")
        .groupBy("sale_month")
        .agg(
            F.sum("revenue").alias("revenue"),
            sum_money("revenue_before").alias("previous_revenue"),
            (
                sum_for_stores("revenue", is_new)
                - sum_for_stores("revenue_before", is_new)
            ).alias("opened_revenue"),
            (
                sum_for_stores("revenue_before", is_closed)
                - sum_for_stores("revenue", is_closed)
            ).alias("closed_revenue"),
            count_if(is_comparable).alias("comparable_stores"),
            (
                safe_divide(sum_for_stores("revenue"), sum_for_stores("revenue_before"))
                - 1
            ).alias("like_for_like_growth"),
            (
                safe_divide(sum_for_stores("bills"), sum_for_stores("bills_before")) - 1
            ).alias("bills_growth"),
            (safe_divide(avg_bill, previous_avg_bill) - 1).alias("avg_bill_growth"),
        )
        .filter("revenue IS NOT NULL")
    )


def rank_best_sellers(
    stores: DataFrame, bills_head: DataFrame, bills_item: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` articles by revenue per store and month, breaking ties by lowest material number."""
    lines = bills_item.dropna(subset=["billnum", "calday", "material"]).filter(
        gross().isNotNull()
    )
    article_sales = (
        lines.groupBy(*PURCHASE_KEY, _sale_month())
        .agg(F.sum(gross()).alias("gross"), F.sum("qty").alias("qty"))
        .join(resolve_bill_stores(stores, bills_head), "billnum")
        .groupBy("plant", "sale_month", "material")
        .agg(
            sum_money("gross").alias("revenue"),
            sum_or_zero("qty").alias("goods_sold"),
            count("*").alias("bills_num"),
        )
    )
    best_sellers = top_n_per_group(
        article_sales, ["plant", "sale_month"], [desc("revenue"), "material"], top_n
    )
    return best_sellers.select(
        "plant", "sale_month", "place", "material", "revenue", "goods_sold", "bills_num"
    )
