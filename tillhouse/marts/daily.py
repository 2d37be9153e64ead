"""Daily store metrics, rolling 7-day KPIs, and conversion over days with complete traffic data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tillhouse.functions.amounts import gross, sum_money, safe_divide, sum_or_zero
from tillhouse.functions.dates import month_start
from tillhouse.marts.store_report import SalesTables
from tillhouse.operators.footfall import (
    COUNTER_KEY,
    COUNTER_DAY_KEY,
    OPENING_HOURS,
    deduplicate_hourly_readings,
    is_opening_hour,
)
from tillhouse.operators.sales import (
    PURCHASE_KEY,
    resolve_bill_stores,
    filter_listed_stores,
    rename_bill_to_billnum,
    aggregate_store_bill_days,
    aggregate_per_bill,
    aggregate_with_coupon_numbers,
)
from tillhouse.periods import Period
from tillhouse.schemas import BIGINT, DATE, DOUBLE, MONEY, TEXT, TableSpec
from tillhouse.storage.warehouse import Warehouse

DAILY_REPORT = TableSpec(
    "daily_store_report",
    {
        "plant": TEXT,
        "report_day": DATE,
        "revenue": MONEY,
        "goods_sold": BIGINT,
        "bills_num": BIGINT,
        "coupons_used": BIGINT,
        "traffic": BIGINT,
        "conversion": DOUBLE,
        "avg_bill": DOUBLE,
        "arpu": DOUBLE,
        "avg_number_goods": DOUBLE,
    },
    date_column="report_day",
)

DAYS_PER_WEEK = 7


def _aggregate_daily_traffic(traffic: DataFrame) -> DataFrame:
    dated_traffic = traffic.filter("traffic_date IS NOT NULL")
    return dated_traffic.groupBy("plant", col("traffic_date").alias("calday")).agg(
        F.sum("quantity").alias("traffic")
    )


def compute_daily_report(tables: SalesTables) -> DataFrame:
    """Aggregate sales, coupons and traffic per listed store for each day with line items or traffic readings."""
    lines = tables.bills_item.filter("calday IS NOT NULL")
    purchases = lines.groupBy(*PURCHASE_KEY, "calday").agg(
        F.sum(gross()).alias("gross"), F.sum("qty").alias("qty")
    )
    coupon_counts = (
        rename_bill_to_billnum(tables.coupons)
        .groupBy(*PURCHASE_KEY)
        .agg(count("*").alias("coupon_rows"))
    )
    enriched_purchases = purchases.join(coupon_counts, PURCHASE_KEY, "left")
    bills = (
        aggregate_per_bill(
            enriched_purchases, ["calday"], revenue=col("gross"), goods_sold=col("qty")
        )
        .join(resolve_bill_stores(tables.stores, tables.bills_head), "billnum")
        .withColumn("bills_num", lit(1))
    )
    sales = aggregate_with_coupon_numbers(
        bills,
        tables.coupons,
        ["plant", "calday"],
        ["revenue", "goods_sold", "bills_num"],
    )
    daily_traffic = filter_listed_stores(
        _aggregate_daily_traffic(tables.traffic), tables.stores
    )
    daily_totals = (
        sales.unionByName(daily_traffic, allowMissingColumns=True)
        .groupBy("plant", col("calday").alias("report_day"))
        .agg(
            sum_money("revenue").alias("revenue"),
            sum_or_zero("goods_sold").alias("goods_sold"),
            sum_or_zero("bills_num").alias("bills_num"),
            count_distinct("coupon_num").alias("coupons_used"),
            sum_or_zero("traffic").alias("traffic"),
        )
    )
    return daily_totals.withColumns(
        {
            "conversion": safe_divide("bills_num", "traffic"),
            "avg_bill": safe_divide("revenue", "bills_num"),
            "arpu": safe_divide("revenue", "traffic"),
            "avg_number_goods": safe_divide("goods_sold", "bills_num"),
        }
    )


def build_daily_report(
    warehouse: Warehouse, tables: SalesTables | None = None, days: Period | None = None
) -> int:
    """Fully refresh the daily table, or read and overwrite only ``days``; return the number of rows written."""
    tables = tables or SalesTables.of(warehouse)
    target_table = warehouse.table(DAILY_REPORT)
    if days is None:
        return target_table.replace(compute_daily_report(tables))
    target_table.compact_if_due()
    period_tables = tables.posted_in(days)._replace(
        traffic=tables.traffic.filter(days.contains("traffic_date"))
    )
    return target_table.replace_window(
        compute_daily_report(period_tables.narrowed_to_lines()), days
    )


def compute_complete_day_conversion(
    stores: DataFrame, bills_head: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Compute each store's monthly conversion using only days with complete traffic data.

    A day is complete if every active counter reported all opening hours. A counter is active from
    its first reading to its last. Incomplete days include all bills but only some visitors, so
    they would overstate conversion.
    """
    counter_days = (
        deduplicate_hourly_readings(traffic, stores)
        .groupBy(*COUNTER_DAY_KEY)
        .agg(
            F.sum("quantity").alias("visitors"),
            count_if(is_opening_hour()).alias("hours"),
        )
    )
    counter_window = Window.partitionBy(*COUNTER_KEY).orderBy("traffic_date")
    boundary_flags = {
        "starts": isnull(lag("traffic_date").over(counter_window)),
        "ends": isnull(lead("traffic_date").over(counter_window)),
    }
    store_days = (
        counter_days.withColumns(boundary_flags)
        .groupBy("plant", col("traffic_date").alias("calday"))
        .agg(
            F.sum("visitors").alias("visitors"),
            count_if(col("hours") == len(OPENING_HOURS)).alias("complete"),
            *(count_if(flag).alias(flag) for flag in boundary_flags),
        )
    )
    active_counters = F.sum(expr("starts - ends")).over(
        Window.partitionBy("plant").orderBy("calday")
    ) + col("ends")
    bill_counts = bills_head.groupBy("plant", "calday").agg(
        count_distinct("billnum").alias("bills")
    )
    monthly_totals = (
        store_days.withColumn("in_service", active_counters)
        .filter("complete = in_service")
        .join(bill_counts, ["plant", "calday"], "left")
        .groupBy("plant", month_start("calday").alias("sale_month"))
        .agg(
            count("*").alias("counted_days"),
            sum_or_zero("bills").alias("bills_num"),
            F.sum("visitors").alias("traffic"),
        )
    )
    return monthly_totals.withColumn("conversion", safe_divide("bills_num", "traffic"))


def compute_rolling_store_kpis(
    stores: DataFrame, bills_head: DataFrame, bills_item: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Compute each store's trailing 7-day KPIs for every day from its first sale to its last.

    A bill with lines on two dates must count once in a window containing both. Each bill date is
    therefore counted only in windows that exclude the bill's previous date, which makes the
    distinct count additive.
    """
    previous_day = lag("calday").over(Window.partitionBy("billnum").orderBy("calday"))
    sales = (
        aggregate_store_bill_days(stores, bills_head, bills_item)
        .withColumn(
            "counts_from", greatest("calday", date_add(previous_day, DAYS_PER_WEEK))
        )
        .groupBy("plant", "calday", "counts_from")
        .agg(F.sum("revenue").alias("revenue"), count("*").alias("bills"))
    )

    # Explode each day's sales into its seven report dates, and fill any date gap up to the store's next sale.
    next_sale_date = lead("calday").over(Window.partitionBy("plant").orderBy("calday"))
    week_end = date_add("calday", DAYS_PER_WEEK - 1)
    exploded = (
        sales.withColumn("open_until", coalesce(next_sale_date, "calday"))
        .unionByName(_aggregate_daily_traffic(traffic), allowMissingColumns=True)
        .withColumn(
            "report_day", explode(sequence("calday", greatest(week_end, "open_until")))
        )
    )
    is_in_week = col("report_day") <= week_end
    rolling_totals = exploded.groupBy("plant", "report_day").agg(
        sum_money(when(is_in_week, col("revenue"))).alias("revenue_7d"),
        sum_or_zero(
            when(is_in_week & expr("report_day >= counts_from"), col("bills"))
        ).alias("bills_7d"),
        sum_or_zero("traffic").alias("traffic_7d"),
        bool_or(expr("report_day <= open_until")).alias("is_open"),
    )
    ratios = {
        "conversion_7d": safe_divide("bills_7d", "traffic_7d"),
        "avg_bill_7d": safe_divide("revenue_7d", "bills_7d"),
    }
    return rolling_totals.filter("is_open").drop("is_open").withColumns(ratios)
