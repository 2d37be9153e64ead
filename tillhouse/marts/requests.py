"""Parse report requests and build the store reports for all requested periods in a single pass."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    explode,
    expr,
    format_string,
    isnull,
    lag,
    last_day,
    lit,
    sequence,
    when,
)

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.dates import (
    COMPACT_FORMAT,
    ISO_FORMAT,
    month_start,
    parse_date,
)
from tillhouse.marts.store_report import (
    SalesTables,
    finalize_report,
    compute_bill_and_coupon_metrics,
    sum_metrics,
)
from tillhouse.operators.grouping import KeyPartitioner
from tillhouse.operators.stacking import union_by_name
from tillhouse.periods import REPORTING_START
from tillhouse.session import BUCKETED_JOIN_SETTINGS, settings_for_block

PERIOD_COLUMNS = ["start_date", "end_date"]


def parse_request_periods(requests: DataFrame) -> DataFrame:
    """Parse each request's dates and derive its ``status`` (ok, invalid or reversed) and report table name.

    A null start defaults to ``REPORTING_START``, and a null end to the last day of the run date's
    month. Non-null values that fail to parse never fall back to these defaults.
    """

    def parse_date_or_default(column: str, default: Column) -> Column:
        return when(isnull(column), default).otherwise(
            parse_date(column, COMPACT_FORMAT, ISO_FORMAT)
        )

    parsed_requests = requests.select(
        "request_id",
        parse_date_or_default("start_text", lit(REPORTING_START)).alias("start_date"),
        parse_date_or_default("end_text", last_day("run_date")).alias("end_date"),
    )
    is_valid_range = expr("start_date <= end_date")
    table_name = format_string(
        "report_%s_to_%s",
        *(date_format(column, COMPACT_FORMAT) for column in PERIOD_COLUMNS),
    )
    return parsed_requests.withColumns(
        {
            "status": when(is_valid_range, "ok")
            .when(~is_valid_range, "reversed")
            .otherwise("invalid"),
            "table_name": when(is_valid_range, table_name),
        }
    )


def _previous_day(*key_columns: str) -> Column:
    return lag("calday").over(
        Window.partitionBy(*key_columns, "plant").orderBy("calday")
    )


def build_period_reports(tables: SalesTables, periods: DataFrame) -> DataFrame:
    """Build the store report for each of the distinct ``periods``, at a cost nearly independent of the period count.

    Sums are additive across days, but distinct counts are not. Each date of a bill or coupon number is
    therefore tagged with its previous date in the same store: within any period, only its first
    occurrence has a previous date that is null or before the start. This lets sales be pre-aggregated
    by store, date and previous date before the join to the periods. Lines and headers are shuffled
    once, by bill, so each bill is priced, aggregated and tagged within a single task.
    """
    partitioner = KeyPartitioner.of("billnum", tables.bills_item, tables.bills_head)
    with settings_for_block(periods.sparkSession, BUCKETED_JOIN_SETTINGS):
        metrics = compute_bill_and_coupon_metrics(
            tables,
            ["calday"],
            partitioner,
            previous_day=_previous_day("billnum", "material"),
        )
    bills = metrics.filter("bills_num IS NOT NULL")
    coupon_days = (
        metrics.filter("coupon_num IS NOT NULL")
        .select("plant", "coupon_num", "calday")
        .distinct()
    )
    store_days = (
        union_by_name(
            [bills, coupon_days.withColumn("previous_day", _previous_day("coupon_num"))]
        )
        .groupBy("plant", "calday", "previous_day")
        .agg(
            *sum_metrics(),
            F.sum("bills_num").alias("bills"),
            count("coupon_num").alias("numbers"),
        )
        .withColumn("month", month_start("calday"))
    )

    months = sequence(month_start("start_date"), "end_date", expr("INTERVAL 1 MONTH"))
    is_first_in_period = expr("previous_day IS NULL OR previous_day < start_date")
    totals = (
        store_days.join(periods.withColumn("month", explode(months)), "month")
        .filter("calday BETWEEN start_date AND end_date")
        .groupBy(*PERIOD_COLUMNS, "plant")
        .agg(
            *sum_metrics(),
            sum_or_zero(when(is_first_in_period, col("bills"))).alias("bills_num"),
            sum_or_zero(when(is_first_in_period, col("numbers"))).alias(
                "goods_with_promo"
            ),
        )
    )
    return finalize_report(totals, tables.stores, tables.traffic, PERIOD_COLUMNS)
