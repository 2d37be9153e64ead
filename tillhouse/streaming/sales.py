"""Streaming jobs for bill headers and bill lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    expr,
    monotonically_increasing_id,
)

from tillhouse.functions.amounts import gross, safe_divide, sum_or_zero
from tillhouse.operators.joins import (
    skew_aware_join,
    semi_join,
    build_range_filter,
    filter_to_key_range,
)
from tillhouse.operators.sales import resolve_bill_stores, filter_listed_stores
from tillhouse.operators.stacking import union_by_name
from tillhouse.schemas import (
    BIGINT,
    BILLS_HEAD,
    BILLS_ITEM,
    DATE,
    MONEY,
    STORES,
    TEXT,
    TRAFFIC,
    TableSpec,
)
from tillhouse.sources.dataset import TableReader
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import IncrementalTable, StreamJob

DAILY_REVENUE = TableSpec(
    "store_daily_revenue",
    {
        "plant": TEXT,
        "calday": DATE,
        "line_rows": BIGINT,
        "revenue": MONEY,
        "goods_sold": BIGINT,
        "returned_revenue": MONEY,
    },
)
REVENUE_LEDGER = DAILY_REVENUE.companion("ledger", billnum=BIGINT)
_REVENUE_SUM_COLUMNS = ("line_rows", "revenue", "goods_sold", "returned_revenue")

_LINE_COLUMNS = {
    "billnum": BIGINT,
    "billitem": BIGINT,
    "material": BIGINT,
    "line_day": DATE,
    "gross": MONEY,
}
_HEADER_COLUMNS = {"billnum": BIGINT, "plant": TEXT, "head_day": DATE}
# Distinguishes identical source lines from the duplicates created when one line joins to multiple headers.
_LINE_ID_COLUMNS = {"batch_id": BIGINT, "line_no": BIGINT}
INGESTED_HEADERS = TableSpec("arrived_headers", _HEADER_COLUMNS)
INGESTED_LINES = TableSpec(
    "lines_on_arrival", {**_LINE_COLUMNS, **_HEADER_COLUMNS, **_LINE_ID_COLUMNS}
)
LATE_MATCHES = TableSpec("late_matches", {**_LINE_COLUMNS, **_HEADER_COLUMNS})

# A line matches a header if it is posted from one day before to seven days after the header date.
MIN_LAG_DAYS = -1
MAX_LAG_DAYS = 7

_STORE_DAY_COLUMNS = {"plant": TEXT, "report_day": DATE}
COUNTED_BILLS = TableSpec(
    "conversion_bills", {**_STORE_DAY_COLUMNS, "billnum": BIGINT, "batch_id": BIGINT}
)
DAILY_CONVERSION = TableSpec(
    "daily_conversion", {**_STORE_DAY_COLUMNS, "bills_num": BIGINT, "traffic": BIGINT}
)


def _aggregate_daily_revenue(df: DataFrame, *key_columns: str) -> DataFrame:
    return df.groupBy(*key_columns, "calday").agg(
        *(sum_or_zero(name).alias(name) for name in _REVENUE_SUM_COLUMNS)
    )


def _get_pending_revenue(entries: DataFrame) -> DataFrame:
    return _aggregate_daily_revenue(
        entries.filter("plant IS NULL"), "plant", "billnum"
    ).filter("line_rows > 0")


class DailyRevenue(StreamJob):
    """Incrementally aggregate daily revenue per store, attributing late-arriving lines to their event date.

    Lines whose bill has no listed store yet are summed per bill and day and stay pending until it has one.
    Each micro-batch starts with a single ledger write: store revenue, new pending amounts, and reversals
    of resolved pending amounts. This keeps replays consistent even if more headers have arrived since.
    """

    name = "daily_revenue"
    streamed = (BILLS_ITEM,)
    complete = (BILLS_HEAD, STORES)

    def __init__(self, warehouse: Warehouse, lines: DataFrame, tables: TableReader):
        super().__init__(warehouse)
        self._lines = lines
        self._tables = tables
        self._ledger = IncrementalTable(warehouse, REVENUE_LEDGER, _get_pending_revenue)
        self._days = IncrementalTable.of_sums(
            warehouse, DAILY_REVENUE, ["plant", "calday"]
        )

    def updates(self) -> DataFrame:
        lines = self._lines.dropna(subset=["billnum", "calday"]).withColumn(
            "revenue", gross()
        )
        metric_exprs = (
            "1 AS line_rows",
            "revenue",
            "qty AS goods_sold",
            "if(qty < 0, revenue, NULL) AS returned_revenue",
        )
        return lines.selectExpr("billnum", "calday", *metric_exprs)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        headers = filter_to_key_range(
            self._tables.read(BILLS_HEAD), batch_df, "billnum"
        )
        new_revenue = _aggregate_daily_revenue(batch_df, "billnum").join(
            resolve_bill_stores(self._tables.read(STORES), headers), "billnum", "left"
        )
        resolved_revenue = self._found_since()
        reversals = resolved_revenue.selectExpr(
            "billnum",
            "calday",
            *(f"-{name} AS {name}" for name in _REVENUE_SUM_COLUMNS),
        )
        entries = union_by_name([new_revenue, resolved_revenue, reversals]).withColumn(
            "billnum", expr("if(plant IS NULL, billnum, NULL)")
        )
        self._ledger.update(
            _aggregate_daily_revenue(entries, "plant", "billnum"), batch_id
        )
        self._days.update(
            self._ledger.rows_of_batch(batch_id).filter("plant IS NOT NULL"), batch_id
        )

    def result(self) -> DataFrame:
        return _aggregate_daily_revenue(
            union_by_name([self._days.read(), self._found_since()]), "plant"
        )

    def _found_since(self) -> DataFrame:
        """Return pending revenue for bills that now resolve to a store."""
        pending_revenue = materialize(self._ledger.read().drop("plant"))
        headers = filter_to_key_range(
            self._tables.read(BILLS_HEAD), pending_revenue, "billnum"
        ).join(pending_revenue, "billnum", "semi")
        return materialize(
            pending_revenue.join(
                resolve_bill_stores(self._tables.read(STORES), headers), "billnum"
            )
        )


def _join_lines_to_headers(
    lines: DataFrame, headers: DataFrame, how: str = "inner"
) -> DataFrame:
    within_allowed_lag = date_diff("line_day", "head_day").between(
        MIN_LAG_DAYS, MAX_LAG_DAYS
    )
    headers = headers.withColumnRenamed("billnum", "head_billnum")
    return lines.join(headers, expr("billnum = head_billnum") & within_allowed_lag, how)


class BillMatching(StreamJob):
    """Left join streaming lines to streaming headers, regardless of arrival order, keeping unmatched lines.

    Spark's stream-stream outer join requires a watermark and would drop late rows. Instead, each
    micro-batch appends its lines joined to the headers seen so far, and its headers joined to earlier
    lines. A line is unmatched if it had no header at ingestion and has had no late match since.
    """

    name = "bill_matching"
    streamed = (BILLS_ITEM, BILLS_HEAD)

    def __init__(self, warehouse: Warehouse, lines: DataFrame, headers: DataFrame):
        super().__init__(warehouse)
        self._lines = lines
        self._headers = headers

    def updates(self) -> DataFrame:
        lines = (
            self._lines.withColumnRenamed("calday", "line_day")
            .withColumn("gross", gross())
            .select(*_LINE_COLUMNS)
        )
        headers = self._headers.withColumnRenamed("calday", "head_day").filter(
            "billnum IS NOT NULL"
        )
        return lines.unionByName(headers, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines = batch_df.filter("line_day IS NOT NULL").select(
            *_LINE_COLUMNS, monotonically_increasing_id().alias("line_no")
        )
        new_headers = batch_df.filter("head_day IS NOT NULL").select(*_HEADER_COLUMNS)
        self.append(INGESTED_HEADERS, new_headers, batch_id)

        in_key_range = build_range_filter(batch_df, "billnum")("billnum")
        previous_rows = self.warehouse.read(INGESTED_LINES).filter(
            in_key_range & (col("batch_id") < batch_id)
        )
        previous_lines = (
            semi_join(previous_rows, new_headers, ["billnum"])
            .select(*_LINE_COLUMNS, *_LINE_ID_COLUMNS)
            .distinct()
        )
        self.append(
            LATE_MATCHES, _join_lines_to_headers(previous_lines, new_headers), batch_id
        )
        headers = self.warehouse.read(INGESTED_HEADERS).filter(in_key_range)
        self.append(
            INGESTED_LINES, _join_lines_to_headers(new_lines, headers, "left"), batch_id
        )

    def result(self) -> DataFrame:
        ingested_lines = self.warehouse.read(INGESTED_LINES).drop(*_LINE_ID_COLUMNS)
        late_matches = self.warehouse.read(LATE_MATCHES)
        join_keys = ["billnum", "line_day"]
        unmatched_lines = skew_aware_join(
            ingested_lines.filter("head_day IS NULL"),
            late_matches.select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        return (
            ingested_lines.filter("head_day IS NOT NULL")
            .unionByName(late_matches)
            .unionByName(unmatched_lines)
        )


class LiveConversion(StreamJob):
    """Track each listed store's daily conversion rate (bills per visitor) from the header and traffic streams."""

    name = "live_conversion"
    streamed = (BILLS_HEAD, TRAFFIC)
    complete = (STORES,)

    def __init__(
        self,
        warehouse: Warehouse,
        headers: DataFrame,
        traffic: DataFrame,
        tables: TableReader,
    ):
        super().__init__(warehouse)
        self._headers = headers
        self._traffic = traffic
        self._tables = tables
        self._bills = warehouse.table(COUNTED_BILLS)
        self._days = IncrementalTable.of_sums(
            warehouse, DAILY_CONVERSION, list(_STORE_DAY_COLUMNS)
        )

    def updates(self) -> DataFrame:
        bills = self._headers.selectExpr("plant", "calday AS report_day", "billnum")
        visitors = self._traffic.selectExpr(
            "plant", "traffic_date AS report_day", "quantity"
        )
        return bills.unionByName(visitors, allowMissingColumns=True).filter(
            "report_day IS NOT NULL"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys = [*_STORE_DAY_COLUMNS, "billnum"]
        listed_store_rows = filter_listed_stores(batch_df, self._tables.read(STORES))
        counted_bills = filter_to_key_range(self._bills.read(), batch_df, "report_day")
        uncounted_bills = (
            listed_store_rows.select(*dedup_keys)
            .dropna()
            .distinct()
            .join(counted_bills, dedup_keys, "left_anti")
        )
        self.append(COUNTED_BILLS, uncounted_bills, batch_id)

        new_bills = self._bills.read().filter(col("batch_id") == batch_id)
        grouped_changes = (
            listed_store_rows.drop("billnum")
            .unionByName(new_bills, allowMissingColumns=True)
            .groupBy(*_STORE_DAY_COLUMNS)
        )
        agg_exprs = count("billnum").alias("bills_num"), sum_or_zero("quantity").alias(
            "traffic"
        )
        self._days.update(grouped_changes.agg(*agg_exprs), batch_id)

    def result(self) -> DataFrame:
        return self._days.read().withColumn(
            "conversion", safe_divide("bills_num", "traffic")
        )
