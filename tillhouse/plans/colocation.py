"""Colocated joins and aggregations on bill tables bucketed by bill number."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillhouse.functions.amounts import gross
from tillhouse.functions.text import strip_padding
from tillhouse.marts.store_report import SalesTables, bill_figures
from tillhouse.operators.stacking import union_by_name
from tillhouse.periods import Period
from tillhouse.schemas import BILLS_HEAD, BILLS_ITEM, MONEY
from tillhouse.session import BUCKETED_JOIN_SETTINGS, settings_for_block
from tillhouse.storage.bucketed import heavy_keys
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


class BillTables(NamedTuple):
    bills_head: DataFrame
    bills_item: DataFrame


@contextmanager
def colocated_bills(
    warehouse: Warehouse, also_heavy: Collection = ()
) -> Iterator[list[BillTables]]:
    """Yield bills with non-null numbers in disjoint groups: bucketed non-skewed bills, then any skewed bills.

    A key that is skewed in any load of either table is treated as skewed everywhere, so all its rows
    land in the same group. The DataFrames are only valid inside the ``with`` block.
    """
    headers, lines = map(warehouse.table, (BILLS_HEAD, BILLS_ITEM))
    skewed_keys = {*headers.heavy_keys(), *lines.heavy_keys(), *also_heavy}
    is_skewed = col("billnum").isin(*skewed_keys)
    with (
        headers.bucketed_rows() as header_rows,
        lines.bucketed_rows() as line_rows,
        settings_for_block(warehouse.spark, BUCKETED_JOIN_SETTINGS),
    ):
        groups = [
            BillTables(header_rows.filter(~is_skewed), line_rows.filter(~is_skewed))
        ]
        if skewed_keys:
            groups.append(
                BillTables(
                    headers.read().filter(is_skewed), lines.read().filter(is_skewed)
                )
            )
        yield groups


@contextmanager
def colocated_bill_figures(warehouse: Warehouse, period: Period) -> Iterator[DataFrame]:
    """Yield ``bill_figures``, co-partitioning coupon terms so non-skewed headers and line items aren't shuffled."""
    tables = SalesTables.of(warehouse)
    num_buckets = warehouse.bill_buckets()
    with colocated_bills(
        warehouse, heavy_keys(tables.coupons, "bill", num_buckets)
    ) as groups:
        non_skewed, *skewed = (
            tables._replace(**bills._asdict()).posted_in(period) for bills in groups
        )
        yield union_by_name(
            [bill_figures(non_skewed, buckets=num_buckets), *map(bill_figures, skewed)]
        )


def _join_headers_to_lines(bills: BillTables) -> DataFrame:
    headers = (
        strip_padding(bills.bills_head)
        .groupBy("billnum", "plant", "calday")
        .agg(count("*").alias("copies"))
    )
    lines = bills.bills_item.groupBy("billnum").agg(
        count("*").alias("lines"),
        F.sum("qty").alias("qty"),
        F.sum(gross()).alias("gross"),
    )
    return headers.join(lines, "billnum")


def compute_header_day_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate joined headers and line items by header store and day. Non-skewed bills join without a shuffle."""
    with colocated_bills(warehouse) as groups:
        by_store_day = union_by_name(map(_join_headers_to_lines, groups)).groupBy(
            "plant", "calday"
        )
        return materialize(
            by_store_day.agg(
                F.sum(expr("copies * lines")).alias("joined_rows"),
                count("*").alias("bills"),
                F.sum(expr("copies * qty")).alias("goods_sold"),
                F.sum(expr("copies * gross")).cast(MONEY).alias("revenue"),
            )
        )
