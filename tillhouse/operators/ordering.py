"""Global running totals without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
)

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.storage.scratch import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an inclusive running total for each named amount. ``order_by`` must define a total order.

    Rows are range-partitioned and materialized, so their partition IDs are stable across task retries.
    Each partition is summed independently and offset by the total of the preceding partitions. Only
    these offsets, one row per shuffle partition, are broadcast. Pass ``F.lit(1)`` to get row numbers.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    partition_totals = partitioned.groupBy("range_no").agg(
        *(sum_or_zero(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_window = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"earlier_{name}")
        for name in amounts
    )
    partition_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(amount).over(partition_window) for name, amount in amounts.items()}
    )
    global_totals = local_totals.join(
        broadcast(partition_totals.select("range_no", *offsets)), "range_no"
    ).withColumns(
        {
            name: expr(f"{name} + earlier_{name}").cast(
                local_totals.schema[name].dataType
            )
            for name in amounts
        }
    )
    return global_totals.select(*df.columns, *amounts)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
