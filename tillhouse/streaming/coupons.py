"""Streaming jobs over incoming coupon files and coupon redemptions."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tillhouse.operators.joins import skew_aware_join, build_range_filter
from tillhouse.operators.stacking import union_by_name
from tillhouse.plans.file_loads import rejects_table, with_source_file_column
from tillhouse.schemas import BIGINT, COUPONS, TEXT, TableSpec
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.delimited import REJECT_LIMIT, parse_lines
from tillhouse.sources.files import number_coupon_lines, stream_coupon_files
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import IncrementalTable, StreamJob

INGESTED_COUPONS = TableSpec(
    "arrived_coupons", {**with_source_file_column(COUPONS).columns, "batch_id": BIGINT}
)
COUPON_REJECTS = TableSpec("arrived_coupons_rejects", rejects_table(COUPONS).columns)
SEEN_KEYS = TableSpec(
    "promo_seen_keys",
    {"coupon_promo": TEXT, "coupon_num": TEXT, "bill": BIGINT, "batch_id": BIGINT},
)
PROMO_COUNTS = TableSpec(
    "promo_coupon_counts",
    {
        "coupon_promo": TEXT,
        "coupon_rows": BIGINT,
        "coupon_numbers": BIGINT,
        "bills": BIGINT,
        "files": BIGINT,
    },
)

REUSE_ALERTS = TableSpec(
    "coupon_reuse_alerts",
    {
        "coupon_num": TEXT,
        "bills": BIGINT,
        "smallest_bill": BIGINT,
        "largest_bill": BIGINT,
        "coupon_rows": BIGINT,
        "plants": BIGINT,
    },
)
_NUM_SALT_BUCKETS = 64


def _find_unseen_keys(new_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return one row for each coupon number and each bill not previously seen for its promotion."""
    keys = new_df.selectExpr(
        "coupon_promo", "stack(2, coupon_num, NULL, NULL, bill) AS (coupon_num, bill)"
    )
    keys = materialize(keys.dropna(how="all", subset=["coupon_num", "bill"]).distinct())
    in_key_range = build_range_filter(keys, "coupon_num")(
        "coupon_num"
    ) | build_range_filter(keys, "bill")("bill")
    return keys.subtract(
        seen_df.filter(in_key_range).select(*keys.columns).intersect(keys)
    )


def _compute_count_deltas(new_df: DataFrame, unseen_keys: DataFrame) -> DataFrame:
    """Compute each promotion's count increments, without recounting previously seen coupon numbers and bills."""
    rows_per_file = new_df.groupBy("coupon_promo", "file_name").agg(
        count("*").alias("coupon_rows")
    )
    return (
        union_by_name([rows_per_file, unseen_keys])
        .groupBy("coupon_promo")
        .agg(
            F.sum("coupon_rows").alias("coupon_rows"),
            count("coupon_num").alias("coupon_numbers"),
            count("bill").alias("bills"),
            count("file_name").alias("files"),
        )
    )


class CouponFileIngest(StreamJob):
    """Ingest each coupon file in a landing folder exactly once, and maintain counts per promotion.

    Malformed lines are quarantined, and a file with ``reject_limit`` or more of them is rejected entirely.
    """

    name = "coupon_file_ingest"

    def __init__(
        self, warehouse: Warehouse, folder: str, reject_limit: int = REJECT_LIMIT
    ):
        super().__init__(warehouse)
        self._folder = folder
        self._reject_limit = reject_limit
        self._counts = IncrementalTable.of_sums(
            warehouse, PROMO_COUNTS, ["coupon_promo"]
        )

    @classmethod
    def on(cls, dataset: Dataset, warehouse: Warehouse | None = None) -> Self:
        """Create a job that ingests files from the dataset's ``coupons`` subfolder."""
        return cls(
            warehouse or Warehouse.scratch(dataset.spark), f"{dataset.folder}/coupons"
        )

    def updates(self) -> DataFrame:
        return stream_coupon_files(self.warehouse.spark, self._folder)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parse_lines(number_coupon_lines(batch_df), COUPONS))
        malformed_df = parsed_df.filter("reason IS NOT NULL")
        self.append(COUPON_REJECTS, malformed_df, batch_id)
        rejected_files = (
            malformed_df.groupBy("file_name")
            .count()
            .filter(col("count") >= self._reject_limit)
        )
        accepted_df = skew_aware_join(
            parsed_df.filter("well_formed"), rejected_files, ["file_name"], "left_anti"
        )
        self.append(INGESTED_COUPONS, accepted_df, batch_id)

        self.append(
            SEEN_KEYS,
            _find_unseen_keys(accepted_df, self.warehouse.read(SEEN_KEYS)),
            batch_id,
        )
        new_keys = self.warehouse.read(SEEN_KEYS).filter(col("batch_id") == batch_id)
        self._counts.update(_compute_count_deltas(accepted_df, new_keys), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Streaming deduplication has no map-side step, so all duplicates of a row would be shuffled to one task.
    A salted first pass removes most of them to limit that skew.
    """
    salted_df = stream_df.withColumn("salt", spark_partition_id() % _NUM_SALT_BUCKETS)
    return salted_df.dropDuplicates().drop("salt").dropDuplicates()


class CouponReuse(StreamJob):
    """Upsert an alert for every coupon number seen on more than one bill, regardless of the time between uses."""

    name = "coupon_reuse"
    streamed = (COUPONS,)
    has_state = True

    def __init__(self, warehouse: Warehouse, coupons: DataFrame):
        super().__init__(warehouse)
        self._coupons = coupons
        self._alerts = IncrementalTable.of_latest(
            warehouse, REUSE_ALERTS, ["coupon_num"]
        )

    def updates(self) -> DataFrame:
        redemptions = self._coupons.filter("bill IS NOT NULL AND coupon_num != ''")
        # Keep one small state entry per (coupon, bill) or (coupon, store) pair, not an unbounded list per coupon.
        key_pairs = redemptions.selectExpr(
            "coupon_num", "stack(2, bill, NULL, NULL, plant) AS (bill, plant)"
        )
        events = _deduplicate_stream(key_pairs).unionByName(
            redemptions.selectExpr("coupon_num", "1 AS coupon_rows"),
            allowMissingColumns=True,
        )
        coupon_stats = events.groupBy("coupon_num").agg(
            count("bill").alias("bills"),
            F.min("bill").alias("smallest_bill"),
            F.max("bill").alias("largest_bill"),
            F.sum("coupon_rows").alias("coupon_rows"),
            count("plant").alias("plants"),
        )
        return coupon_stats.filter("bills > 1")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.update(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()
