"""Upsert new deliveries into the footfall and coupon tables without a full reload.

Each merge stages its deduplicated rows in ``<table>_changes`` and then updates the target in a single
write, so a failure at any point leaves the target unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tillhouse.operators.footfall import (
    COUNTER_DAY_KEY,
    validate_messages,
    get_latest_messages,
    usable_messages,
)
from tillhouse.operators.merge import apply_changes, classify_changes, with_merge_origin
from tillhouse.plans.file_loads import validate_files
from tillhouse.schemas import BIGINT, COUPONS, TEXT, TIMESTAMP, TRAFFIC, TRAFFIC_FEED
from tillhouse.sources.delimited import REJECT_LIMIT
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

READING_KEY = [*COUNTER_DAY_KEY, "traffic_time"]
COUPON_KEY = ["coupon_num", "bill", "material"]

TRAFFIC_CHANGES = TRAFFIC.companion("changes", origin=TEXT)
LATEST_MESSAGES = TRAFFIC.companion("winners", sent_at=TIMESTAMP, message_id=BIGINT)
INVALID_MESSAGES = TRAFFIC_FEED.companion("unusable", verdict=TEXT)
COUPON_CHANGES = COUPONS.companion("changes", origin=TEXT)
NULL_KEY_COUPONS = COUPONS.companion("keyless", file_name=TEXT, line_no=BIGINT)


def merge_traffic(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid message per reading and return the table with each row's merge origin.

    Applied messages are kept in a state table, so a late-arriving older message can't overwrite a newer
    one. Only date partitions present in the feed are rewritten. A resent count is marked 'updated' even
    if its value is unchanged, since the counter has confirmed it.
    """
    target, changes_table, state_table = map(
        warehouse.table, (TRAFFIC, TRAFFIC_CHANGES, LATEST_MESSAGES)
    )
    warehouse.table(INVALID_MESSAGES).replace(
        validate_messages(feed).filter("verdict != 'ok'")
    )
    new_messages = materialize(get_latest_messages(usable_messages(feed), READING_KEY))
    affected_dates = target.partitions_of(new_messages)
    prior_messages = (
        state_table.read()
        .filter(col("traffic_date").isin(affected_dates))
        .join(new_messages, READING_KEY, "left_semi")
    )
    existing_df = target.read(affected_dates)
    changes = classify_changes(
        existing_df,
        get_latest_messages(new_messages.unionByName(prior_messages), READING_KEY),
        READING_KEY,
    )
    if changes_table.replace(changes.replace("unchanged", "updated", "origin")):
        state_table.compact_if_due()
        state_table.append(
            new_messages.subtract(prior_messages.select(*new_messages.columns))
        )
        target.replace_partitions(
            apply_changes(existing_df, changes_table.read(), READING_KEY)
        )
    return with_merge_origin(target.read(), changes_table.read(), READING_KEY)


def merge_coupons(
    warehouse: Warehouse, lines: DataFrame, reject_limit: int = REJECT_LIMIT
) -> DataFrame:
    """Upsert a coupon delivery and return the table with each row's merge origin.

    Lines are deduplicated on ``COUPON_KEY``, keeping the last by file name and line number. Malformed
    lines and lines with a null key column are quarantined. Only the upserted bills' buckets are rewritten.
    """
    target = warehouse.table(COUPONS)
    changes_table = warehouse.table(COUPON_CHANGES)
    source_df = validate_files(warehouse, lines, COUPONS, reject_limit).readable_lines()
    has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in COUPON_KEY))
    warehouse.table(NULL_KEY_COUPONS).replace(source_df.filter(has_null_key))

    value_columns = [name for name in COUPONS.columns if name not in COUPON_KEY]
    last_line = F.max(struct("file_name", "line_no", *value_columns)).alias("last_line")
    latest_df = (
        source_df.filter(~has_null_key)
        .groupBy(*COUPON_KEY)
        .agg(last_line)
        .select(*COUPON_KEY, "last_line.*")
    )
    changes_table.replace(
        classify_changes(
            target.read(target.partitions_of(source_df)), latest_df, COUPON_KEY
        )
    )
    if affected_buckets := target.partitions_of(changes_table.read()):
        target.replace_partitions(
            apply_changes(
                target.read(affected_buckets), changes_table.read(), COUPON_KEY
            )
        )
    return with_merge_origin(target.read(), changes_table.read(), COUPON_KEY)
