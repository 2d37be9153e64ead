"""Build an SCD Type 2 history of promotion terms, which full reloads would otherwise overwrite."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, max_by, struct

from tillhouse.schemas import BIGINT, DATE, INT, PROMOS, TEXT, TableSpec
from tillhouse.sources.delimited import (
    STRICT_REJECT_LIMIT,
    summarize_file_quality,
    parse_lines,
)
from tillhouse.sources.files import LOOKUP_FILE_KEY
from tillhouse.storage.warehouse import Warehouse

_TRACKED_COLUMNS = {
    "promo_name": TEXT,
    "promo_type": INT,
    "material": BIGINT,
    "discount": INT,
}

PROMO_HISTORY = TableSpec(
    "promo_history",
    {
        "coupon_promo": TEXT,
        "version_no": INT,
        **_TRACKED_COLUMNS,
        "valid_from": DATE,
        "valid_to": DATE,
    },
)


def compute_promo_versions(lookup_lines: DataFrame) -> DataFrame:
    """Return one row per run of consecutive error-free snapshots in which a promo code has the same terms.

    ``valid_to`` is exclusive and null for the current version. Duplicate codes within a file resolve to
    the last line. A code that is removed and later reappears starts a new version.
    """
    parsed = parse_lines(
        lookup_lines.filter(col("target_table") == PROMOS.name), PROMOS
    )
    next_delivery_date = lead("delivered_on").over(
        Window.partitionBy("target_table").orderBy("delivered_on")
    )
    valid_deliveries = (
        summarize_file_quality(parsed, LOOKUP_FILE_KEY, STRICT_REJECT_LIMIT)
        .filter("readable")
        .select("delivered_on", next_delivery_date.alias("replaced_on"))
    )
    promo_snapshots = (
        parsed.filter("well_formed AND coupon_promo IS NOT NULL")
        .groupBy("coupon_promo", "delivered_on")
        .agg(max_by(struct(*_TRACKED_COLUMNS), "line_no").alias("terms"))
        .join(valid_deliveries, "delivered_on")
    )

    promo_window = Window.partitionBy("coupon_promo").orderBy("delivered_on")
    in_previous_snapshot = (
        lag("replaced_on").over(promo_window).eqNullSafe(col("delivered_on"))
    )
    same_terms = lag("terms").over(promo_window).eqNullSafe(col("terms"))
    versioned_df = promo_snapshots.withColumn(
        "is_new", ~(in_previous_snapshot & same_terms)
    ).withColumn("version_no", count_if("is_new").over(promo_window).cast("int"))
    versions = versioned_df.groupBy("coupon_promo", "version_no", "terms").agg(
        F.min("delivered_on").alias("valid_from"),
        max_by("replaced_on", "delivered_on").alias("valid_to"),
    )
    return versions.select(
        "coupon_promo", "version_no", "terms.*", "valid_from", "valid_to"
    )


def build_promo_history(warehouse: Warehouse, lookup_lines: DataFrame) -> int:
    return warehouse.table(PROMO_HISTORY).replace(compute_promo_versions(lookup_lines))
