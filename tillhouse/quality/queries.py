"""Entry points for running data quality checks on a directory of source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.stacking import union_with_table_name, union_by_name
from tillhouse.quality.cleaning import (
    BILL_LINE_TABLES,
    TRAFFIC_TABLES,
    validate_bill_lines,
    validate_traffic,
    write_clean_and_quarantine,
)
from tillhouse.quality.deliveries import (
    summarize_coupon_files,
    diff_lookup_snapshots,
    find_malformed_coupon_lines,
)
from tillhouse.quality.integrity import (
    find_header_conflicts,
    build_integrity_report,
    compute_posting_lags,
    validate_redemptions,
)
from tillhouse.quality.profiling import preview, profile_columns, repeat_counts
from tillhouse.quality.skew import (
    CANDIDATE_KEYS,
    measure_key_skew,
    count_segment_rows,
    measure_segment_skew,
)
from tillhouse.schemas import (
    BILLS_HEAD,
    BILLS_ITEM,
    COUPON_FILE_LINES,
    COUPONS,
    FACTS,
    LOOKUP_FILE_LINES,
    LOOKUPS,
    MONTHLY_SNAPSHOTS,
    PROMOS,
    STORES,
    TRAFFIC,
    TableSpec,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.external import create_file_views
from tillhouse.storage.warehouse import Warehouse


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> dict[str, DataFrame]:
    return {spec.name: Dataset(spark, data_dir).read(spec) for spec in specs}


def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten raw rows from each fact source to verify access and columns before a load."""
    dataset = Dataset(spark, data_dir)
    return union_with_table_name(
        {
            spec.name: preview(dataset.raw(spec))
            for spec in (TRAFFIC, BILLS_ITEM, BILLS_HEAD)
        }
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and exact duplicates in each of the seven tables."""
    tables = _read_tables_by_name(spark, data_dir, *FACTS, *LOOKUPS)
    return union_with_table_name(
        run_concurrently(
            spark, {name: partial(repeat_counts, df) for name, df in tables.items()}
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, value range and string length for every column of the four large tables."""
    tables = _read_tables_by_name(spark, data_dir, *FACTS, COUPONS)
    return union_with_table_name(
        {name: profile_columns(df) for name, df in tables.items()}
    )


def segment_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fact table's rows per segment when split into eight segments by its distribution key."""
    return count_segment_rows(_read_tables_by_name(spark, data_dir, *FACTS))


def distribution_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fact table's distribution skew for small, medium and large clusters."""
    return measure_segment_skew(_read_tables_by_name(spark, data_dir, *FACTS))


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fact table's candidate distribution keys by cardinality, null count and most frequent value."""
    tables = _read_tables_by_name(spark, data_dir, *FACTS)
    return union_with_table_name(
        {
            name: measure_key_skew(df, CANDIDATE_KEYS[name])
            for name, df in tables.items()
        }
    )


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count child rows with a null key or with zero, one or multiple matching parent rows."""
    return build_integrity_report(
        _read_tables_by_name(spark, data_dir, *FACTS, *LOOKUPS)
    )


def bill_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills with multiple headers and the excess revenue caused by join fan-out."""
    return find_header_conflicts(
        *Dataset(spark, data_dir).read_all(BILLS_HEAD, BILLS_ITEM)
    )


def coupon_redemption_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each redeemed coupon against its bill, line, store, date and promotion."""
    return validate_redemptions(
        *Dataset(spark, data_dir).read_all(COUPONS, BILLS_HEAD, BILLS_ITEM, PROMOS)
    )


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the posting lag of bill lines and the revenue posted outside the month of sale."""
    return compute_posting_lags(
        *Dataset(spark, data_dir).read_all(BILLS_ITEM, BILLS_HEAD)
    )


def bill_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate bill lines, write the clean and quarantine tables, and return their union."""
    validated_df = validate_bill_lines(
        *Dataset(spark, data_dir).read_all(BILLS_ITEM, BILLS_HEAD)
    )
    return write_clean_and_quarantine(
        Warehouse.scratch(spark), validated_df, BILL_LINE_TABLES
    )


def traffic_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate traffic rows, write the clean and quarantine tables, and return their union."""
    validated_df = validate_traffic(*Dataset(spark, data_dir).read_all(TRAFFIC, STORES))
    return write_clean_and_quarantine(
        Warehouse.scratch(spark), validated_df, TRAFFIC_TABLES
    )


def coupon_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts for each delivered coupon file and whether it is under the reject limit.

    Also registers the typed view ``delivered_coupons``, so Spark SQL can query the files without loading them.
    """
    Dataset(spark, data_dir).read(COUPON_FILE_LINES).createOrReplaceTempView(
        "delivered_coupon_text"
    )
    create_file_views(spark, "delivered_coupons", "delivered_coupon_text", COUPONS)
    return summarize_coupon_files(spark.table("delivered_coupons_lines"))


def coupon_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all malformed lines in the delivered coupon files so the sender can fix them."""
    return find_malformed_coupon_lines(Dataset(spark, data_dir).read(COUPON_FILE_LINES))


def lookup_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that loading each store, promotion or promotion type snapshot would add and remove."""
    lines = Dataset(spark, data_dir).read(LOOKUP_FILE_LINES)
    return union_by_name(
        diff_lookup_snapshots(lines, spec) for spec in MONTHLY_SNAPSHOTS
    )
