"""Analytics queries that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import sketches
from tillhouse.analytics.articles import (
    compute_abc_classes,
    compute_price_elasticities,
    compute_price_periods,
)
from tillhouse.analytics.baskets import (
    find_affinity_groups,
    compute_pair_metrics,
    find_frequent_itemsets,
)
from tillhouse.analytics.coupon_rings import find_sharing_rings
from tillhouse.analytics.footfall import (
    estimate_missing_hours,
    find_reporting_gaps,
    detect_traffic_anomalies,
    compute_weekly_pattern,
)
from tillhouse.analytics.promotions import (
    compute_promotion_performance,
    compute_promotion_uplifts,
)
from tillhouse.operators.cooccurrence import Baskets
from tillhouse.schemas import (
    BILLS_HEAD,
    BILLS_ITEM,
    COUPONS,
    PROMO_TYPES,
    PROMOS,
    STORES,
    TRAFFIC,
)
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.warehouse import Warehouse


def material_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify articles as A, B or C by cumulative share of revenue."""
    return compute_abc_classes(Dataset(spark, data_dir).read(BILLS_ITEM))


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of constant shelf price for each article."""
    return compute_price_periods(Dataset(spark, data_dir).read(BILLS_ITEM))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each article's price elasticity from weekly unit sales."""
    return compute_price_elasticities(Dataset(spark, data_dir).read(BILLS_ITEM))


def promo_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute redemptions, revenue and cost for each promotion."""
    return compute_promotion_performance(
        *Dataset(spark, data_dir).read_all(PROMOS, PROMO_TYPES, COUPONS, BILLS_ITEM)
    )


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each article's daily unit sales during its promotion with the preceding four weeks."""
    return compute_promotion_uplifts(
        *Dataset(spark, data_dir).read_all(PROMOS, COUPONS, BILLS_ITEM)
    )


def traffic_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate footfall by store, weekday and hour."""
    return compute_weekly_pattern(*Dataset(spark, data_dir).read_all(TRAFFIC, STORES))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly counts that are outliers for their counter and hour of day."""
    return detect_traffic_anomalies(*Dataset(spark, data_dir).read_all(TRAFFIC, STORES))


def traffic_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each counter's readings during opening hours."""
    return find_reporting_gaps(*Dataset(spark, data_dir).read_all(TRAFFIC, STORES))


def traffic_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute visitor counts for hours with no counter reading."""
    return estimate_missing_hours(*Dataset(spark, data_dir).read_all(TRAFFIC, STORES))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for pairs of articles bought together."""
    return compute_pair_metrics(Baskets.of(Dataset(spark, data_dir).read(BILLS_ITEM)))


def frequent_material_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two to four articles."""
    return find_frequent_itemsets(Baskets.of(Dataset(spark, data_dir).read(BILLS_ITEM)))


def material_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles using only basket co-occurrence."""
    return find_affinity_groups(Baskets.of(Dataset(spark, data_dir).read(BILLS_ITEM)))


def coupon_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of bills connected by reused coupon numbers."""
    return find_sharing_rings(Dataset(spark, data_dir).read(COUPONS))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bill and article counts by store and month from stored daily sketches."""
    daily_sketches_df = sketches.daily_sketches(
        *Dataset(spark, data_dir).read_all(STORES, BILLS_HEAD, BILLS_ITEM)
    )
    return sketches.roll_up_distinct_counts(
        Warehouse.scratch(spark).store(sketches.DAILY_SKETCHES, daily_sketches_df)
    )


def approx_bill_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bill value percentiles for each store."""
    return sketches.estimate_bill_value_quantiles(
        *Dataset(spark, data_dir).read_all(STORES, BILLS_HEAD, BILLS_ITEM)
    )


def approx_heavy_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that appear on at least 0.5% of a month's line items."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).read(BILLS_ITEM))


def bill_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items for a deterministic 10% sample of bills."""
    return sketches.sample_bills(Dataset(spark, data_dir).read(BILLS_ITEM))
