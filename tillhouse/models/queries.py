"""Entry points that train and evaluate the models on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.store_report import SalesTables
from tillhouse.models.companions import evaluate_recommendations
from tillhouse.models.coupon_propensity import score_coupon_use
from tillhouse.models.footfall_forecast import forecast_hourly_footfall
from tillhouse.models.promo_effect import estimate_promotion_effects
from tillhouse.models.sales_forecasts import (
    forecast_article_demand,
    forecast_store_revenue,
)
from tillhouse.models.store_types import segment_stores
from tillhouse.schemas import (
    BILLS_HEAD,
    BILLS_ITEM,
    COUPONS,
    PROMO_PERIODS,
    PROMOS,
    STORES,
    TRAFFIC,
)
from tillhouse.sources.dataset import Dataset

# By default, forecasts are evaluated on the last two weeks of May 2021, and scoring models on the whole month.
LAST_KNOWN_DAY = date(2021, 5, 17)
FIRST_TEST_DAY = date(2021, 5, 1)


def store_revenue_forecast(
    spark: SparkSession, data_dir: str, last_known: date = LAST_KNOWN_DAY
) -> DataFrame:
    """Return each store's forecast, baseline and actual daily revenue for the next 14 days."""
    return forecast_store_revenue(
        *Dataset(spark, data_dir).read_all(STORES, BILLS_HEAD, BILLS_ITEM), last_known
    )


def material_demand_forecast(
    spark: SparkSession, data_dir: str, last_known: date = LAST_KNOWN_DAY
) -> DataFrame:
    """Return each article's forecast, baseline and actual units over the next 14 days."""
    return forecast_article_demand(
        Dataset(spark, data_dir).read(BILLS_ITEM), last_known
    )


def traffic_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's forecast, baseline and actual hourly counts for its last two dates."""
    return forecast_hourly_footfall(*Dataset(spark, data_dir).read_all(TRAFFIC, STORES))


def coupon_use_propensity(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict the probability of coupon use for each recent purchase of a promoted article."""
    tables = Dataset(spark, data_dir).read_all(
        STORES, BILLS_HEAD, BILLS_ITEM, PROMOS, COUPONS
    )
    return score_coupon_use(*tables, first_scored_day)


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by their time-of-day footfall profile."""
    return segment_stores(*Dataset(spark, data_dir).read_all(TRAFFIC, STORES))


def basket_recommendations(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return five recommendations per article, with the number of test baskets containing both articles."""
    return evaluate_recommendations(
        Dataset(spark, data_dir).read(BILLS_ITEM), first_test_day
    )


def promo_incremental_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each promotion's incremental revenue, net of seasonality, price changes and displaced sales."""
    dataset = Dataset(spark, data_dir)
    return estimate_promotion_effects(
        SalesTables.of(dataset), dataset.read(PROMO_PERIODS)
    )
