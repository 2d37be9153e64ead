"""Test that models beat their baselines on holdout data, avoid data leakage, and handle messy input."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql, assert_same_rows, query, collect_rows
from tests.made_up import InMemoryDataset, make_dataframe, line, write_tables
from tillhouse.marts.store_report import SalesTables
from tillhouse.models import promo_effect, queries, sql
from tillhouse.models.companions import evaluate_recommendations
from tillhouse.models.coupon_propensity import score_coupon_use
from tillhouse.models.footfall_forecast import forecast_hourly_footfall
from tillhouse.models.promo_effect import estimate_promotion_effects
from tillhouse.models.queries import FIRST_TEST_DAY, LAST_KNOWN_DAY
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
from tillhouse.storage.scratch import materialize

PREDICTORS = {
    queries.store_revenue_forecast: sql.STORE_REVENUE_OUTCOMES_SQL,
    queries.material_demand_forecast: sql.ARTICLE_DEMAND_OUTCOMES_SQL,
    queries.traffic_hourly_forecast: sql.HELD_OUT_READINGS_SQL,
    queries.coupon_use_propensity: sql.SCORED_PURCHASES_SQL,
}


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("predictor", PREDICTORS)
def test_actuals_and_baselines_match_sql_and_predictions_are_finite(
    spark, data_dir, predictor
):
    result = materialize(predictor(spark, data_dir))
    *exact_cols, prediction_col = result.columns
    assert_matches_sql(result.select(*exact_cols), data_dir, PREDICTORS[predictor])
    predictions = result.toPandas()[prediction_col].astype(float)
    assert np.isfinite(predictions).all()
    assert predictor is queries.store_revenue_forecast or (predictions >= 0).all()


@pytest.mark.parametrize(
    ("predictor", "power", "bound"),
    [
        (queries.store_revenue_forecast, 2, 1),
        (queries.material_demand_forecast, 2, 1),
        (queries.traffic_hourly_forecast, 1, 0.85),
    ],
)
def test_forecasts_outperform_baselines(spark, larger_dir, predictor, power, bound):
    pdf = (
        predictor(spark, larger_dir)
        .select("actual", "baseline", "forecast")
        .toPandas()
        .astype(float)
    )
    errors = (
        pdf[["forecast", "baseline"]].sub(pdf.actual, axis=0).abs() ** power
    ).sum()
    assert errors.forecast <= bound * errors.baseline


def test_coupon_scores_rank_purchases_better_than_baseline(spark, larger_dir):
    scores = queries.coupon_use_propensity(spark, larger_dir).toPandas()
    mean_positive_rank = (
        scores[["probability", "baseline"]].rank(pct=True)[scores.used_coupon].mean()
    )
    assert scores.probability.between(0, 1).all()
    assert mean_positive_rank.probability > mean_positive_rank.baseline + 0.1


def test_future_lines_do_not_leak_into_forecasts_or_recommendations(spark, sample_dir):
    stores, headers, lines = Dataset(spark, sample_dir).read_all(
        STORES, BILLS_HEAD, BILLS_ITEM
    )
    history = lines.where(col("calday") <= LAST_KNOWN_DAY)
    training_bills = lines.where((col("calday") < FIRST_TEST_DAY) & (col("qty") > 0))
    for predict, train_df in (
        (
            lambda df: forecast_store_revenue(stores, headers, df, LAST_KNOWN_DAY),
            history,
        ),
        (lambda df: forecast_article_demand(df, LAST_KNOWN_DAY), history),
        (
            lambda df: evaluate_recommendations(df, FIRST_TEST_DAY),
            lines.join(training_bills, "billnum", "semi"),
        ),
    ):
        assert_same_rows(
            *(
                collect_rows(predict(df).drop("actual", "test_baskets"))
                for df in (lines, train_df)
            )
        )


def test_holdout_counts_do_not_leak_into_footfall_forecast(spark, sample_dir):
    traffic, stores = Dataset(spark, sample_dir).read_all(TRAFFIC, STORES)
    forecast = forecast_hourly_footfall(traffic, stores)
    join_keys = ["plant", "frame_id", "traffic_date"]
    tripled_holdout = traffic.join(forecast, join_keys, "semi").withColumn(
        "quantity", col("quantity") * 3
    )
    perturbed = forecast_hourly_footfall(
        traffic.join(forecast, join_keys, "anti").unionByName(tripled_holdout), stores
    )
    assert_same_rows(
        collect_rows(perturbed.drop("actual")), collect_rows(forecast.drop("actual"))
    )


def test_holdout_coupons_do_not_leak_into_propensity_scores(spark, sample_dir):
    *tables, coupons = Dataset(spark, sample_dir).read_all(
        STORES, BILLS_HEAD, BILLS_ITEM, PROMOS, COUPONS
    )
    scores = score_coupon_use(*tables, coupons, FIRST_TEST_DAY)
    training_coupons = coupons.join(
        scores.withColumnRenamed("billnum", "bill"), ["bill", "material"], "anti"
    )
    rescored = score_coupon_use(*tables, training_coupons, FIRST_TEST_DAY)
    before, after = (
        df.toPandas().sort_values(["billnum", "material"]) for df in (scores, rescored)
    )
    assert before.used_coupon.any() and not after.used_coupon.any()
    assert after.probability.tolist() == pytest.approx(
        before.probability.tolist(), abs=1e-9
    )


def test_recommendations_are_distinct_have_exact_counts_and_beat_popularity_baseline(
    spark, data_dir, sample_dir
):
    training, test = (
        [
            set(basket)
            for is_test, basket in query(data_dir, sql.SPLIT_BASKETS_SQL)
            if is_test is split_flag
        ]
        for split_flag in (False, True)
    )
    articles = set().union(*training)
    basket_ids = {
        article: {i for i, basket in enumerate(test) if article in basket}
        for article in articles
    }
    rows = queries.basket_recommendations(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(product(articles, range(1, 6)))
    assert len(
        {
            (row.material, row.recommended)
            for row in rows
            if row.material != row.recommended
        }
    ) == len(rows)
    assert all(
        row.test_baskets == len(basket_ids[row.material] & basket_ids[row.recommended])
        for row in rows
    )
    if data_dir == sample_dir:
        popular = sorted(
            articles,
            key=lambda article: (
                -sum(article in basket for basket in training),
                article,
            ),
        )[:6]
        baseline = [
            (a, b)
            for a in articles
            for b in [candidate for candidate in popular if candidate != a][:5]
        ]
        assert sum(row.test_baskets for row in rows) > sum(
            len(basket_ids[a] & basket_ids[b]) for a, b in baseline
        )


def test_segments_assign_stores_to_nearest_centroid(spark, data_dir, sample_dir):
    segments = (
        queries.store_segments(spark, data_dir)
        .toPandas()
        .set_index("plant")
        .sort_index()
    )
    hours = pd.DataFrame(
        query(data_dir, sql.STORE_HOUR_VISITORS_SQL),
        columns=["plant", "hour", "visitors"],
    )
    visitors = hours.pivot(index="plant", columns="hour", values="visitors").fillna(0)
    profiles = visitors.div(visitors.sum(axis=1), axis=0).dropna()
    assert list(segments.index) == list(profiles.index)
    centroids = profiles.groupby(segments.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4][: len(profiles)]
    for plant, profile in profiles.iterrows():
        distances = np.sqrt(((centroids - profile) ** 2).sum(axis=1))
        assert segments.distance[plant] == pytest.approx(
            distances[segments.segment[plant]], abs=1e-9
        )
        assert segments.distance[plant] == pytest.approx(distances.min(), abs=1e-9)
    if data_dir == sample_dir:
        assert (segments.distance**2).sum() <= 0.4 * (
            (profiles - profiles.mean()) ** 2
        ).to_numpy().sum()


def test_segment_count_is_limited_by_distinct_profiles(spark):
    counts = {
        "A": ("190000", 5),
        "B": ("090000", 1),
        "C": ("090000", 8),
        "D": ("090000", 0),
    }
    traffic = [
        (plant, FIRST_TEST_DAY, time, "F1", count)
        for plant, (time, count) in counts.items()
    ]
    dataset = InMemoryDataset(
        spark, traffic=traffic, stores=[(plant, None) for plant in counts]
    )
    segments = segment_stores(dataset.read(TRAFFIC), dataset.read(STORES))
    assert sorted(segments.collect()) == [
        ("A", 5, 2, 0),
        ("B", 1, 1, 0),
        ("C", 8, 1, 0),
    ]


def make_promotion_sales(spark, cannibalize: bool) -> SalesTables:
    """Build synthetic sales whose volume doubles on days 20 to 39, while two promotions are active.

    Promotion REAL raises its article's basket penetration from 10% to 20%: 400 extra units at a price of 10.
    Promotion IDLE has no effect, but its article's unit sales double whenever the price is halved.
    """
    headers, lines, coupons = [], [], []
    for offset in range(60):
        day, is_promo, is_discounted = (
            date(2021, 1, 1) + timedelta(days=offset),
            20 <= offset < 40,
            10 <= offset < 40,
        )
        for shopper in range(200 if is_promo else 100):
            bill, cohort = offset * 1000 + shopper, shopper % 10
            prices = {1: 10} if cohort < 1 + is_promo else {}
            prices |= (
                {2: 5 if is_discounted else 10} if cohort > 8 - is_discounted else {}
            )
            is_substitution = (cohort == 8 and is_discounted) or (
                cohort == 1 and is_promo and cannibalize
            )
            prices |= {3: 10} if is_substitution else {3: 10, 4: 10}
            headers.append((bill, "K1", day))
            lines += [
                line(bill, article, 1, price, 0, day)
                for article, price in prices.items()
            ]
            if is_promo:
                coupons += [
                    (None, None, "C", code, article, bill)
                    for article, code in ((1, "REAL"), (2, "IDLE"))
                ]
    promos = [("REAL", None, 1, 1, 1), ("IDLE", None, 1, 2, 1)]
    tables = {
        "bills_head": headers,
        "bills_item": lines,
        "coupons": coupons,
        "promos": promos,
    }
    return SalesTables.of(InMemoryDataset(spark, stores=[("K1", None)], **tables))


@pytest.mark.parametrize(("displacing", "incremental"), [(False, 4000), (True, 0)])
def test_uplift_is_separated_from_seasonality_price_and_cannibalization(
    spark, displacing, incremental
):
    periods = make_dataframe(
        spark,
        PROMO_PERIODS,
        [(code, date(2021, 1, 21), date(2021, 2, 9)) for code in ("REAL", "IDLE")],
    )
    effects = {
        row[0]: row
        for row in estimate_promotion_effects(
            make_promotion_sales(spark, displacing), periods
        ).collect()
    }
    assert effects["REAL"].extra_revenue == pytest.approx(4000, abs=50)
    assert effects["REAL"].incremental_revenue == pytest.approx(incremental, abs=200)
    assert effects["IDLE"].extra_revenue == pytest.approx(0, abs=100)


def test_uplift_is_robust_to_noise_bulk_orders_and_traffic_counter_changes(
    spark, tmp_path
):
    """Simulate visitors whose number rises by 50% from day 15, with promotions active on days 20 to 39.

    ADDS and SWAPS each sell their article, priced at 10, to an extra 10% of shoppers, but SWAPS cannibalizes
    another unit. LURE sells an average-size basket to visitors who would otherwise buy nothing, so bill
    count is not a valid proxy for seasonality. PLACEBO has no effect but coincides with a bulk order.
    """
    rng = random.Random(1)
    tables = defaultdict(list)
    start_date = date(2021, 1, 1)
    for offset in range(60):
        day, is_promo, visitors = (
            start_date + timedelta(days=offset),
            20 <= offset < 40,
            1000 + 500 * (offset >= 15),
        )
        tables["traffic"] += [
            ("K1", day, "120000", str(door), visitors * door)
            for door in (1, 2 + offset // 25)
        ]
        for visitor in range(visitors):
            units = Counter()
            if rng.random() < 0.5:
                units.update({9: rng.randint(1, 3)})
                units.update(article for article in (1, 2, 3, 4) if rng.random() < 0.1)
                units.update({1: is_promo and rng.random() < 0.1})
                units.update({2: 1, 9: -1} if is_promo and rng.random() < 0.1 else {})
            elif is_promo and rng.random() < 0.2:
                units.update({4: 1, 9: 1 + (rng.random() < 0.3)})
            units.update({3: 5000, 9: 20_000} if (offset, visitor) == (30, 0) else {})
            bill = offset * 10_000 + visitor
            tables["bills_head"].append((bill, "K1", day))
            tables["bills_item"] += [
                line(bill, item, int(qty), 10 * qty, 0, day)
                for item, qty in (+units).items()
            ]
    articles = {
        "ADDS": 1,
        "SWAPS": 2,
        "PLACEBO": 3,
        "LURE": 4,
        "UNSOLD": 5,
        "ALWAYS": 9,
        "NEVER": 1,
    }
    tables["promos"] = [
        (code, None, 1, article, 1) for code, article in articles.items()
    ]
    tables["promo_periods"] = [
        (code, date(2021, 1, 21), date(2021, 2, 9)) for code in list(articles)[:5]
    ]
    tables["promo_periods"].append(("ALWAYS", start_date, None))
    data_dir = write_tables(tmp_path, stores=[("K1", None)], **tables)

    effects = {
        row.coupon_promo: row
        for row in queries.promo_incremental_effect(spark, data_dir).collect()
    }
    for code, extra, incremental in (
        ("ADDS", 15_000, 15_000),
        ("SWAPS", 15_000, 0),
        ("PLACEBO", 0, 0),
    ):
        assert effects[code].extra_revenue == pytest.approx(extra, abs=2250)
        assert effects[code].incremental_revenue == pytest.approx(incremental, abs=3000)
    assert effects["LURE"].extra_revenue == pytest.approx(30_000, abs=2250)
    assert abs(effects["PLACEBO"].extra_revenue) < 2 * effects["PLACEBO"].standard_error
    statuses = [effects[code].status for code in ("UNSOLD", "ALWAYS", "NEVER")]
    assert statuses == ["not_sold", "always_on_offer", "never_on_offer"]


def test_every_offer_has_estimate_or_skip_reason(spark, data_dir):
    effects = materialize(queries.promo_incremental_effect(spark, data_dir))
    offers = effects.select(
        "coupon_promo", "material", "first_day", "last_day", "units"
    )
    assert_matches_sql(offers, data_dir, sql.OFFERED_UNITS_SQL)
    assert all(
        (row.status == "ok") == (row.incremental_revenue is not None)
        for row in effects.collect()
    )


def test_high_price_elasticity_fit_converges_or_raises(spark, monkeypatch):
    sales_exprs = "id / 2 AS log_price", "1e9 * exp(-4 * id) AS sold"
    daily_sales = spark.range(2).selectExpr(
        "1 AS material", "1D AS season", *sales_exprs
    )
    assert promo_effect.estimate_price_elasticity(daily_sales) == pytest.approx(
        -8, abs=1e-3
    )
    monkeypatch.setattr(promo_effect, "_MAX_STEPS", 2)
    with pytest.raises(ArithmeticError):
        promo_effect.estimate_price_elasticity(daily_sales)


def test_forecasts_use_full_sales_history(spark):
    old_date = LAST_KNOWN_DAY - timedelta(days=400)
    lines = [line(qty=10**6, netval=10**9, calday=old_date)]
    dataset = InMemoryDataset(
        spark, stores=[("K1", None)], bills_head=[(1, "K1", old_date)], bills_item=lines
    )
    assert (
        forecast_store_revenue(
            *map(dataset.read, (STORES, BILLS_HEAD, BILLS_ITEM)), LAST_KNOWN_DAY
        )
        .first()
        .forecast
    )
    assert (
        forecast_article_demand(dataset.read(BILLS_ITEM), LAST_KNOWN_DAY)
        .first()
        .forecast
    )


def test_footfall_forecast_does_not_clip_outliers(spark):
    mondays = [date(2021, 1, 4) + timedelta(weeks=week) for week in range(12)]
    dataset = InMemoryDataset(
        spark,
        stores=[("K1", None)],
        traffic=[("K1", day, "090000", "F1", 0) for day in mondays[1:]],
    )
    dataset.tables["traffic"].append(("K1", mondays[0], "090000", "F1", 1000))
    assert (
        forecast_hourly_footfall(dataset.read(TRAFFIC), dataset.read(STORES))
        .first()
        .forecast
        == 100
    )


def test_coupon_model_trains_on_all_purchases_before_cutoff(spark, monkeypatch):
    days = [FIRST_TEST_DAY - timedelta(days=age) for age in (100, 50, 1, 0)]
    lines = [line(bill, calday=day) for bill, day in enumerate(days)]
    train_rows = []
    lookups = {"stores": [("K1", None)], "promos": [("P1", None, 1, 7, 1)]}
    dataset = InMemoryDataset(
        spark,
        bills_head=[(bill, "K1", None) for bill in range(4)],
        bills_item=lines,
        **lookups,
    )
    monkeypatch.setattr(
        "tillhouse.models.coupon_propensity._fit",
        lambda df: train_rows.extend(df.collect()),
    )
    score_coupon_use(
        *map(dataset.read, (STORES, BILLS_HEAD, BILLS_ITEM, PROMOS, COUPONS)),
        FIRST_TEST_DAY,
    )
    assert sorted(row.billnum for row in train_rows) == [0, 1, 2]
