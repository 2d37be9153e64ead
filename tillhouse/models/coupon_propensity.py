"""Coupon propensity model: the probability that a purchase of a promoted article uses a coupon."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    exp,
    floor,
    least,
    lit,
    log,
    pmod,
    when,
)

from tillhouse.functions.amounts import zero_if_null, safe_divide
from tillhouse.operators.joins import flag_matches, semi_join
from tillhouse.operators.sales import (
    PURCHASE_KEY,
    rename_bill_to_billnum,
    filter_sold_lines,
    with_store,
)
from tillhouse.storage.scratch import materialize_all, materialize_with_metrics

# Dates are grouped into four-week windows (``spell``), counted back from the first scored day; window 0 is scored.
WINDOW_DAYS = 28
RECENT_DAYS = 10
# Weight, in purchases, of the prior used to smooth coupon rates.
PRIOR_PURCHASES = {"material": 3, "plant": 50}

_FEATURES = (
    "article_ever",
    "article_last_spell",
    "article_last_days",
    "store_ever",
    "log_units",
    "no_history",
)


def _label_purchases(
    stores: DataFrame,
    bills_head: DataFrame,
    bills_item: DataFrame,
    promos: DataFrame,
    coupons: DataFrame,
) -> DataFrame:
    purchases = semi_join(filter_sold_lines(bills_item), promos, ["material"]).groupBy(
        *PURCHASE_KEY
    )
    purchases = purchases.agg(
        F.min("calday").alias("day"), log(F.sum("qty")).alias("log_units")
    )
    return with_store(
        flag_matches(
            purchases, rename_bill_to_billnum(coupons), PURCHASE_KEY, "used_coupon"
        ),
        stores,
        bills_head,
    )


def _aggregate_window_history(purchases: DataFrame, key: str) -> DataFrame:
    """Per key and window, count purchases and coupon uses in all earlier windows, the previous one, and its last days."""
    in_last_days = col("day_in_spell") >= WINDOW_DAYS - RECENT_DAYS
    window_counts = purchases.groupBy(key, "spell").agg(
        count("*").alias("bought"),
        count_if("used_coupon").alias("used"),
        count_if(in_last_days).alias("bought_late"),
        count_if(in_last_days & col("used_coupon")).alias("used_late"),
    )
    window_spec = Window.partitionBy(key).orderBy("spell")
    expanding = window_spec.rangeBetween(Window.unboundedPreceding, -1)
    previous = window_spec.rangeBetween(-1, -1)
    lookbacks = {
        "ever": ("", expanding),
        "last_spell": ("", previous),
        "last_days": ("_late", previous),
    }
    history_cols = [
        zero_if_null(F.sum(metric + suffix).over(frame)).alias(f"{metric}_{lookback}")
        for lookback, (suffix, frame) in lookbacks.items()
        for metric in ("bought", "used")
    ]
    return window_counts.select(key, "spell", *history_cols)


def _smoothed_coupon_rate(lookback: str, key: str, prior: Column | float) -> Column:
    weight = PRIOR_PURCHASES[key]
    return (col(f"used_{lookback}") + prior * weight) / (
        col(f"bought_{lookback}") + weight
    )


def _log_odds(rate: Column) -> Column:
    return log((rate + 0.01) / (1.01 - rate))


def _fit(examples: DataFrame) -> Column | None:
    """Fit a logistic regression and return its probability expression, or None if either class is missing."""
    weighted = examples.groupBy(
        *_FEATURES, col("used_coupon").cast("double").alias("label")
    ).count()
    # Sort to make the summation order deterministic, so the same examples produce an identical model.
    weighted, metrics = materialize_with_metrics(
        weighted.sortWithinPartitions(*weighted.columns),
        both_outcomes=F.min("label") < F.max("label"),
    )
    if not metrics["both_outcomes"]:
        return None
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(weighted)
    model = LogisticRegression(
        weightCol="count", regParam=0.005, tol=1e-4, family="binomial"
    ).fit(vectors)
    logit = sum(
        (
            col(name) * float(weight)
            for name, weight in zip(_FEATURES, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-logit))


def score_coupon_use(
    stores: DataFrame,
    bills_head: DataFrame,
    bills_item: DataFrame,
    promos: DataFrame,
    coupons: DataFrame,
    first_scored_day: date,
) -> DataFrame:
    """Score purchases from ``first_scored_day`` onward with a logistic regression trained on earlier purchases.

    Promotions change over time, so the features separate an article's recent coupon use from its long-run
    use. Historical features come only from earlier windows, in both training and scoring, to prevent
    target leakage. The baseline is the article's historical coupon use rate.
    """
    offset = date_diff("day", lit(first_scored_day))
    window_cols = {
        "spell": least(floor(offset / WINDOW_DAYS), lit(0)),
        "day_in_spell": pmod(offset, WINDOW_DAYS),
    }
    purchases, train_stats = materialize_with_metrics(
        _label_purchases(stores, bills_head, bills_item, promos, coupons).withColumns(
            window_cols
        ),
        share=zero_if_null(avg(when(col("spell") < 0, col("used_coupon").cast("int")))),
        first_spell=zero_if_null(F.min("spell")),
    )

    long_run_rate = _smoothed_coupon_rate("ever", "material", train_stats["share"])
    prev_window_rate = _smoothed_coupon_rate("last_spell", "material", long_run_rate)
    article_features = _aggregate_window_history(purchases, "material").select(
        "material",
        "spell",
        coalesce(
            safe_divide("used_ever", "bought_ever"), lit(train_stats["share"])
        ).alias("baseline"),
        _log_odds(long_run_rate).alias("article_ever"),
        _log_odds(prev_window_rate).alias("article_last_spell"),
        _log_odds(
            _smoothed_coupon_rate("last_days", "material", prev_window_rate)
        ).alias("article_last_days"),
    )
    store_features = _aggregate_window_history(purchases, "plant").select(
        "plant",
        "spell",
        _log_odds(_smoothed_coupon_rate("ever", "plant", train_stats["share"])).alias(
            "store_ever"
        ),
    )
    for key, features in materialize_all(
        material=article_features, plant=store_features
    ).items():
        purchases = purchases.join(features, [key, "spell"])

    # The first window has no history, so an indicator feature gives it a separate intercept.
    purchases = purchases.withColumn(
        "no_history", (col("spell") == train_stats["first_spell"]).cast("double")
    )
    probability = _fit(purchases.filter("spell < 0"))
    probability = col("baseline") if probability is None else probability
    scored = purchases.filter("spell = 0")
    return scored.select(
        *PURCHASE_KEY,
        "plant",
        "used_coupon",
        "baseline",
        probability.alias("probability"),
    )
