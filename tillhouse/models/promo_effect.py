"""Incremental revenue per promotion, net of seasonality, price changes and displaced sales.

An article's expected daily units are its sales rate on non-promotion days, times that day's chain-wide
footfall (the seasonal index), times the response to that day's shelf price. Sales above this baseline
while a promotion is active are the promotion's extra revenue (uplift). If baskets containing the article
then have fewer other units than usual, relative to the other baskets on the same days, those units count
as displaced (cannibalized) and are valued at the chain's mean price. This assumes that nothing else changes
the size of only those control baskets while the promotion runs.

All units are included, but comparisons use an asinh scale that is linear for ordinary purchases and
logarithmic for bulk orders, so that one large bill can't dominate an estimate.
"""

from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    lit,
    ln,
    sequence,
    struct,
    var_pop,
    when,
)

from tillhouse.analytics.articles import get_priced_lines
from tillhouse.functions.amounts import zero_if_null, safe_divide
from tillhouse.marts.store_report import SalesTables
from tillhouse.operators.footfall import COUNTER_KEY, deduplicate_hourly_readings
from tillhouse.operators.joins import skew_aware_join, semi_join
from tillhouse.operators.sales import PURCHASE_KEY, filter_listed_stores
from tillhouse.storage.scratch import (
    materialize,
    materialize_all,
    materialize_with_metrics,
)

OFFER_KEY = ["coupon_promo", "material"]

# The asinh scale becomes logarithmic at about this multiple of a typical bill's units.
BULK_MULTIPLE = 10
# Standard deviation of the zero-mean prior on displaced revenue, as a fraction of the promotion's extra revenue.
DISPLACEMENT_SPREAD = 0.5

_TOLERANCE = 1e-4
_MAX_STEPS = 50


def _dampen_bulk_units(units_expr: str, bulk_threshold: float) -> Column:
    return asinh(expr(units_expr) / bulk_threshold) * bulk_threshold


def _estimate_seasonal_index(bills_by_day: dict, tables: SalesTables) -> DataFrame:
    """Estimate a footfall index, ``season``, for each trading day.

    The set of active counters varies, so days are compared only on the counters and hours they share. Least
    squares combines these comparisons into one index. Bill counts fill in for days the comparisons don't cover.
    """
    counter_hour_window = Window.partitionBy(*COUNTER_KEY, "hour_of_day").orderBy(
        "traffic_date"
    )
    comparisons = (
        deduplicate_hourly_readings(tables.traffic, tables.stores)
        .withColumns(
            {
                "day_before": lag("traffic_date").over(counter_hour_window),
                "before": lag("quantity").over(counter_hour_window),
            }
        )
        .groupBy("traffic_date", "day_before")
        .agg(F.sum("quantity"), F.sum("before"))
    )
    day_to_idx = {day: idx for idx, day in enumerate(sorted(bills_by_day))}
    normal_matrix = np.eye(len(day_to_idx)) * 1e-4
    rhs = normal_matrix @ np.log([bills_by_day[day] for day in day_to_idx])
    for day, prev_day, visitors, prev_visitors in sorted(
        comparisons.dropna().collect()
    ):
        if visitors and prev_visitors and day in day_to_idx and prev_day in day_to_idx:
            pair = [day_to_idx[day], day_to_idx[prev_day]]
            weights = np.array([1, -1]) / (1 / visitors + 1 / prev_visitors)
            normal_matrix[np.ix_(pair, pair)] += np.outer(weights, [1, -1])
            rhs[pair] += weights * np.log(visitors / prev_visitors)
    seasonal_index = {
        "calday": pa.array(list(day_to_idx), pa.date32()),
        "season": np.exp(np.linalg.solve(normal_matrix, rhs)),
    }
    return tables.traffic.sparkSession.createDataFrame(pa.table(seasonal_index))


def _expand_offer_days(
    offers: DataFrame, promo_periods: DataFrame, date_range: tuple[Column, Column]
) -> DataFrame:
    """Expand each offer to one row per day covered by any of its promotion periods, clipped to ``date_range``."""
    start = greatest("first_day", date_range[0])
    end = least("last_day", date_range[1])
    periods = promo_periods.filter(
        isnotnull("first_day") & date_range[0].isNotNull() & (start <= end)
    )
    promo_days = periods.select(
        "coupon_promo", explode(sequence(start, end)).alias("calday")
    ).distinct()
    return promo_days.join(offers, "coupon_promo")


def _aggregate_article_sales(
    lines: DataFrame, bills: DataFrame, daily_totals: DataFrame, bulk_threshold: float
) -> DataFrame:
    """Aggregate sales per article and day, with the ``gap`` in other units between baskets with and without it."""
    purchases = lines.groupBy(*PURCHASE_KEY, "calday").agg(
        F.sum("qty").alias("qty"), F.sum("gross").alias("gross")
    )
    article_units = _dampen_bulk_units("qty", bulk_threshold)
    other_units = _dampen_bulk_units("bill_units - qty", bulk_threshold)
    sales = (
        skew_aware_join(purchases, bills.drop("takings"), ["billnum", "calday"])
        .groupBy("material", "calday")
        .agg(
            count("*").alias("baskets"),
            F.sum("qty").alias("units"),
            F.sum("gross").alias("revenue"),
            F.sum(article_units).alias("sold"),
            F.sum(article_units * article_units).alias("sold_squares"),
            avg(other_units).alias("others"),
            var_pop(other_units).alias("others_variance"),
            F.sum(_dampen_bulk_units("bill_units", bulk_threshold)).alias(
                "basket_units"
            ),
        )
    )
    mean_gap = col("others") - safe_divide(
        expr("chain_units - basket_units"), expr("bills - baskets")
    )
    mean_square = mean_gap**2 + col("others_variance")
    gap_cols = {
        "gap": col("baskets") * mean_gap,
        "gap_squares": col("baskets") * mean_square,
    }
    return sales.join(daily_totals, "calday").withColumns(gap_cols)


def _build_article_day_panel(
    sales: DataFrame, season: DataFrame, offer_days: DataFrame, date_range: tuple
) -> DataFrame:
    """Build a dense panel of promoted articles by trading day, with forward-filled prices and active promotion counts."""
    articles = sales.groupBy("material").agg(
        safe_divide(F.sum("revenue"), F.sum("units")).alias("mean_price")
    )
    active_promos = offer_days.groupBy("material", "calday").agg(
        count("*").alias("promotions")
    )
    last_price = last(safe_divide("revenue", "units"), True).over(
        Window.partitionBy("material").orderBy("calday")
    )
    return (
        articles.withColumn("calday", explode(sequence(*date_range)))
        .join(season, "calday")
        .join(sales, ["material", "calday"], "left")
        .join(active_promos, ["material", "calday"], "left")
        .withColumn("price", coalesce(last_price, "mean_price"))
        .withColumn("log_price", expr("ln(price / mean_price)"))
        .fillna(0, ["units", "sold", "sold_squares", "promotions"])
    )


def estimate_price_elasticity(non_promo_days: DataFrame) -> float:
    """Estimate a shared price elasticity by Poisson regression, with one rate per article and a standard normal prior.

    Runs Newton's method to convergence, falling back to bisection when a step leaves the bracketing interval.
    """
    elasticity, low, high = 0.0, -inf, inf
    for _ in range(_MAX_STEPS):
        weight = f"season * exp({elasticity}D * log_price)"
        article_stats = non_promo_days.groupBy("material").agg(
            expr("sum(sold) AS sold"),
            expr("sum(sold * log_price) AS observed"),
            expr(f"sum({weight} * log_price) / sum({weight}) AS mean"),
            expr(
                f"sum({weight} * log_price * log_price) / sum({weight}) AS mean_square"
            ),
        )
        derivative_exprs = (
            "sum(observed - sold * mean)",
            "sum(sold * (mean_square - mean * mean))",
        )
        gradient, curvature = article_stats.selectExpr(*derivative_exprs).first()
        step = ((gradient or 0) - elasticity) / ((curvature or 0) + 1)
        if abs(step) < _TOLERANCE:
            return elasticity + step
        low, high = (elasticity, high) if step > 0 else (low, elasticity)
        elasticity = (
            elasticity + step if low < elasticity + step < high else (low + high) / 2
        )
    raise ArithmeticError(
        f"the price elasticity did not converge in {_MAX_STEPS} steps"
    )


def _summary_stats_struct() -> Column:
    """Build a struct of sales rate and basket gap statistics aggregated over a group of article-day rows."""
    basket_count = "sum(baskets) FILTER (WHERE gap IS NOT NULL)"
    return struct(
        expr("sum(exposure) AS exposure"),
        expr("sum(sold) / sum(exposure) AS rate"),
        expr("sum(sold_squares) / pow(sum(exposure), 2) AS rate_variance"),
        expr(f"{basket_count} AS baskets"),
        expr(f"sum(gap) / {basket_count} AS gap"),
        expr(f"sum(gap_squares) - pow(sum(gap), 2) / {basket_count} AS scatter"),
    )


def _displaced_revenue(mean_price: float, basket_variance: float) -> Column:
    """Convert the drop in other units per basket to revenue, shrunk toward zero according to its standard error."""
    revenue_scale = expr("during.baskets * share") * mean_price
    # Add the chain-wide variance as one pseudo-observation, so that a few identical baskets don't give zero variance.
    pooled_variance = (expr("quiet.scatter + during.scatter") + basket_variance) / expr(
        "quiet.baskets + during.baskets - 1"
    )
    variance = (
        revenue_scale**2
        * pooled_variance
        * expr("1 / quiet.baskets + 1 / during.baskets")
    )
    prior_variance = (col("extra_revenue") * DISPLACEMENT_SPREAD) ** 2
    estimate = (
        expr("quiet.gap - during.gap")
        * revenue_scale
        * safe_divide(prior_variance, prior_variance + variance)
    )
    return when(isnotnull("extra_revenue"), zero_if_null(estimate))


def estimate_promotion_effects(
    tables: SalesTables, promo_periods: DataFrame
) -> DataFrame:
    """Estimate extra, displaced and incremental revenue per promotion code and article, with coupon and unit counts.

    Concurrent promotions for one article split its extra sales equally. ``standard_error`` refers to
    the extra revenue. When no estimate is possible, ``status`` gives the reason: never_on_offer, not_sold or
    always_on_offer.
    """
    lines = get_priced_lines(tables.bills_item)
    offers = tables.promos.select(*OFFER_KEY).dropna().distinct()
    bills = lines.groupBy("billnum", "calday").agg(
        F.sum("qty").alias("bill_units"), F.sum("gross").alias("takings")
    )
    bills, chain_stats = materialize_with_metrics(
        semi_join(
            bills, filter_listed_stores(tables.bills_head, tables.stores), ["billnum"]
        ),
        typical_units=exp(avg(ln("bill_units"))),
        mean_price=safe_divide(F.sum("takings"), F.sum("bill_units")),
    )
    bulk_threshold = BULK_MULTIPLE * (chain_stats["typical_units"] or 1)
    basket_units = _dampen_bulk_units("bill_units", bulk_threshold)
    daily_aggs = (
        count("*").alias("bills"),
        F.sum(basket_units).alias("chain_units"),
        var_pop(basket_units).alias("variance"),
    )
    daily_totals, basket_stats = materialize_with_metrics(
        bills.groupBy("calday").agg(*daily_aggs), variance=avg("variance")
    )
    bills_by_day = dict(daily_totals.select("calday", "bills").collect())
    date_range = tuple(
        lit(bound_fn(bills_by_day, default=None)).cast("date")
        for bound_fn in (min, max)
    )

    materialized = materialize_all(
        offer_days=_expand_offer_days(offers, promo_periods, date_range),
        sales=_aggregate_article_sales(
            semi_join(lines, offers, ["material"]), bills, daily_totals, bulk_threshold
        ),
    )
    panel = materialize(
        _build_article_day_panel(
            materialized["sales"],
            _estimate_seasonal_index(bills_by_day, tables),
            materialized["offer_days"],
            date_range,
        )
    )
    elasticity = estimate_price_elasticity(panel.filter("promotions = 0"))
    panel = panel.withColumn(
        "exposure", col("season") * exp(col("log_price") * elasticity)
    )
    non_promo_stats = (
        panel.filter("promotions = 0")
        .groupBy("material")
        .agg(_summary_stats_struct().alias("quiet"))
    )

    uplift_expr = "(sold - quiet.rate * exposure) / promotions"
    effects = (
        materialized["offer_days"]
        .join(panel, ["material", "calday"], "left")
        .join(non_promo_stats, "material", "left")
        .groupBy(*OFFER_KEY, "quiet")
        .agg(
            F.min("calday").alias("first_day"),
            F.max("calday").alias("last_day"),
            F.sum("units").alias("units"),
            expr("sum(quiet.rate * exposure) AS expected_units"),
            expr(f"sum({uplift_expr}) AS extra_units"),
            expr(f"sum({uplift_expr} * price) AS extra_revenue"),
            expr("sum(exposure * price / promotions) AS revenue_per_rate"),
            expr("sum(exposure / promotions) / sum(exposure) AS share"),
            _summary_stats_struct().alias("during"),
        )
        .withColumn(
            "displaced_revenue",
            _displaced_revenue(
                chain_stats["mean_price"] or 0.0, basket_stats["variance"] or 0.0
            ),
        )
    )
    status = (
        when(isnull("first_day"), "never_on_offer")
        .when(isnull("units"), "not_sold")
        .when(isnull("quiet"), "always_on_offer")
        .otherwise("ok")
    )
    redemptions = tables.coupons.groupBy(*OFFER_KEY).agg(count("*").alias("coupons"))
    return (
        offers.join(effects, OFFER_KEY, "left")
        .join(redemptions, OFFER_KEY, "left")
        .select(
            *OFFER_KEY,
            "first_day",
            "last_day",
            zero_if_null("coupons").alias("coupons"),
            zero_if_null("units").alias("units"),
            *("expected_units", "extra_units", "extra_revenue"),
            expr(
                "revenue_per_rate * sqrt(quiet.rate_variance + during.rate_variance) AS standard_error"
            ),
            "displaced_revenue",
            expr("extra_revenue - displaced_revenue AS incremental_revenue"),
            status.alias("status"),
        )
    )
