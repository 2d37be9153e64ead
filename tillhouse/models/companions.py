"""Co-purchase article recommendations, for choosing which coupons to offer at checkout."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, inline, lit, struct

from tillhouse.functions.amounts import zero_if_null
from tillhouse.operators.cooccurrence import (
    Baskets,
    filter_basket_lines,
    find_frequent_pairs,
)
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.sales import PURCHASE_KEY
from tillhouse.storage.scratch import materialize

# Default minimum support: pairs that co-occur in fewer baskets are treated as noise.
MIN_SHARED_BASKETS = 3
# Weight, in baskets, of the recommended article's overall popularity as a smoothing prior.
PRIOR_BASKETS = 60


def recommend_articles(
    baskets: Baskets, top_n: int, min_support: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return each article's ``top_n`` most likely co-purchased articles, with their rank in ``place``.

    The likelihood is the fraction of the article's baskets that contain the candidate, smoothed toward the
    candidate's popularity. Without co-occurrences the score depends only on popularity, so only the
    few most popular articles are needed as fallback candidates.
    """
    pair_candidates = find_frequent_pairs(baskets, min_support).selectExpr(
        "stack(2, material_a, material_b, baskets_b, material_b, material_a, baskets_a)"
        " AS (material, recommended, popularity)",
        "baskets_both",
    )
    most_popular = baskets.article_baskets.orderBy(desc("baskets"), "material").limit(
        top_n + 1
    )
    fallbacks = most_popular.agg(collect_list(struct("material", "baskets"))).scalar()
    fallback_candidates = (
        baskets.article_baskets.select("material", fallbacks.alias("fallbacks"))
        .select(
            "material",
            inline("fallbacks").alias("recommended", "popularity"),
            lit(0).alias("baskets_both"),
        )
        .filter("material != recommended")
    )
    likelihood = col("baskets_both") + col("popularity") * (
        PRIOR_BASKETS / max(baskets.count, 1)
    )
    scored = (
        pair_candidates.unionByName(fallback_candidates)
        .groupBy("material", "recommended")
        .agg(F.max(likelihood).alias("score"))
    )
    return top_n_per_group(
        scored, ["material"], [desc("score"), "recommended"], top_n
    ).drop("score")


def evaluate_recommendations(
    bills_item: DataFrame,
    first_test_day: date,
    top_n: int = 5,
    min_support: int = MIN_SHARED_BASKETS,
) -> DataFrame:
    """Train on the baskets before ``first_test_day`` and count each recommendation's hits in the test baskets."""
    purchases = filter_basket_lines(bills_item).select(*PURCHASE_KEY).distinct()
    is_test = (F.min("calday") >= first_test_day).alias("is_test")
    split = (
        bills_item.filter("qty > 0 AND material IS NOT NULL")
        .groupBy("billnum")
        .agg(is_test)
    )
    basket_items = materialize(purchases.join(split, "billnum"))
    training = Baskets.from_stored(basket_items.filter("NOT is_test").drop("is_test"))
    recommendations = materialize(recommend_articles(training, top_n, min_support))

    test = basket_items.filter("is_test").drop("is_test")
    hits = (
        test.join(recommendations, "material")
        .join(
            test.withColumnRenamed("material", "recommended"),
            ["billnum", "recommended"],
            "left_semi",
        )
        .groupBy("material", "place")
        .agg(count("*").alias("test_baskets"))
    )
    return recommendations.join(hits, ["material", "place"], "left").select(
        "material",
        "place",
        "recommended",
        zero_if_null("test_baskets").alias("test_baskets"),
    )
