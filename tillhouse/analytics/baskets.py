"""Market basket analysis: pairwise association metrics, frequent itemsets and affinity groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, expr, get, lit, size

from tillhouse.functions.amounts import safe_divide
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import (
    PAIR_KEY,
    Baskets,
    frequent_sets,
    find_frequent_pairs,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import materialize


def compute_pair_metrics(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Compute support, confidence in both directions and lift for pairs in at least ``min_baskets`` baskets."""
    total_baskets = lit(float(baskets.count))
    return find_frequent_pairs(baskets, min_baskets).withColumns(
        {
            "support": safe_divide("baskets_both", total_baskets),
            "confidence_ab": safe_divide("baskets_both", "baskets_a"),
            "confidence_ba": safe_divide("baskets_both", "baskets_b"),
            "lift": safe_divide(
                col("baskets_both") * total_baskets,
                expr("double(baskets_a) * baskets_b"),
            ),
        }
    )


def find_frequent_itemsets(
    baskets: Baskets,
    min_baskets: int = 3,
    inverse_min_support: int = 2000,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` articles.

    An itemset must occur in at least ``min_baskets`` baskets and have a support of at least
    ``1 / inverse_min_support``.
    """
    min_count = max(min_baskets, -(-baskets.count // inverse_min_support))
    return frequent_sets(baskets, min_count, max_size).select(
        *(get("members", i).alias(f"material_{i + 1}") for i in range(max_size)),
        size("members").alias("set_size"),
        "baskets",
        safe_divide("baskets", lit(baskets.count)).alias("support"),
    )


def find_affinity_groups(
    baskets: Baskets, min_baskets: int = 3, inverse_min_jaccard: int = 20
) -> DataFrame:
    """Find connected components of the article co-occurrence graph, as a proxy for a product hierarchy.

    Two articles share an edge if they co-occur in at least ``min_baskets`` baskets and their Jaccard
    similarity is at least ``1 / inverse_min_jaccard``.
    """
    is_similar = expr(
        f"baskets_both * {inverse_min_jaccard} >= baskets_a + baskets_b - baskets_both"
    )
    edges = materialize(
        find_frequent_pairs(baskets, min_baskets).filter(is_similar).select(*PAIR_KEY)
    )
    components = connected_components(edges, *PAIR_KEY).toDF("material", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    endpoints = edges.select(explode(array(*PAIR_KEY)).alias("material"))
    degrees = endpoints.groupBy("material").agg(count("*").alias("links"))
    return skew_aware_join(components, group_sizes, ["group_id"]).join(
        degrees, "material"
    )
