"""Exact co-occurrence counts for articles in baskets.

Pair generation is quadratic in basket size, so articles below the minimum support are pruned
first. Only narrow baskets (at most ``block_size`` articles) are paired directly. Wide baskets use
prefix filtering and blockwise pairing, which also gives exact counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.sales import PURCHASE_KEY
from tillhouse.session import run_concurrently, shuffle_partitions
from tillhouse.storage.scratch import materialize, materialize_with_metrics

PAIR_KEY = ["material_a", "material_b"]

# Limits the number of articles paired within one row.
BLOCK_SIZE = 256
# Maximum number of wide baskets per article to probe instead of pairing. Affects performance only.
MAX_DEFERRED_BASKETS = 4


def filter_basket_lines(bills_item: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity (no returns) and a non-null bill and article."""
    return bills_item.filter("qty > 0 AND billnum IS NOT NULL AND material IS NOT NULL")


@dataclass(frozen=True)
class Baskets:
    """The distinct articles of each bill, with the counts that every basket analysis needs.

    ``wide`` lists the bills with more than ``block_size`` articles, or is None if there are none.
    """

    contents: DataFrame
    article_baskets: DataFrame
    wide: DataFrame | None
    count: int
    block_size: int

    @classmethod
    def of(cls, bills_item: DataFrame, block_size: int = BLOCK_SIZE) -> Baskets:
        """Build baskets from bill lines."""
        return cls.from_stored(
            materialize(
                filter_basket_lines(bills_item).select(*PURCHASE_KEY).distinct()
            ),
            block_size,
        )

    @classmethod
    def from_stored(cls, contents: DataFrame, block_size: int = BLOCK_SIZE) -> Baskets:
        """Build baskets from distinct (``billnum``, ``material``) rows, which should be cheap to read repeatedly."""
        basket_sizes = contents.groupBy("billnum").agg(F.count("*").alias("size"))
        is_wide = col("size") > block_size
        results = run_concurrently(
            contents.sparkSession,
            {
                "articles": lambda: materialize(
                    contents.groupBy("material").agg(F.count("*").alias("baskets"))
                ),
                "baskets": basket_sizes.agg(F.count("*"), count_if(is_wide)).first,
            },
        )
        basket_count, wide_count = results["baskets"]
        wide_baskets = materialize(basket_sizes.filter(is_wide)) if wide_count else None
        return cls(
            contents, results["articles"], wide_baskets, basket_count, block_size
        )

    def frequent_contents(self, min_baskets: int) -> DataFrame:
        frequent_articles = self.article_baskets.filter(col("baskets") >= min_baskets)
        return self.contents.join(frequent_articles, "material", "left_semi")


def _sorted_articles() -> Column:
    return sort_array(collect_list("material")).alias("articles")


def _generate_pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select(
        "articles", posexplode("articles").alias("place", "material_a")
    )
    return exploded.selectExpr(
        "material_a",
        "explode(slice(articles, place + 2, size(articles))) AS material_b",
    )


def _generate_pairs_blockwise(contents: DataFrame, block_size: int) -> DataFrame:
    """Generate article pairs for wide baskets in blocks, distributing the block pairs across the cluster."""
    block = pmod(xxhash64("material"), ceil(col("size") / block_size)).alias("block")
    blocks = contents.groupBy("billnum", block).agg(_sorted_articles())
    right_blocks = blocks.toDF("billnum", "later_block", "others")
    block_pairs = blocks.join(right_blocks, "billnum").filter("block < later_block")
    cross_block_pairs = (
        block_pairs.repartition(
            shuffle_partitions(contents.sparkSession), "billnum", "block", "later_block"
        )
        .selectExpr("explode(articles) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr(
            "least(one, other) AS material_a", "greatest(one, other) AS material_b"
        )
    )
    return _generate_pairs_within_blocks(blocks).unionByName(cross_block_pairs)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_KEY).agg(F.count("*").alias("baskets_both"))


def _count_pairs_with_wide_baskets(
    narrow_pairs: DataFrame, wide_contents: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Count pairs, including those in wide baskets, using prefix filtering as in set similarity joins.

    Each article's largest baskets, always fewer than ``min_baskets``, are deferred and skip pair
    generation. A frequent pair is still generated from its smallest shared basket, so deferred
    baskets only need to be probed for existing candidates. A bill containing every article
    therefore costs no more than a lookup.
    """
    max_deferred = min(min_baskets - 1, MAX_DEFERRED_BASKETS)
    deferred_contents = materialize(
        top_n_per_group(
            wide_contents, ["material"], [desc("size"), "billnum"], max_deferred
        )
    )
    prefix_contents = wide_contents.join(deferred_contents, PURCHASE_KEY, "left_anti")
    partial_counts = _count_pairs(
        narrow_pairs.unionByName(_generate_pairs_blockwise(prefix_contents, block_size))
    )
    candidates = materialize(
        partial_counts.filter(col("baskets_both") + max_deferred >= min_baskets)
    )

    def alias_material(contents: DataFrame, name: str) -> DataFrame:
        return contents.select("billnum", col("material").alias(name))

    def probe_deferred(
        deferred_col: str, other_col: str, other_contents: DataFrame
    ) -> DataFrame:
        probes = candidates.join(
            alias_material(deferred_contents, deferred_col), deferred_col
        )
        matches = probes.join(
            alias_material(other_contents, other_col),
            ["billnum", other_col],
            "left_semi",
        )
        return matches.select(*PAIR_KEY, lit(1).alias("baskets_both"))

    deferred_a_matches = probe_deferred("material_a", "material_b", wide_contents)
    deferred_b_only_matches = probe_deferred(
        "material_b", "material_a", prefix_contents
    )
    counts = candidates.unionByName(deferred_a_matches).unionByName(
        deferred_b_only_matches
    )
    return counts.groupBy(*PAIR_KEY).agg(F.sum("baskets_both").alias("baskets_both"))


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return article pairs that co-occur in at least ``min_baskets`` baskets, with joint and per-article counts."""
    contents = baskets.frequent_contents(min_baskets)
    narrow_contents = (
        contents
        if baskets.wide is None
        else contents.join(baskets.wide, "billnum", "left_anti")
    )
    narrow_pairs = _generate_pairs_within_blocks(
        narrow_contents.groupBy("billnum").agg(_sorted_articles())
    )
    if baskets.wide is None:
        counts = _count_pairs(narrow_pairs)
    else:
        wide_contents = materialize(contents.join(baskets.wide, "billnum"))
        counts = _count_pairs_with_wide_baskets(
            narrow_pairs, wide_contents, min_baskets, baskets.block_size
        )
    return (
        counts.filter(col("baskets_both") >= min_baskets)
        .join(baskets.article_baskets.toDF("material_a", "baskets_a"), "material_a")
        .join(baskets.article_baskets.toDF("material_b", "baskets_b"), "material_b")
        .select(*PAIR_KEY, "baskets_both", "baskets_a", "baskets_b")
    )


def _group_extensions_by_prefix(itemsets: DataFrame) -> DataFrame:
    """Group frequent itemsets by prefix (all but the last article) and collect their last articles."""
    prefix = expr("slice(members, 1, size(members) - 1)").alias("prefix")
    return materialize(
        itemsets.groupBy(prefix).agg(
            collect_list(element_at("members", -1)).alias("completions")
        )
    )


def _step(projected_baskets: DataFrame) -> DataFrame:
    """Extend each ``prefix`` by each of its remaining ``articles``, keeping the articles after that one."""
    return projected_baskets.select(
        "*", posexplode("articles").alias("place", "article")
    ).selectExpr(
        "array_append(prefix, article) AS prefix",
        "slice(articles, place + 2, size(articles)) AS articles",
        "baskets",
    )


def frequent_sets(baskets: Baskets, min_baskets: int, max_size: int) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` articles that occur in at least ``min_baskets`` baskets.

    Each row has the sorted ``members`` and their ``baskets`` count. Itemsets grow level by level
    (Apriori). Only the frequent itemsets in a basket are extended, which avoids enumerating all
    subsets of a wide basket. With a relative minimum support s, at most (mean basket size / s)
    articles are frequent, which bounds every array here regardless of data volume.
    """
    pairs = find_frequent_pairs(baskets, min_baskets)
    level_itemsets = materialize(
        pairs.select(
            array(*PAIR_KEY).alias("members"), col("baskets_both").alias("baskets")
        )
    )
    paired_articles = level_itemsets.select(explode("members").alias("material"))
    pruned_baskets = (
        baskets.contents.join(paired_articles, "material", "left_semi")
        .groupBy("billnum")
        .agg(_sorted_articles())
    )
    weighted_baskets = (
        pruned_baskets.filter("size(articles) > 2")
        .groupBy("articles")
        .agg(F.count("*").alias("baskets"))
    )
    projected_baskets = materialize(weighted_baskets).selectExpr(
        "CAST(array() AS ARRAY<BIGINT>) AS prefix", "articles", "baskets"
    )

    all_itemsets = level_itemsets
    for _ in range(2, max_size):
        matched_prefixes = (
            _step(projected_baskets)
            .filter("size(articles) > 1")
            .join(_group_extensions_by_prefix(level_itemsets), "prefix")
        )
        extensions = sort_array(array_intersect("completions", "articles")).alias(
            "articles"
        )
        projected_baskets = matched_prefixes.select("prefix", extensions, "baskets")
        candidates = _step(_step(projected_baskets)).groupBy(
            col("prefix").alias("members")
        )
        candidates = candidates.agg(F.sum("baskets").alias("baskets"))
        level_itemsets, metrics = materialize_with_metrics(
            candidates.filter(col("baskets") >= min_baskets), sets=F.count("*")
        )
        if not metrics["sets"]:
            break
        all_itemsets = all_itemsets.unionByName(level_itemsets)
    return all_itemsets
