"""Test distributed operators against brute-force reference implementations."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.made_up import make_dataframe, line
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import (
    BLOCK_SIZE,
    Baskets,
    frequent_sets,
    find_frequent_pairs,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordering import with_running_totals
from tillhouse.schemas import BIGINT, BILLS_ITEM, MONEY, TableSpec

EDGES = TableSpec("links", {"a": BIGINT, "b": BIGINT})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, how):
    df = make_dataframe(spark, EDGES, [(0, 1), (0, 1), (None, 2), (5, 3)])
    lookup = make_dataframe(spark, EDGES, [(0, 10), (None, 20), (6, 30)]).toDF("a", "c")
    assert Counter(skew_aware_join(df, lookup, ["a"], how).collect()) == Counter(
        df.join(lookup, "a", how).collect()
    )


def test_running_totals_are_exact_across_range_partitions(spark, as_at_scale):
    amounts = [Decimal(f"{10**33 + i % 3}.01") for i in range(300)]
    df = make_dataframe(
        spark,
        TableSpec("rows", {"id": BIGINT, "amount": MONEY}),
        list(enumerate(amounts)),
    )
    totals = with_running_totals(
        df, [desc("amount"), "id"], place=lit(1), so_far=col("amount")
    )
    result = totals.orderBy("place").collect()
    assert [row.place for row in result] == list(range(1, 301))
    assert [row.id for row in result] == sorted(range(300), key=lambda i: (-(i % 3), i))
    cents = [
        [int(str(row[name]).replace(".", "")) for row in result]
        for name in ("amount", "so_far")
    ]
    assert list(accumulate(cents[0])) == cents[1]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *((node, node + 1) for node in range(-100, 200)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, leaf) for leaf in range(2400, 2600)),
        *((rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)),
    ]
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))

    actual = connected_components(
        make_dataframe(spark, EDGES, [*edges, *edges[:9], (None, 7000), (8000, 8000)]),
        "a",
        "b",
    )
    assert sorted(actual.collect()) == sorted(
        (node, min(component)) for node, component in components.items()
    )


@pytest.fixture(scope="module")
def basket_sets() -> list[list[int]]:
    rng = random.Random(3)
    narrow_baskets = [rng.sample(range(25), rng.randint(1, 7)) for _ in range(120)]
    wide_baskets = [rng.sample(range(20, 40), 14) for _ in range(6)]
    return [sorted(basket) for basket in (*narrow_baskets, *wide_baskets, range(45))]


@pytest.fixture(scope="module", params=[BLOCK_SIZE, 5], ids=["all narrow", "many wide"])
def baskets(request, spark, basket_sets) -> Baskets:
    lines = [
        line(bill, article)
        for bill, basket in enumerate(basket_sets)
        for article in basket
    ]
    ignored_lines = [
        *lines[:20],
        line(None, 1),
        line(1, None),
        line(999, 1, qty=0),
        line(999, 2, qty=-1),
    ]
    return Baskets.of(
        make_dataframe(spark, BILLS_ITEM, lines + ignored_lines), request.param
    )


def count_frequent_itemsets(basket_sets, sizes, min_support: int) -> dict:
    counts = Counter(
        itemset
        for basket in basket_sets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


@pytest.mark.parametrize("minimum", [1, 4, 7])
def test_pair_counts_match_brute_force(baskets, basket_sets, minimum):
    actual = [
        (pair[:2], pair.baskets_both)
        for pair in find_frequent_pairs(baskets, minimum).collect()
    ]
    assert baskets.count == len(basket_sets)
    assert sorted(actual) == sorted(
        count_frequent_itemsets(basket_sets, [2], minimum).items()
    )


def test_frequent_itemsets_match_brute_force(baskets, basket_sets):
    actual = [
        (tuple(itemset), count)
        for itemset, count in frequent_sets(baskets, 3, 4).collect()
    ]
    assert sorted(actual) == sorted(
        count_frequent_itemsets(basket_sets, [2, 3, 4], 3).items()
    )
