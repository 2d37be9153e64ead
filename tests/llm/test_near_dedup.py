import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, lit, spark_partition_id

from tests.compare import assert_matches_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    random_words,
    table,
    split_words,
)
from tillhouse.llm import corpus, near_dedup
from tillhouse.llm.arrays import intersection_sizes
from tillhouse.llm.near_dedup import ChosenPathSettings, find_near_duplicates
from tillhouse.llm.queries import near_duplicate_components
from tillhouse.llm.shingles import TOKEN_TYPE, build_exact_shingle_sets, sketch
from tillhouse.llm.sql import NEAR_DUPLICATE_COMPONENTS_SQL
from tillhouse.llm.tiles import assign_tiles
from tillhouse.operators.components import connected_components
from tillhouse.storage.scratch import materialize


def get_shingles(text: str | None, width: int) -> set:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return {
        doc_id: (doc_id, len(shingles[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    }


def replace_random_words(words: list[str], n_edits: int, seed: int) -> str:
    edit_positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}x{i}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def test_components_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É a",
        "é a",
        random_text("long", 40_000),
        random_text("long", 39_000),
    ]
    for pair_id in range(40):
        # An overlap of 40/50 shingles is exactly at the Jaccard threshold; 39/50 is just below it.
        texts += [
            random_text(pair_id, 51),
            random_text(pair_id, 41 - pair_id % 2).upper(),
        ]
    chain_words = random_words("chain", 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    # Add a cluster far larger than leaf_size, with members on both sides of the threshold, and many exact duplicates.
    cluster_words = random_words("crowd", 120)
    texts += [replace_random_words(cluster_words, 1 + i % 9, i) for i in range(150)] + [
        random_text("copy", 30)
    ] * 150
    ids = random.Random(0).sample(range(-1000, 1000), len(texts) - 2) + [
        -(2**63),
        2**63 - 1,
    ]
    rows = list(zip(ids, texts))

    docs = table(spark, [*rows, *rows[:20], (None, "no id")])
    actual = collect_by_id(
        find_near_duplicates(docs, ChosenPathSettings(shingle_words=2, leaf_size=3))
    )
    assert {
        doc_id: tuple(row) for doc_id, row in actual.items()
    } == brute_force_components(dict(rows), 2)


@pytest.fixture
def merge_tasks(monkeypatch) -> list[int]:
    """Record the number of tasks that output contracted edges in each merge."""
    task_counts = []

    def record_and_merge(edges_df, *args):
        task_counts.append(edges_df.select(spark_partition_id()).distinct().count())
        return connected_components(edges_df, *args)

    monkeypatch.setattr(near_dedup, "connected_components", record_and_merge)
    return task_counts


def test_merge_uses_multiple_tasks_for_small_graphs(spark, merge_tasks):
    chain_words = random_words("chain", 200)
    rows = [
        (start, " ".join(chain_words[start : start + 100]))
        for start in range(0, 100, 4)
    ]
    assert {
        row.component_id for row in find_near_duplicates(table(spark, rows)).collect()
    } == {0}
    assert min(merge_tasks) > 1


def test_merge_task_count_scales_with_edge_count(spark, merge_tasks, monkeypatch):
    monkeypatch.setattr(near_dedup, "LINKS_PER_MERGE_TASK", 10)
    edges_df = spark.range(1, 91, numPartitions=1).selectExpr(
        "id AS doc_id", "id DIV 3 AS component"
    )
    assert dict(near_dedup._merge_components(edges_df).collect()) == dict.fromkeys(
        range(91), 0
    )
    assert merge_tasks == [9]


def test_small_file_sizes_do_not_trigger_broadcast_joins(
    spark, broadcast_joins, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    chain_words = random_words("chain", 300)
    rows = [
        (start, " ".join(chain_words[start : start + 100]))
        for start in range(0, 200, 9)
    ]
    docs = materialize(table(spark, rows))
    actual = collect_by_id(
        materialize(
            find_near_duplicates(docs, ChosenPathSettings(shingle_words=2, leaf_size=3))
        )
    )
    assert {
        doc_id: tuple(row) for doc_id, row in actual.items()
    } == brute_force_components(dict(rows), 2)
    assert broadcast_joins == []


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_components(spark, sample_dir),
        sample_dir,
        NEAR_DUPLICATE_COMPONENTS_SQL,
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.text("abAé \n", max_size=24), min_size=1, max_size=5),
    st.integers(1, 30),
)
def test_shingle_sets_are_exact(texts, width):
    actual = build_exact_shingle_sets(pa.array(texts), width)
    expected = [get_shingles(text, width) for text in texts]
    assert intersection_sizes(actual, actual).tolist() == [
        [len(left & right) for right in expected] for left in expected
    ]
    assert sketch(pa.array(texts), width, np.ones(1, np.uint32))["n_shingles"] == list(
        map(len, expected)
    )


def test_signature_token_matches_have_binomial_mean_and_variance():
    config = ChosenPathSettings()
    permutations = (
        np.random.default_rng(1).integers(2**32, size=config.tokens, dtype=np.uint32)
        | 1
    )
    texts = pa.array(
        [
            random_text(pair_id, n_words)
            for pair_id in range(1000)
            for n_words in (51, 41)
        ]
    )
    tokens = np.frombuffer(
        b"".join(sketch(texts, 2, permutations)["signature"]), TOKEN_TYPE
    ).reshape(1000, 2, -1)
    match_counts = (tokens[:, 0] == tokens[:, 1]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.8 * config.tokens, rel=0.01)
    assert match_counts.var() == pytest.approx(0.8 * 0.2 * config.tokens, rel=0.15)


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathSettings(recall=0.9).trees
        < ChosenPathSettings().trees
        < ChosenPathSettings(max_depth=8).trees
    )
    with pytest.raises(ValueError):
        ChosenPathSettings(recall=1)


def test_tiles_are_bounded_and_cover_each_probe_target_pair_once(spark):
    df = spark.range(400).selectExpr(
        "id AS doc_id", "id < 150 AS is_probe", "7 AS crowd"
    )
    tiles = (
        assign_tiles(df, "crowd", lit(1), 25)
        .groupBy("tile")
        .agg(collect_list("doc_id").alias("ids"))
        .collect()
    )
    pairs = [
        (probe, target)
        for tile in tiles
        for probe in tile.ids
        for target in tile.ids
        if probe < 150 <= target
    ]
    assert len(pairs) == len(set(pairs)) == 150 * 250
    assert max(len(tile.ids) for tile in tiles) < 100
