import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.compare import query
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    uses_python_udf,
    table,
    split_words,
)
from tillhouse.llm.mixing import (
    MixSettings,
    apportion,
    assign_cyclic_weights,
    mix_sources,
)
from tillhouse.llm.queries import source_mix

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(source_sizes: dict) -> dict:
    """Allocate all words by cyclic weights 1, 2, 3, capping sources at three epochs and redistributing the excess."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}, {}
    while True:
        remaining_words = sum(source_sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_words * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source, share in shares.items()
            if share > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped, weights = capped | newly_capped, {
            source: weights[source] for source in weights.keys() - newly_capped.keys()
        }


def assert_meets_targets(actual: dict, rows: list[tuple], block_words: int) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for doc_id, text, source in rows:
        source_sizes[source] += len(split_words(text))
        sampled_words[source] += actual[doc_id].taken
    targets = compute_expected_targets(source_sizes)
    assert len(actual) == len(rows)
    for doc_id, text, source in rows:
        row = actual[doc_id]
        assert (row.size, row.source_size) == (
            len(split_words(text)),
            source_sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 3 * row.size
        assert abs(sampled_words[source] - targets[source]) <= block_words


def test_apportion_matches_sainte_lague_method(spark):
    rng = random.Random(0)
    votes = [0, 1, 500, 500, 500, 100_000, *(rng.randint(1, 3000) for _ in range(30))]
    expected_seats = [0] * len(votes)
    for _ in range(777):
        expected_seats[
            max(
                range(len(votes)),
                key=lambda i: (Fraction(votes[i], 2 * expected_seats[i] + 1), -i),
            )
        ] += 1
    rows = [(i, count, 777) for i, count in enumerate(votes)]
    votes_df = table(spark, rows, "id int, votes long, max_seats long")
    actual = collect_by_id(
        apportion(votes_df.select("id", "votes", "max_seats"), "id", 777)
    )
    assert [actual[i].seats for i in range(len(votes))] == expected_seats


def test_shards_meet_per_source_quotas(spark, as_at_scale):
    sources = ["hot"] * 12 + ["B", "a", "null", "", "￿", "😀", None]
    records = [
        (random_text(i, 5 + i % 90), sources[i % len(sources)]) for i in range(400)
    ]
    records += [
        *((text, "tiny") for text in EDGE_CASE_TEXTS),
        (None, "wordless"),
        (random_text("long", 20_000), "hot"),
    ]
    rows = [(doc_id, *record) for doc_id, record in enumerate(records)]
    docs = table(spark, [*rows, *rows[:9], (None, "no id", "hot")], DOCUMENTS_SCHEMA)
    mix = mix_sources(
        docs,
        assign_cyclic_weights(docs, (1, 2, 3)),
        MixSettings(block_words=10, shard_blocks=500),
    )
    actual = collect_by_id(mix.documents)
    quotas = mix.quotas.collect()
    spans = mix.spans.collect()
    assert_meets_targets(actual, rows, 10)
    assert not uses_python_udf(mix.documents)

    word_counts = Counter()
    position_counts = Counter()
    for span in spans:
        assert (
            0
            <= span.first_word
            < span.first_word + span.n_words
            <= actual[span.doc_id].size
        )
        word_counts[span.shard, actual[span.doc_id].source] += span.n_words
        position_counts.update(
            (span.doc_id, span.epoch, span.first_word + offset)
            for offset in range(span.n_words)
        )
    assert set(position_counts.values()) == {1}
    # Only the last block of an exhausted source may be partial.
    assert {key: -(-count // 10) for key, count in word_counts.items()} == {
        row[:2]: row.blocks for row in quotas
    }
    hot_quotas = [row.blocks for row in quotas if row.source == "hot"]
    assert len(hot_quotas) == 8 and max(hot_quotas) - min(hot_quotas) <= 1


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], DOCUMENTS_SCHEMA)
    assert (
        mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3))).documents.collect()
        == []
    )


def test_query_meets_targets_regardless_of_partitioning(spark, sample_dir, settings):
    actual = collect_by_id(source_mix(spark, sample_dir))
    rows = query(sample_dir, "SELECT doc_id, text, source FROM documents")
    assert_meets_targets(actual, rows, MixSettings().block_words)
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert collect_by_id(source_mix(spark, sample_dir)) == actual
