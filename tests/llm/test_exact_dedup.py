from collections import defaultdict

from tests.compare import assert_matches_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    table,
    split_words,
)
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.queries import exact_duplicate_groups
from tillhouse.llm.sql import EXACT_DUPLICATE_GROUPS_SQL


def brute_force_duplicates(rows: list[tuple]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return {
        doc_id: (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    }


def test_duplicate_groups_match_full_text_comparison(spark, as_at_scale):
    # With four-byte blocks, these texts share the same blocks and differ only in order, count or a trailing byte.
    permuted_blocks = [
        "aaaabbbb",
        "bbbbaaaa",
        "aaaabbbbaaaa",
        "aaaaaaaabbbb",
        "aaaabbbbaaaabbbb",
        "aaaabbbba",
    ]
    char_runs = ["a" * length for length in range(1, 30)]
    variants = [
        "aaaa bbbb",
        "aa\taabb\r\nbb",
        "aaaa bbbb",
        "😀😀 x",
        "😀😀x  ",
        "AAAABBBB",
    ]
    skewed_texts = ["aaaabbbbccccdddde"] * 1000 + [f"aaaabbbb{i}" for i in range(500)]
    rows = list(
        enumerate(
            [
                *(EDGE_CASE_TEXTS + permuted_blocks + char_runs) * 2,
                *variants,
                *skewed_texts,
            ],
            start=-5,
        )
    )
    actual = collect_by_id(
        find_exact_duplicates(
            table(spark, [*rows, *rows[:30], (None, "no id")]), block_bytes=4
        )
    )
    assert {
        doc_id: tuple(row) for doc_id, row in actual.items()
    } == brute_force_duplicates(rows)


def test_distinguishes_long_texts_differing_only_in_last_byte(spark):
    text = random_text("long", 200_000)
    rows = list(enumerate([f"{text}a", f"{text}b", f"{text} a", f"{text}b", text]))
    actual = collect_by_id(
        find_exact_duplicates(
            table(spark, [*rows, (4, "a lesser text of the same id")]),
            block_bytes=300_000,
        )
    )
    assert {
        doc_id: tuple(row) for doc_id, row in actual.items()
    } == brute_force_duplicates(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        exact_duplicate_groups(spark, sample_dir),
        sample_dir,
        EXACT_DUPLICATE_GROUPS_SQL,
    )
