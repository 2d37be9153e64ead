from collections import defaultdict
from itertools import pairwise, product

import pytest
import xxhash
from pyspark.sql.functions import size, xxhash64

from tests.compare import query
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    uses_python_udf,
    table,
    split_words,
)
from tillhouse.llm.line_dedup import remove_repeated_chunks
from tillhouse.llm.queries import texts_without_repeated_chunks


def random_lines(seed: object, n_lines: int) -> list[str]:
    return [random_text((seed, i), 3) for i in range(n_lines)]


def split_into_chunks(lines: list[str]) -> list[tuple[str, ...]]:
    hashes = [
        xxhash.xxh64_intdigest(line.encode(), seed=42) if split_words(line) else 0
        for line in lines
    ]
    unsigned_hashes = [
        curr ^ (prev << 1 | prev >> 63) % 2**64 for prev, curr in pairwise([0, *hashes])
    ]
    rolling_hashes = [value - 2**64 * (value >= 2**63) for value in unsigned_hashes]
    boundaries = [
        i + 1
        for i in range(1, len(lines) - 2)
        if rolling_hashes[i] < min(rolling_hashes[i - 1], rolling_hashes[i + 1])
    ]
    return [
        tuple(lines[start:end]) for start, end in pairwise([0, *boundaries, len(lines)])
    ]


def find_repeated_passages(rows: list[tuple]) -> set[tuple[int, int, int]]:
    """Find ``(doc_id, start, end)`` of each longest match of over 50 words with earlier lines, by brute force."""
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in sorted(rows)}
    occurrences, passages = defaultdict(list), set()
    for doc_id, lines in lines_by_doc.items():
        word_counts = [len(split_words(line)) for line in lines]
        for start in filter(word_counts.__getitem__, range(len(lines))):
            for other_id, other_start in occurrences[lines[start]]:
                earlier_lines = lines_by_doc[other_id][
                    other_start : start if other_id == doc_id else None
                ]
                end = start
                for i, line in zip(range(start, len(lines)), earlier_lines):
                    if line != lines[i]:
                        break
                    end = i + 1 if word_counts[i] else end
                if sum(word_counts[start:end]) > 50:
                    passages.add((doc_id, start, end))
            occurrences[lines[start]].append((doc_id, start))
    return passages


def brute_force_line_dedup(rows: list[tuple]) -> dict[int, tuple]:
    seen, result = set(), {}
    repeated_lines = {
        (doc_id, i)
        for doc_id, start, end in find_repeated_passages(rows)
        for i in range(start, end)
    }
    for doc_id, text in sorted(rows):
        lines, keep_mask = text.split("\n") if text else [], []
        for chunk in split_into_chunks(lines):
            keep_mask += [
                chunk not in seen or sum(bool(split_words(line)) for line in chunk) < 2
            ] * len(chunk)
            seen.add(chunk)
        kept_lines = [
            line
            for i, line in enumerate(lines)
            if keep_mask[i] and (doc_id, i) not in repeated_lines
        ]
        result[doc_id] = (
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return result


def collect_results(df) -> dict[int, tuple]:
    return {
        doc_id: (row.text, row.n_lines, row.removed_lines)
        for doc_id, row in collect_by_id(df).items()
    }


@pytest.mark.parametrize(
    "fingerprint", [xxhash64, size], ids=["strong", "always colliding"]
)
def test_removes_shifted_passages_and_keeps_first_occurrence(spark, fingerprint):
    passage = random_lines("passage", 30)
    shifted_texts = [
        "\n".join([*random_lines(offset, offset), *passage, *random_lines(-offset, 5)])
        for offset in range(1, 12)
    ]
    long_text = "\n".join([*random_lines("long", 40_000), *passage])
    texts = [
        *shifted_texts,
        shifted_texts[0],
        long_text,
        "a\r\nb\r\n\n" * 20,
        "same\n" * 20,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate(texts))
    cleaned_df = remove_repeated_chunks(
        table(spark, [*rows, *rows[:3], (None, "no id")]), fingerprint=fingerprint
    )
    actual = collect_results(cleaned_df)
    assert actual == brute_force_line_dedup(rows)
    assert actual[0][0] == shifted_texts[0] and actual[len(shifted_texts)][0] == ""
    assert all(
        actual[doc_id][2] == 30
        for doc_id in (*range(1, len(shifted_texts)), len(shifted_texts) + 1)
    )
    assert not uses_python_udf(cleaned_df)


def test_fully_removes_repeated_passages_of_few_long_lines_at_any_offset(spark):
    rows, expected = [], {}
    for n_lines, offset in product(range(1, 7), range(8)):
        passage = [
            random_text(("passage", n_lines, i), (51 + i) // n_lines)
            for i in range(n_lines)
        ]
        prefix = random_lines(("before", n_lines, offset), offset)
        suffix = random_lines(("after", n_lines, offset), 7 - offset)
        kept_lines = [*prefix, *suffix] if offset else [*prefix, *passage, *suffix]
        expected[len(rows)] = (
            "\n".join(kept_lines),
            7 + n_lines,
            n_lines if offset else 0,
        )
        rows.append((len(rows), "\n".join([*prefix, *passage, *suffix])))
    assert collect_results(remove_repeated_chunks(table(spark, rows))) == expected


def test_passage_removal_requires_min_words_and_complete_earlier_occurrence(spark):
    short_line = random_text("short", 50)
    long_line = random_text("long", 51)
    passage = f"title\n\n{random_text('framed', 80)}\nend"
    texts = [
        short_line,
        short_line,
        f"{long_line}\nbetween\n{long_line}",
        f"{long_line} ",
        f"a\n{passage}\nb",
        f"c\n{passage}\nd",
        "same\n" * 120,
    ]
    rows = list(enumerate(texts))
    actual = collect_results(remove_repeated_chunks(table(spark, rows)))
    assert actual == brute_force_line_dedup(rows)
    assert [actual[doc_id][2] for doc_id, _ in rows] == [0, 0, 1, 0, 0, 4, 120 - 51]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(table(spark, [])).collect() == []


def test_query_matches_brute_force_and_shuffles_texts_once(
    spark, larger_dir, as_at_scale
):
    cleaned_df = texts_without_repeated_chunks(spark, larger_dir)
    assert collect_results(cleaned_df) == brute_force_line_dedup(
        query(larger_dir, "SELECT doc_id, text FROM documents")
    )
    assert (
        "ReusedExchange [doc_id"
        in cleaned_df._jdf.queryExecution().executedPlan().toString()
    )
