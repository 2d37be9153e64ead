import random
from collections import Counter

import pytest

from tests.compare import query
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    table,
    split_words,
)
from tillhouse.llm.queries import repetition_verdicts
from tillhouse.llm.repetition import MAX_NGRAM_SHARES, evaluate_repetition


def brute_force_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]

    def find_dup_ngram_positions(n: int) -> set[int]:
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        return {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }

    word_chars = len("".join(words))
    line_chars = len("".join(lines))
    shares = {
        n: sum(len(words[i]) for i in find_dup_ngram_positions(n)) / max(word_chars, 1)
        for n in MAX_NGRAM_SHARES
    }
    line_share = (line_chars - len("".join(set(lines)))) / max(line_chars, 1)
    base_failed = len(words) < 10 or 100 * len(find_dup_ngram_positions(5)) > 20 * len(
        words
    )
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_dup_ngram_positions(5)),
        "base_failed": base_failed,
        "kept": not base_failed
        and line_share <= 0.2
        and all(shares[n] <= MAX_NGRAM_SHARES[n] for n in shares),
        "dup_line_share": line_share,
        **{f"dup_{n}gram_share": share for n, share in shares.items()},
    }


def assert_matches_brute_force(rows: list, texts: dict) -> None:
    for row in rows:
        expected = brute_force_metrics(texts[row.doc_id])
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "bé ", "#|\n", "\n", " \n", "\r\n"], k=size))
        for size in range(150)
    ]
    texts = {
        **dict(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    *repetitive_texts,
                    random_text(1, 100_000) + " " + random_text(1, 50),
                ]
            )
        ),
        None: "no id",
    }
    rows = evaluate_repetition(table(spark, [*texts.items(), (3, texts[3])])).collect()
    assert len(rows) == len(texts) + 1
    assert_matches_brute_force(rows, texts)


def test_reports_failed_rule_names(spark):
    short_phrase, long_word = "a b c d e", "x" * 60
    texts = [
        random_text(1, 10),
        random_text(1, 9),
        f"{short_phrase} {random_text(1, 40)} {short_phrase}",
        f"{short_phrase} {random_text(1, 39)} {short_phrase}",
        f"{long_word}\n{random_text(1, 12)}\n{long_word}",
        f"{long_word} b c d e {random_text(1, 60)} {long_word} b c d e",
    ]
    actual = collect_by_id(evaluate_repetition(table(spark, enumerate(texts))))
    failed_rules = [actual[doc_id].failed_rules for doc_id in range(len(texts))]
    assert failed_rules == [
        [],
        ["n_words"],
        [],
        ["n_repeat_words"],
        ["dup_line_share"],
        ["dup_5gram_share"],
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert [
        row.kept
        for row in evaluate_repetition(table(spark, enumerate(texts))).collect()
    ] == [False] * len(texts)


def test_query_computes_metrics_for_every_document(spark, sample_dir):
    texts = dict(query(sample_dir, "SELECT doc_id, text FROM documents"))
    actual = collect_by_id(repetition_verdicts(spark, sample_dir))
    assert actual.keys() == texts.keys()
    assert_matches_brute_force(list(actual.values()), texts)
