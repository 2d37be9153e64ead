"""Repetition quality filters based on the fraction of each text covered by repeated n-grams and lines.

Thresholds come from Rae et al., "Scaling Language Models" (2021), table A1. Metrics are computed
independently for each document, so no shuffle is needed.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from tillhouse.llm.arrays import (
    ROLLING_BASE,
    RaggedArray,
    as_bytes,
    dictionary_encode,
    run_start_mask,
    split_words,
)
from tillhouse.llm.batches import Columns, map_chunks
from tillhouse.llm.corpus import sanitise_text

SYMBOLS = b"#*$%&|<>"

# Maximum fraction of a text's word characters in repeated n-grams, keyed by n-gram length in words.
MAX_NGRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the two base word-count rules and for the character fractions in repeated n-grams and lines."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_ngram_shares: Mapping[int, float] = field(default_factory=MAX_NGRAM_SHARES.copy)
    max_line_share: float = 0.20


def _find_repeated_ngram_positions(
    words: RaggedArray, vocabulary_size: int, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the word positions covered by n-grams that repeat within their text.

    Each n-gram's 64-bit rolling hash extends the hash of its first n - 1 words. Only a repeated n-gram can
    be the prefix of a longer repeated one, so few candidate positions remain after the shortest length.
    """
    rng = np.random.default_rng(0)
    word_hashes = rng.integers(2**64, size=vocabulary_size, dtype=np.uint64)[
        words.values
    ]
    hashes = np.repeat(
        rng.integers(2**64, size=len(words.sizes), dtype=np.uint64), words.sizes
    )
    starts = np.arange(len(hashes))
    remaining_words = np.repeat(words.offsets[1:], words.sizes) - starts
    for length in range(1, max(lengths) + 1):
        hashes = hashes * ROLLING_BASE + word_hashes.take(
            starts + length - 1, mode="clip"
        )
        if length in lengths:
            in_bounds = remaining_words >= length
            sorted_hashes = np.sort(hashes[in_bounds])
            duplicate_hashes = pa.array(sorted_hashes[~run_start_mask(sorted_hashes)])
            is_repeated = in_bounds & pc.is_in(hashes, duplicate_hashes).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_repeated]
            remaining_words = remaining_words[is_repeated]
            hashes = hashes[is_repeated]
            is_covered = np.zeros(len(words.values), bool)
            for offset in range(length):
                is_covered[starts + offset] = True
            yield length, np.flatnonzero(is_covered)


def _compute_line_metrics(texts: pa.Array) -> Columns:
    lines, dictionary = dictionary_encode(pc.split_pattern(texts, "\n"))
    lines = lines.keep_values(
        ~pc.ascii_is_space(dictionary).to_numpy(zero_copy_only=False)[lines.values]
    )
    unique_lines = RaggedArray.of_distinct(lines.owners, lines.values, len(texts))
    line_lengths = pc.utf8_length(dictionary).to_numpy()
    n_chars = lines.totals(line_lengths[lines.values])
    return {
        "n_dup_lines": lines.sizes - unique_lines.sizes,
        "dup_line_share": (
            n_chars - unique_lines.totals(line_lengths[unique_lines.values])
        )
        / np.maximum(n_chars, 1),
    }


def _compute_metrics(texts: pa.Array, window: int, lengths: Collection[int]) -> Columns:
    words, vocabulary = split_words(texts)
    doc_indices = words.owners
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[words.values]
    metrics = {
        "n_words": words.sizes,
        "word_chars": words.totals(word_lengths),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in as_bytes(texts)
        ],
        **_compute_line_metrics(texts),
    }
    for length, positions in _find_repeated_ngram_positions(
        words, len(vocabulary), {window, *lengths}
    ):
        repeated_chars = np.bincount(
            doc_indices[positions], word_lengths[positions], len(texts)
        )
        metrics[f"dup_{length}gram_share"] = repeated_chars / np.maximum(
            metrics["word_chars"], 1
        )
        if length == window:
            metrics["n_repeat_words"] = np.bincount(
                doc_indices[positions], minlength=len(texts)
            )
    return metrics


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``base_failed``, ``kept`` and the names of its ``failed_rules``.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts occurrences of ``SYMBOLS``.
    ``n_dup_lines`` and ``dup_line_share`` cover non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` and each ``dup_<n>gram_share`` cover all occurrences of a repeated n-gram, including
    the first, with overlaps counted once. A metric exactly at its threshold passes.

    Texts are not truncated. A null or empty text has all-zero metrics and fails as too short. Duplicate rows
    and null ids are evaluated like any other row. Other columns are ignored. Empty input produces empty output.
    """
    limits = {
        f"dup_{length}gram_share": limit
        for length, limit in sorted(rules.max_ngram_shares.items())
    }
    limits["dup_line_share"] = rules.max_line_share
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    schema = ", ".join(
        [
            *(f"{name} long" for name in count_columns),
            *(f"{name} double" for name in limits),
        ]
    )
    metrics_fn = partial(
        _compute_metrics,
        window=rules.repeat_window,
        lengths=list(rules.max_ngram_shares),
    )
    metrics = map_chunks(
        docs.select("doc_id", sanitise_text().alias("text")), metrics_fn, schema
    )

    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    violations = {"n_words": too_short, "n_repeat_words": too_repetitive}
    violations |= {name: col(name) > limit for name, limit in limits.items()}
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )
    flag_columns = [
        (too_short | too_repetitive).alias("base_failed"),
        (size(failed_rules) == 0).alias("kept"),
    ]
    return metrics.select(
        "doc_id",
        *count_columns,
        *flag_columns,
        *limits,
        failed_rules.alias("failed_rules"),
    )
