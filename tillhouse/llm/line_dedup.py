"""Deduplicate passages with content-defined chunking and overlapping line spans, using only built-in functions.

A rolling hash is computed over a few consecutive line hashes, and a chunk ends at each local minimum.
Boundaries depend only on nearby lines, so a passage is chunked the same way wherever it appears. However,
its edges share chunks with surrounding text, and a passage of a few long lines may contain no full chunk.

To cover these cases, each line also starts and ends a span: the shortest line range that meets the minimum
passage word count. Any passage that long is covered by its own spans, regardless of context. Fingerprints
identify candidate duplicate chunks and spans; only those candidates are compared byte for byte.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    flatten,
    get,
    inline,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_key,
    sanitise_text,
    word_count,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import materialize

WINDOW_LINES = 2
MIN_CHUNK_LINES = 2
MIN_PASSAGE_WORDS = 51


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once; Spark would otherwise recompute it for each array element."""
    return transform(array(value), fn)[0]


def _lines() -> Column:
    return split(sanitise_text(), "\n", -1)


def _get_chunk_lines(lines: Column, chunk: Column) -> Column:
    return transform(
        sequence(chunk["first"], chunk["last"]), lambda index: lines[index]
    )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the ``window`` line hashes ending at each line."""

    def rotate_lagged_hash(index: Column, lag: int) -> Column:
        lagged_hash = coalesce(get(hashes, index - lag), lit(0))
        return shiftleft(lagged_hash, lag).bitwiseOR(
            shiftrightunsigned(lagged_hash, 64 - lag)
        )

    def hash_window(line_hash: Column, index: Column) -> Column:
        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_lagged_hash(index, lag)),
            range(1, window),
            line_hash,
        )

    return transform(hashes, hash_window)


def _chunk_bounds(rolling: Column) -> Column:
    """Return the ``first`` and ``last`` line of each chunk. Chunks average three lines and have at least two."""
    last_index = size(rolling) - 1

    def is_chunk_end(index: Column) -> Column:
        is_local_min = (rolling[index] < get(rolling, index - 1)) & (
            rolling[index] < get(rolling, index + 1)
        )
        return (index == last_index) | (index < last_index - 1) & is_local_min

    def build_chunks(end_indices: Column) -> Column:
        def build_chunk(last: Column, chunk_index: Column) -> Column:
            return struct(
                coalesce(get(end_indices, chunk_index - 1) + 1, lit(0)).alias("first"),
                last.alias("last"),
            )

        return transform(end_indices, build_chunk)

    return _evaluate_once(
        F.filter(sequence(lit(0), last_index), is_chunk_end), build_chunks
    )


def _span_bounds(lines: Column, min_words: int) -> Column:
    """Return the ``first`` and ``last`` line of each span.

    Spans are the shortest line ranges with ``min_words`` words that start or end at each non-blank line.
    """

    def build_spans(word_to_line: Column) -> Column:
        def is_at_line_boundary(word_index: Column) -> Column:
            starts_line = ~word_to_line[word_index].eqNullSafe(
                get(word_to_line, word_index - 1)
            )
            return starts_line | ~word_to_line[word_index + (min_words - 1)].eqNullSafe(
                get(word_to_line, word_index + min_words)
            )

        def build_span(word_index: Column) -> Column:
            return struct(
                word_to_line[word_index].alias("first"),
                word_to_line[word_index + (min_words - 1)].alias("last"),
            )

        last_start = size(word_to_line) - min_words
        spans = transform(
            F.filter(sequence(lit(0), last_start), is_at_line_boundary), build_span
        )
        return when(last_start >= 0, spans).otherwise(array())

    def deduplicate_spans(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, index: ~span.eqNullSafe(get(sorted_spans, index - 1)),
        )

    # Cap counts at min_words: such a line is already a span by itself, so extra words don't affect the result.
    word_counts = transform(
        lines, lambda line: least(word_count(line), lit(min_words)).cast("int")
    )
    line_indices = transform(
        word_counts, lambda count, index: array_repeat(index, count)
    )
    return _evaluate_once(
        _evaluate_once(flatten(line_indices), build_spans), deduplicate_spans
    )


def _compute_fingerprints(
    texts: DataFrame, window: int, min_lines: int, min_words: int, fingerprint: Callable
) -> DataFrame:
    """Fingerprint every span, and every chunk with at least ``min_lines`` non-blank lines.

    Returns ``doc_id``, ``first``, ``last``, ``is_span`` and ``fingerprint``.
    """

    def fingerprint_chunks_and_spans(lines: Column, hashes: Column) -> Column:
        def fingerprint_if_eligible(range_hashes: Column) -> Column:
            return when(
                size(array_remove(range_hashes, 0)) >= min_lines,
                fingerprint(range_hashes),
            )

        def fingerprint_ranges(ranges: Column, is_span: bool) -> Column:
            def add_fingerprint(line_range: Column) -> Column:
                range_hashes = _get_chunk_lines(hashes, line_range)
                range_fingerprint = (
                    fingerprint(range_hashes)
                    if is_span
                    else _evaluate_once(range_hashes, fingerprint_if_eligible)
                )
                return line_range.withField("is_span", lit(is_span)).withField(
                    "fingerprint", range_fingerprint
                )

            return transform(ranges, add_fingerprint)

        chunks = _evaluate_once(_rolling_hashes(hashes, window), _chunk_bounds)
        return concat(
            fingerprint_ranges(chunks, False),
            fingerprint_ranges(_span_bounds(lines, min_words), True),
        )

    def fingerprint_document(lines: Column) -> Column:
        line_hashes = transform(
            lines,
            lambda line: when(line.rlike(WORD_PATTERN), xxhash64(line)).otherwise(0),
        )
        return _evaluate_once(
            line_hashes, lambda hashes: fingerprint_chunks_and_spans(lines, hashes)
        )

    return texts.select(
        "doc_id", inline(_evaluate_once(_lines(), fingerprint_document))
    ).filter("fingerprint IS NOT NULL")


def _group_chunks_by_document(chunks: DataFrame) -> DataFrame:
    """Collect each document's sorted ``chunks``. The result grows with the corpus, so it is never broadcast."""
    chunks_by_doc = chunks.groupBy("doc_id").agg(
        sort_array(collect_set(struct("first", "last"))).alias("chunks")
    )
    return chunks_by_doc.hint("shuffle_hash")


def _find_first_occurrences(passages: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct ``bytes`` value, plus any repeats that overlap it."""
    occurrences = passages.groupBy("doc_id", "bytes").agg(
        collect_list(struct("first", "last")).alias("places"),
        F.min("last").alias("end"),
    )
    first_in_doc = occurrences.withColumn(
        "places",
        F.filter("places", lambda occurrence: occurrence["first"] <= col("end")),
    )
    first_in_corpus = first_in_doc.groupBy("bytes").agg(
        F.min(struct("doc_id", "places")).alias("original")
    )
    return first_in_corpus.select("original.doc_id", inline("original.places"))


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping line ranges within each document and return their ``first`` and ``last`` lines."""
    doc_window = Window.partitionBy("doc_id").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = ranges.withColumn("is_apart", col("first") > max_previous_end)
    with_group_ids = with_gap_flags.withColumn(
        "run", count_if("is_apart").over(doc_window)
    )
    return with_group_ids.groupBy("doc_id", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _remove_chunks(lines: Column, chunks: Column) -> Column:
    """Return the lines outside the given chunks, which must be sorted."""

    def get_gap_lines(index: Column) -> Column:
        first = coalesce(get(chunks, index - 1)["last"] + 1, lit(0))
        last = coalesce(get(chunks, index)["first"], size(lines)) - 1
        return when(
            first <= last,
            _get_chunk_lines(lines, struct(first.alias("first"), last.alias("last"))),
        )

    return flatten(
        array_compact(transform(sequence(lit(0), size(chunks)), get_gap_lines))
    )


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = WINDOW_LINES,
    min_lines: int = MIN_CHUNK_LINES,
    fingerprint: Callable[[Column], Column] = xxhash64,
    min_words: int = MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Remove duplicate chunks and passages from the corpus, keeping the first occurrence of each.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_lines`` (before removal),
    ``removed_lines`` and ``removed_chunks``.

    Text is split on line feeds. A chunk with at least ``min_lines`` non-blank lines is removed if a
    byte-identical chunk occurs earlier in the corpus, ordered by ``doc_id`` and then by line. A passage of
    one or more lines is also removed if it starts and ends on non-blank lines, has at least ``min_words``
    words, and the same consecutive lines occur entirely before it. Shorter duplicates are only removed as
    chunks. ``removed_chunks`` lists the zero-based ``first`` and ``last`` line of each removed range, with
    overlaps merged. A weaker ``fingerprint`` of the line hashes affects performance but never results.

    Texts are chunked in full. Null and empty texts have zero lines and are returned unchanged; a text with
    all its lines removed becomes empty. Rows are deduplicated by ``doc_id``, and null ids are dropped.
    Other columns are ignored, and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}")
    texts = deduplicate_by_key(docs.select("doc_id", "text"))
    fingerprints = materialize(
        _compute_fingerprints(texts, window, min_lines, min_words, fingerprint)
    )
    join_keys = ["is_span", "fingerprint"]
    duplicate_fingerprints = (
        fingerprints.groupBy(*join_keys).count().filter("count > 1")
    )
    candidates = materialize(
        skew_aware_join(
            fingerprints, duplicate_fingerprints, join_keys, "left_semi"
        ).drop(*join_keys)
    )

    def add_chunk_bytes(lines: Column) -> Column:
        return transform(
            "chunks",
            lambda chunk: chunk.withField(
                "bytes", array_join(_get_chunk_lines(lines, chunk), "\n")
            ),
        )

    # Both joins reuse the same shuffle of the texts.
    passages = texts.join(_group_chunks_by_document(candidates), "doc_id").select(
        "doc_id", inline(_evaluate_once(_lines(), add_chunk_bytes))
    )
    ranges_to_remove = _group_chunks_by_document(
        _merge_overlapping_ranges(
            candidates.join(
                _find_first_occurrences(passages),
                ["doc_id", "first", "last"],
                "left_anti",
            )
        )
    )
    remaining_text = array_join(
        _evaluate_once(_lines(), lambda lines: _remove_chunks(lines, col("chunks"))),
        "\n",
    )
    removed_chunks = coalesce("chunks", array())
    return texts.join(ranges_to_remove, "doc_id", "left").select(
        "doc_id",
        when(isnull("chunks"), col("text")).otherwise(remaining_text).alias("text"),
        expr(
            r"bigint(if(text != '', octet_length(text) - octet_length(replace(text, '\n')) + 1, 0)) AS n_lines"
        ),
        aggregate(
            removed_chunks,
            lit(0).cast("long"),
            lambda acc, chunk: acc + chunk["last"] - chunk["first"] + 1,
        ).alias("removed_lines"),
        removed_chunks.alias("removed_chunks"),
    )
