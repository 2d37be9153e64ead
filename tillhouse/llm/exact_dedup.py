"""Exact deduplication by deterministic dictionary encoding of text blocks.

Based on the naming technique of Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns
in Strings, Trees and Arrays" (1972). Texts are split into fixed-size blocks, which are sorted to assign
equal blocks the same integer id. Adjacent ids are paired and encoded in the same way until each document
has a single id. Values are compared directly, so hash collisions cannot merge two texts. The text is
shuffled once, in small rows regardless of document length; later levels shuffle only integers.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    size,
    sort_array,
    when,
)

from tillhouse.llm.arrays import as_bytes
from tillhouse.llm.batches import (
    as_arrow_schema,
    limit_arrow_batch_size,
    chunks,
    map_chunks,
)
from tillhouse.llm.corpus import (
    WHITESPACE_BYTES,
    build_id_lookup,
    deduplicate_by_key,
    sanitise_text,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import materialize_with_metrics

BLOCK_BYTES = 512

# Sampling detects hot keys that are too frequent to sort in one task. It only affects partitioning.
_SAMPLE_FRACTION = 0.01
_MAX_FREQUENT_VALUES = 4096


def _remove_whitespace(texts: pa.Array) -> list[bytes]:
    return [text.translate(None, WHITESPACE_BYTES) for text in as_bytes(texts)]


def _blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split each normalised text into (``position``, ``value``) blocks. Empty text yields one empty block."""
    schema_ddl = "doc_id long, code_points long, position int, value binary"
    arrow_schema = as_arrow_schema(schema_ddl)
    limit_arrow_batch_size(texts.sparkSession)

    def split_into_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            blocks = [
                (row_index, position, text[start : start + block_bytes])
                for row_index, text in enumerate(_remove_whitespace(chunk["text"]))
                for position, start in enumerate(range(0, len(text) or 1, block_bytes))
            ]
            row_indices, positions, values = zip(*blocks)
            doc_columns = [
                column.take(np.array(row_indices))
                for column in (chunk["doc_id"], pc.utf8_length(chunk["text"]))
            ]
            yield pa.record_batch([*doc_columns, positions, values], arrow_schema)

    return texts.mapInArrow(split_into_blocks, schema_ddl)


def _pair_adjacent_ids(sequences: DataFrame) -> DataFrame:
    """Group each document's ids into consecutive pairs, padding an odd-length sequence with null."""
    pair_expr = (
        "named_struct('first', get(names, 2 * i), 'second', get(names, 2 * i + 1))"
    )
    pairs_expr = (
        f"transform(sequence(0, shiftright(size(names) - 1, 1)), i -> {pair_expr})"
    )
    return sequences.selectExpr(
        "doc_id", "code_points", f"posexplode({pairs_expr}) AS (position, value)"
    )


def _encode_level(
    docs: DataFrame, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split documents into values, assign each value an id, and return each document's id sequence as ``names``.

    A value's id is the position of its first row after sorting, which is independent of input order.
    The most frequent values get negative ids from a broadcast lookup instead, so their rows can be
    salted across partitions. A value that occurs only once in the corpus uniquely identifies its
    document, so that document's sequence is reduced to that single id.
    """
    sample_counts = (
        split_fn(docs.sample(_SAMPLE_FRACTION, seed=0))
        .groupBy("value")
        .count()
        .filter("count > 2")
    )
    hot_keys = sample_counts.orderBy(desc("count"), "value").limit(_MAX_FREQUENT_VALUES)
    sorted_hot_keys = hot_keys.agg(sort_array(collect_list("value")).alias("values"))
    rows = split_fn(docs).join(
        broadcast(sorted_hot_keys.selectExpr("posexplode(values) AS (listed, value)")),
        "value",
        "left",
    )
    rows = rows.withColumn("salt", when(isnotnull("listed"), col("doc_id")))
    sorted_rows = rows.repartition("value", "salt").sortWithinPartitions(
        "value", "salt"
    )
    sorted_rows = sorted_rows.withColumn("place", monotonically_increasing_id())

    value_window = Window.partitionBy("value", "salt")
    encoded_rows = sorted_rows.withColumns(
        {
            "name": coalesce(-1 - col("listed"), F.min("place").over(value_window)),
            "is_unique": isnull("listed") & (F.count("*").over(value_window) == 1),
        }
    )
    ordered_ids_expr = (
        "transform(sort_array(collect_list(struct(position, name))), each -> each.name)"
    )
    sequence_expr = f"if(any(is_unique), array(min(name) FILTER (WHERE is_unique)), {ordered_ids_expr}) AS names"
    return encoded_rows.groupBy("doc_id", "code_points").agg(expr(sequence_expr))


def _assign_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each document's final id (``name``) and its ``level``. Texts are equal if and only if both match."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    pending = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    split_fn = partial(_blocks, block_bytes=block_bytes)
    completed = []
    has_multiple_ids = size("names") > 1
    for level in count():
        sequences, metrics = materialize_with_metrics(
            _encode_level(pending, split_fn), unfinished=count_if(has_multiple_ids)
        )
        content_id_exprs = (f"{level} AS level", "names[0] AS name")
        completed.append(
            sequences.filter(~has_multiple_ids).selectExpr(
                "doc_id", "code_points", *content_id_exprs
            )
        )
        if not metrics["unfinished"]:
            return reduce(DataFrame.union, completed)
        pending = sequences.filter(has_multiple_ids)
        split_fn = _pair_adjacent_ids


def _group_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    content_ids = _assign_content_ids(docs, block_bytes)
    groups = content_ids.groupBy("level", "name").agg(
        expr("min_by(doc_id, (-code_points, doc_id)) AS keep_id"),
        F.count("*").alias("group_size"),
    )
    docs_with_groups = skew_aware_join(content_ids, groups, ["level", "name"])
    return docs_with_groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def normalise_texts(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the ``normalised`` UTF-8 bytes that ``find_exact_duplicates`` compares."""
    texts = deduplicate_by_key(docs.select("doc_id", "text")).withColumn(
        "text", sanitise_text()
    )
    return map_chunks(
        texts,
        lambda chunk: {"normalised": _remove_whitespace(chunk)},
        "normalised binary",
    )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the retained copy's id), ``group_size`` and ``kept`` for each document.

    Texts of any length are duplicates if they match after removing ASCII whitespace, so null, empty and
    blank texts form one group. The copy with the most code points is kept, with ties broken by smallest id.

    Rows are deduplicated by ``doc_id``, and null ids are dropped. Columns other than ``doc_id`` and
    ``text`` are ignored. Empty input produces empty output.
    """
    return _group_duplicates(
        deduplicate_by_key(docs.select("doc_id", "text")), block_bytes
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    docs = deduplicate_by_key(docs)
    duplicate_ids = build_id_lookup(
        _group_duplicates(docs, block_bytes).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
