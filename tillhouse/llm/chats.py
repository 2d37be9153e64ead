"""Deduplicate cumulative chat log snapshots and format them as training text, using only built-in functions.

Many services log a conversation again, under a new id, after every reply. Training on all snapshots
would repeat the early turns many times. A rolling hash over the turns assigns a 128-bit key to every
conversation prefix, and an anti-join drops conversations whose key matches a prefix of a longer one.
Deduplication shuffles only digests; the text is shuffled once, for rendering.

Conversations are processed in parts, so even a very long one is distributed across many tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    lag,
    length,
    lit,
    replace,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import materialise_and_count, sanitise_text
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import materialize

TURNS_PER_PART = 1024

_PART_KEYS = ["conv_id", "stretch"]
_HASH_COLUMNS = ["hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def escaped(self, text: Column) -> Column:
        """Insert a space into any template markers in logged text to prevent turn injection."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text


def _prepare_turns(
    logs: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    role = coalesce(col("role").cast("string"), lit(template.missing_role))
    turns = logs.select(
        "conv_id", turn.alias("turn"), role.alias("role"), sanitise_text().alias("text")
    )
    digest_expr = "unhex(sha2(concat(length(role), ':', role, text), 256)) AS digest"
    # Assign null turn numbers to the first part so they don't split a normal-sized conversation.
    part_key_expr = f"if(turn = {2**63 - 1}, 0, turn div {turns_per_part}) AS stretch"
    return turns.filter("conv_id IS NOT NULL").selectExpr(
        "*", part_key_expr, digest_expr
    )


def _split_oversized_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split parts inflated by tied turn numbers or duplicates into groups of about ``turns_per_part`` distinct rows.

    Ties are ordered by digest, so range-bucketing on its leading bytes distributes them evenly and
    preserves their order. Only the bucket counts are processed in a single task.
    """
    oversized_parts, oversized_count = materialise_and_count(
        turns.groupBy(*_PART_KEYS)
        .count()
        .filter(col("count") > turns_per_part)
        .drop("count")
    )
    if not oversized_count:
        return turns
    turns_to_split = materialize(
        skew_aware_join(turns, oversized_parts, _PART_KEYS, "left_semi").distinct()
    )
    with_tie_counts = skew_aware_join(
        turns_to_split,
        turns_to_split.groupBy("conv_id", "turn").count(),
        ["conv_id", "turn"],
    )
    digest_prefix = "bigint(conv(hex(substring(digest, 1, 4)), 16, 10))"
    bucketed_turns = with_tie_counts.selectExpr(
        *turns.columns,
        f"shiftright({digest_prefix} * ceil(count / {turns_per_part}), 32) AS band",
    )
    bucket_keys = [*_PART_KEYS, "turn", "band"]
    row_offset = F.sum("count").over(
        Window.partitionBy(*_PART_KEYS).orderBy("turn", "band")
    ) - col("count")
    subparts = (
        bucketed_turns.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, floor(row_offset / turns_per_part).alias("run"))
    )
    unsplit_turns = skew_aware_join(
        turns, oversized_parts, _PART_KEYS, "left_anti"
    ).withColumn("run", lit(0))
    all_turns = unsplit_turns.unionByName(
        bucketed_turns.join(subparts, bucket_keys).drop("band")
    )
    return all_turns.withColumn("stretch", struct("stretch", "run")).drop("run")


def _aggregate_preceding_parts(parts: DataFrame, **aggregates: Column) -> DataFrame:
    """Given one row per part, compute each aggregate over the conversation's preceding parts (0 for the first)."""
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return parts.select(
        *_PART_KEYS,
        *(
            coalesce(agg.over(preceding_window), lit(0)).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Compute two hashes of each turn's position and content. A prefix's key is the XOR of its turn hashes."""
    digests = materialize(turns.select(*_PART_KEYS, "turn", "digest").distinct())
    part_sizes = digests.groupBy(*_PART_KEYS).count()
    part_offsets = _aggregate_preceding_parts(
        part_sizes, turns_before=F.sum("count"), part=count("*")
    )
    position = col("turns_before") + row_number().over(
        Window.partitionBy(*_PART_KEYS).orderBy("turn", "digest")
    )
    indexed_turns = digests.join(part_offsets, _PART_KEYS).withColumn("place", position)
    hash_exprs = (
        xxhash64(lit(column), "place", "digest").alias(column)
        for column in _HASH_COLUMNS
    )
    return materialize(indexed_turns.select(*_PART_KEYS, "part", "place", *hash_exprs))


def _find_maximal_conversations(turn_hashes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``copies`` for each distinct conversation that is not a prefix of a longer one."""
    xor_aggs = [bit_xor(column).alias(column) for column in _HASH_COLUMNS]
    part_hashes = turn_hashes.groupBy(*_PART_KEYS).agg(*xor_aggs)
    preceding_hashes = _aggregate_preceding_parts(
        part_hashes,
        **{f"carried_{column}": bit_xor(column) for column in _HASH_COLUMNS},
    )
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # XORing out the current turn's hash leaves the key of the preceding turns, which form a proper prefix.
    prefix_exprs = (
        bit_xor(column)
        .over(running_window)
        .bitwiseXOR(expr(f"{column} ^ carried_{column}"))
        .alias(column)
        for column in _HASH_COLUMNS
    )
    prefix_hashes = (
        turn_hashes.join(preceding_hashes, _PART_KEYS).select(*prefix_exprs).distinct()
    )
    conversation_hashes = part_hashes.groupBy("conv_id").agg(*xor_aggs)
    distinct_conversations = conversation_hashes.groupBy(*_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    return distinct_conversations.join(prefix_hashes, _HASH_COLUMNS, "left_anti").drop(
        *_HASH_COLUMNS
    )


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(lit(template.opening), template.escaped(col("role")), lit("\n"))
    body = concat(template.escaped(col("text")), lit(template.closing))
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn", "digest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered = turns.withColumns(
        {"piece": concat(header, body, lit("\n")), "body_length": length(body)}
    )
    rendered = rendered.withColumn(
        "end", F.sum(length("piece")).over(running_window) - 1
    )
    trained_span = when(
        col("role") == template.trained_role,
        expr("struct(end - body_length AS start, end)"),
    )
    return rendered.groupBy(*_PART_KEYS, "part", "copies").agg(
        count("*").alias("n_turns"),
        expr(
            "array_join(transform(sort_array(collect_list((end, piece))), each -> each.piece), '') AS text"
        ),
        sort_array(collect_list(trained_span)).alias("trained_spans"),
    )


def format_chats(
    logs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in logs with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Returns ``conv_id``, ``part``, ``n_turns``, ``copies``, ``text`` and ``trained_spans``. The spans are
    zero-based, end-exclusive code point ranges covering the trained role's replies and closing markers.
    Each conversation produces one row with ``part`` 0, unless its turn count or turn numbers go beyond
    ``turns_per_part``, in which case it is split into ordered parts. Duplicate conversations keep the
    smallest id and are counted in ``copies``. Comparison uses roles, texts and their order, not turn numbers.

    Rows with a null ``conv_id`` and duplicate rows are dropped. Null text is treated as empty, a null role
    becomes the template's ``missing_role``, and a null turn sorts last among the first ``turns_per_part``
    turn numbers. Distinct rows with the same turn number are all kept, ordered by digest. Text is never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    turns = _split_oversized_parts(
        _prepare_turns(logs, template, turns_per_part), turns_per_part
    )
    turn_hashes = _hash_turns(turns)
    retained_parts = skew_aware_join(
        turn_hashes.select(*_PART_KEYS, "part").distinct(),
        _find_maximal_conversations(turn_hashes),
        ["conv_id"],
    )
    retained_turns = turns.repartition(*_PART_KEYS).join(retained_parts, _PART_KEYS)
    previous_turn = lag(struct("turn", "digest")).over(
        Window.partitionBy(*_PART_KEYS).orderBy("turn", "digest")
    )
    deduplicated_turns = retained_turns.withColumn("before", previous_turn).filter(
        "NOT before <=> struct(turn, digest)"
    )
    return _render(deduplicated_turns, template).select(
        "conv_id", "part", "n_turns", "copies", "text", "trained_spans"
    )
