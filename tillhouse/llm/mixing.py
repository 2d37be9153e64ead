"""Mixing sources to target weights by Sainte-Laguë apportionment. Built-in functions only.

Each source's documents are laid end to end in a seeded order, once per epoch, and cut into blocks of
equally many words. The blocks of the mix are seats, and the sources' targets are votes: seats go to
the highest quotients ``target / (2 * seats_won + 1)``. That gives every source a whole quota of blocks
in every shard, which it fills with its next blocks. Texts are read once and never shuffled, and no
step gathers a source's documents, or the list of sources, in one place.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.llm.corpus import (
    build_id_lookup,
    deduplicate_by_key,
    sanitise_text,
    word_count,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordering import with_running_totals
from tillhouse.storage.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class MixSettings:
    """The mix holds ``corpus_share`` times the corpus's words, and no word more than ``max_epochs`` times."""

    corpus_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 32
    shard_blocks: int = 2**18
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.corpus_share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(f"{self} needs positive sizes")


class MixResult(NamedTuple):
    """The result, from three sides.

    ``documents``: ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` with repeats, ``source``.
    ``quotas``: the ``blocks`` of each ``source`` in each ``shard``.
    ``spans``: what each ``shard`` holds, as ``n_words`` of a ``doc_id`` from ``first_word``, by ``epoch``.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame


def _source_key() -> Column:
    """The source as a join key that is never null, and that sorts by code point with the null source last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("null")).alias(
        "source_key"
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Each ``source``, by code point and null last, with the next ``weight`` of a repeating cycle."""
    numbered = with_running_totals(
        docs.select("source").distinct(), [_source_key()], place=lit(1)
    )
    weights = lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[(col("place") - 1) % len(cycle)].alias("weight")
    )


def _with_targets(sources: DataFrame, words: float, all_caps: int) -> DataFrame:
    """Share ``words`` by weight; a source stops at its ``cap``, and its excess goes to the others by weight.

    Sources fill up in the order of cap per weight. Supposing any number of them to be full gives a
    lower bound on the words per weight that the others get, and the right number gives the greatest.
    """
    order = [desc(col("cap") / col("weight")), "source_key"]
    giving = sources.filter("cap > 0")
    still_open = with_running_totals(
        giving, order, open_cap=col("cap"), open_weight=col("weight")
    )
    level = (
        still_open.agg(
            F.max((words - all_caps + col("open_cap")) / col("open_weight"))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(col("cap").cast("double"), col("weight") * level)
    )


def apportion(parties: DataFrame, key: str, seats: int) -> DataFrame:
    """Add the ``seats`` that each row wins with its ``votes`` by Sainte-Laguë, up to its ``max_seats``.

    The result lies between the rounded shares of a slightly smaller and a slightly larger house. So only
    the quotients in between are ranked, a few per party however many seats there are. Ties go to the
    smaller key. ``max_seats`` is meant for the margin: seats that it frees beyond that stay empty.
    """
    count, votes = parties.agg(F.count("*"), F.sum("votes")).first()

    def rounded_share(house: int) -> Column:
        return least(
            floor(col("votes") * (max(house, 0) / (votes or 1)) + 0.5), col("max_seats")
        )

    bounded = parties.withColumns(
        {"sure": rounded_share(seats - count), "most": rounded_share(seats + count)}
    )
    bounded, measured = materialize_with_metrics(bounded, sure=F.sum("sure"))
    contested = bounded.filter("most > sure").selectExpr(
        key, "votes", "explode(sequence(sure, most - 1)) AS won"
    )
    ranked = with_running_totals(
        contested, [expr("votes / (2 * won + 1)").desc(), key], place=lit(1)
    )
    awarded = (
        ranked.filter(col("place") <= seats - (measured["sure"] or 0))
        .groupBy(key)
        .count()
    )
    return bounded.join(awarded, key, "left").selectExpr(
        *parties.columns, "sure + coalesce(count, 0) AS seats"
    )


def _shard_index_sql(block: str, shards: int) -> str:
    """Shards take the seats in bands of falling quotients, so every run of shards has the mix's proportions."""
    return f"(2 * {block} + 1) * {shards} div (2 * seats)"


def _compute_quotas(sources: DataFrame, shards: int) -> DataFrame:
    """Each source's ``first_block`` and number of ``blocks`` in every shard where it has any."""
    steps = sources.filter("seats > 0").selectExpr(
        "*", f"explode(sequence(0L, least(seats, {shards}) - 1)) AS step"
    )
    served = steps.withColumn(
        "shard", expr(f"if(seats < {shards}, {_shard_index_sql('step', shards)}, step)")
    )
    first, end = (
        f"(2 * seats * {shard} + {shards} - 1) div (2 * {shards})"
        for shard in ("shard", "(shard + 1)")
    )
    return served.selectExpr(
        "source_key",
        "source",
        "shard",
        f"{first} AS first_block",
        f"{end} - {first} AS blocks",
    )


def _split_into_spans(
    laid_out: DataFrame, quotas: DataFrame, shards: int, settings: MixSettings
) -> DataFrame:
    """Cut each epoch's copy of a document, words ``start`` to ``end`` of its source, by the quotas' blocks."""
    width = settings.block_words
    copies = laid_out.filter("size > 0").selectExpr(
        "*", f"explode(sequence(0, {settings.max_epochs - 1})) AS epoch"
    )
    copies = copies.withColumn(
        "start", expr("epoch * source_size + words_so_far - size - source_start")
    )
    drawn = copies.withColumn(
        "end", expr(f"least(start + size, seats * {width})")
    ).filter("start < end")
    blocks = f"sequence(start div {width}, (end - 1) div {width})"
    reached = f"explode(array_distinct(transform({blocks}, block -> {_shard_index_sql('block', shards)}))) AS shard"
    placed = drawn.selectExpr("doc_id", "source_key", "epoch", "start", "end", reached)
    first = f"greatest(start, first_block * {width})"
    last = f"least(end, (first_block + blocks) * {width})"
    return skew_aware_join(placed, quotas, ["source_key", "shard"]).selectExpr(
        "shard",
        "doc_id",
        "epoch",
        f"{first} - start AS first_word",
        f"{last} - {first} AS n_words",
    )


def _build_mix(docs: DataFrame, weights: DataFrame, settings: MixSettings) -> MixResult:
    sized = materialize(
        docs.select(
            "doc_id", "source", _source_key(), word_count(sanitise_text()).alias("size")
        )
    )
    seeded_order = ["source_key", xxhash64("doc_id", lit(settings.seed)), "doc_id"]
    stream = materialize(
        with_running_totals(sized, seeded_order, words_so_far=col("size"))
    )

    sources = stream.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"),
        expr("min(words_so_far - size) AS source_start"),
    )
    given = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sources.join(given, "source_key", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    capped = sources.withColumn(
        "cap", expr(f"if(weight > 0, source_size * {settings.max_epochs}, 0)")
    )
    sources, supply = materialize_with_metrics(
        capped, words=sum_or_zero("source_size"), caps=sum_or_zero("cap")
    )
    words = min(settings.corpus_share * supply["words"], supply["caps"])
    sources = _with_targets(sources, words, supply["caps"])
    seats = round(words / settings.block_words)
    parties = sources.selectExpr(
        "*", "target AS votes", f"ceil(cap / {settings.block_words}) AS max_seats"
    )
    sources = materialize(apportion(parties, "source_key", seats))

    shards = max(ceil(seats / settings.shard_blocks), 1)
    quotas = _compute_quotas(sources, shards)
    laid_out = skew_aware_join(stream, sources.drop("source"), ["source_key"])
    spans = _split_into_spans(laid_out, quotas, shards, settings)
    taken = spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    documents = laid_out.join(taken, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )
    return MixResult(documents, quotas.select("shard", "source", "blocks"), spans)


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixResult:
    """Mix documents by ``source``, with ``weights`` as rows of ``source`` and ``weight``.

    A source's taken words come within about a block of its target, and reruns agree. The null source is
    a source like any other, and one without a positive weight gives nothing. Sizes count the words of
    whole texts; a null or empty text has size 0 and is never taken.

    Rows without a ``doc_id`` are left out, and rows that share one count once. Other columns are ignored,
    and no rows give no rows.
    """
    return _build_mix(
        deduplicate_by_key(docs.select("doc_id", "source", "text")), weights, settings
    )


def resample_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """The documents with all their columns, each as often as ``mix_sources`` takes it.

    A source's last block may end inside a document. That copy is whole if half of it or more was taken,
    and left out otherwise.
    """
    docs = deduplicate_by_key(docs)
    taken = _build_mix(docs, weights, settings).documents.filter(
        "size > 0 AND 2 * taken >= size"
    )
    copies = build_id_lookup(
        taken.selectExpr("doc_id", "(2 * taken + size) div (2 * size) AS copies")
    )
    chosen = docs.select("doc_id", struct("*").alias("row")).join(copies, "doc_id")
    return chosen.selectExpr("inline(array_repeat(row, int(copies)))")
