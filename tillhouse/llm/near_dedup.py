"""Near-duplicate detection using a chosen-path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree
node selects a position in the MinHash signature and partitions its documents by the token there, so
similar documents tend to follow the same path. Oversized nodes are split again, the members of a leaf
are compared exhaustively, and enough independent trees are built to reach the target recall.

Only connected components are needed, which keeps the cost linear for large groups of duplicates.
Identical sets are deduplicated by a 128-bit digest before the trees are built. Leaf members are first
compared with one pivot, and pairs that are already connected are not compared again. Every edge
between two sets is verified against both full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise
from math import ceil, comb, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import as_bytes, intersection_sizes
from tillhouse.llm.batches import map_chunks
from tillhouse.llm.corpus import (
    broadcast_if_small,
    materialise_and_count,
    build_id_lookup,
    deduplicate_by_key,
    sanitise_text,
)
from tillhouse.llm.shingles import (
    SKETCH_COLUMNS,
    TOKEN_TYPE,
    build_exact_shingle_sets,
    sketch,
)
from tillhouse.llm.tiles import search_tiles, assign_tiles
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_aware_join, semi_join, disable_broadcast
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Approximate limits per side of a tile that compares full sets. A single long document may exceed the byte limit.
SLICE_BYTES = 1024**2
SLICE_DOCUMENTS = 256
# Approximate maximum number of edges each task contracts before components are merged across tasks.
LINKS_PER_MERGE_TASK = 1_000_000
MIN_MERGE_TASKS = 4
# Approximate maximum number of full leaves per side of a tile that compares sketches.
LEAVES_PER_SLICE = 8


@dataclass(frozen=True)
class ChosenPathSettings:
    """Similarity threshold and search parameters for the chosen-path join.

    ``recall`` is the minimum probability of finding a pair that is exactly ``min_percent`` similar, even
    if all its nodes are oversized. Nodes always split down to ``min_depth``, and continue to ``max_depth``
    while they hold more than ``leaf_size`` documents. A leaf that is still larger is compared in several tiles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.9999
    tokens: int = 128
    min_depth: int = 4
    max_depth: int = 6
    leaf_size: int = 128
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.min_percent <= 100
            and 0 < self.recall < 1
            and 1 <= self.min_depth <= self.max_depth
        ):
            raise ValueError(
                f"{self} needs 0 < min_percent <= 100, 0 < recall < 1 and 1 <= min_depth <= max_depth"
            )
        if (
            min(self.shingle_words, self.tokens, self.leaf_size) < 1
            or not self.min_agreeing
        ):
            raise ValueError(
                f"{self} needs positive sizes, and enough tokens for its similarity and recall"
            )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial probabilities that a pair at the threshold matches on 0, 1, 2, ... tokens."""
        p, n = self.min_percent / 100, self.tokens
        return np.array([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])

    @property
    def min_agreeing(self) -> int:
        """The minimum matching tokens for a pair to be verified. Uses a tenth of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 10
            )
        )

    @property
    def trees(self) -> int:
        """The minimum number of trees needed to reach the target recall."""
        match_probs = self._agreement_chances()[self.min_agreeing :]
        miss_probs = (
            1
            - (np.arange(self.min_agreeing, self.tokens + 1) / self.tokens)
            ** self.max_depth
        )
        return next(
            n_trees
            for n_trees in count(1)
            if match_probs @ (1 - miss_probs**n_trees) >= self.recall
        )


def _extend_paths(
    members: DataFrame, levels: int, settings: ChosenPathSettings
) -> DataFrame:
    """Compute each member's ``path`` below its ``node``.

    A node's hash selects a signature token, and the two are hashed together to give the child id.
    """
    width = TOKEN_TYPE.itemsize
    nodes = ["node", *(f"child_{level}" for level in range(levels))]
    for parent, child in pairwise(nodes):
        token = f"substring(signature, int(pmod({parent}, {settings.tokens})) * {width} + 1, {width})"
        members = members.withColumn(child, expr(f"xxhash64({parent}, {token})"))
    return members.select("doc_id", array(*nodes[1:]).alias("path"))


def _assign_leaves(sets: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Return ``doc_id``, leaf ``node`` and leaf ``size`` for all trees, omitting leaves with a single member."""
    trees = sets.select(
        "doc_id",
        "signature",
        explode(sequence(lit(1), lit(settings.trees))).alias("tree"),
    )
    members = _extend_paths(
        trees.withColumn("node", xxhash64(lit(settings.seed), "tree")),
        settings.min_depth,
        settings,
    )
    members = members.select(
        "doc_id", col("path")[settings.min_depth - 1].alias("node")
    )
    is_oversized = col("size") > settings.leaf_size
    extra_levels = settings.max_depth - settings.min_depth
    leaves = []
    for level in count():
        sizes = disable_broadcast(
            members.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        )
        members, metrics = materialize_with_metrics(
            skew_aware_join(members, sizes, ["node"]), crowded=count_if(is_oversized)
        )
        if level == extra_levels or not metrics["crowded"]:
            return reduce(DataFrame.unionByName, leaves, members.drop("path"))
        leaves.append(members.filter(~is_oversized).drop("path"))
        members = members.filter(is_oversized)
        if not level:
            with_signatures = sets.join(
                broadcast_if_small(members, metrics["crowded"]), "doc_id"
            )
            members = _extend_paths(with_signatures, extra_levels, settings)
        members = members.select("doc_id", "path", col("path")[level].alias("node"))


def _find_candidate_blocks(
    tile: pa.RecordBatch, min_agreeing: int, min_percent: int
) -> np.ndarray:
    """Return the block pairs containing a probe and a target with similar sketches but different components."""
    component, main, block, size = (
        tile[name].to_numpy() for name in ("component", "main", "block", "n_shingles")
    )
    tokens = np.frombuffer(b"".join(as_bytes(tile["signature"])), TOKEN_TYPE).reshape(
        len(tile), -1
    )
    is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    is_similar = np.zeros((len(probes), len(targets)), bool)
    target_tokens = tokens[targets]
    for row, probe_tokens in enumerate(tokens[probes]):
        is_similar[row] = (probe_tokens == target_tokens).sum(
            axis=1, dtype=np.int16
        ) >= min_agreeing
    rows, columns = np.nonzero(is_similar)
    probe, target = probes[rows], targets[columns]
    # Members outside the main component are both probes and targets, so keep only one direction of each pair.
    is_candidate = (component[target] == main[target]) | (
        component[target] < component[probe]
    )
    is_candidate &= 100 * np.minimum(
        size[probe], size[target]
    ) >= min_percent * np.maximum(size[probe], size[target])
    pairs = np.sort([block[probe[is_candidate]], block[target[is_candidate]]], axis=0)
    return np.unique(pairs, axis=1) if pairs.shape[1] > 1 else pairs


def _contract_to_stars(links: np.ndarray) -> np.ndarray:
    """Contract each component to a star graph, with one edge from each document to the component's smallest id."""
    doc_ids, endpoints = np.unique(links, return_inverse=True)
    root = np.arange(len(doc_ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([doc_ids, doc_ids[root]])


def _find_exact_edges(tile: pa.RecordBatch, width: int, min_percent: int) -> np.ndarray:
    """Find edges between a tile's probes and targets by exact Jaccard similarity, and contract them to stars."""
    doc_id = tile["doc_id"].to_numpy()
    is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)
    sets = build_exact_shingle_sets(tile["text"], width)
    probes = sets.keep_lists(is_probe)
    targets = sets.keep_lists(~is_probe)
    overlap = intersection_sizes(probes, targets)
    rows, columns = np.nonzero(
        100 * overlap >= min_percent * (probes.sizes[:, None] + targets.sizes - overlap)
    )
    return _contract_to_stars(
        np.stack([doc_id[is_probe][rows], doc_id[~is_probe][columns]])
    )


def _merge_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    yield pa.record_batch(
        list(_contract_to_stars(np.hstack([np.empty((2, 0), np.int64), *links]))),
        ["doc_id", "component"],
    )


def _merge_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of each linked ``doc_id``, contracting edges per partition before the global merge."""
    links, n_links = materialise_and_count(links.filter("doc_id != component"))
    partitioned = links.repartition(
        max(MIN_MERGE_TASKS, ceil(n_links / LINKS_PER_MERGE_TASK))
    )
    contracted = partitioned.mapInArrow(_merge_locally, links.schema)
    return connected_components(contracted, "doc_id", "component").toDF(
        "doc_id", "component"
    )


class _ComponentBuilder:
    """Builds connected components of distinct sets that share leaves. ``components`` holds the sets linked so far."""

    def __init__(self, texts: DataFrame, sets: DataFrame, settings: ChosenPathSettings):
        self.texts = texts
        self.sets = sets
        self.paths = settings
        self.slice_sketches = LEAVES_PER_SLICE * settings.leaf_size
        self.components = sets.limit(0).selectExpr("doc_id", "doc_id AS component")

    def link(self, leaves: DataFrame) -> DataFrame:
        """Compare against pivots while that reduces the work in oversized leaves, then compare the remaining pairs."""
        # The document that shares leaves with the most others is likely the original of those near-duplicates.
        centrality = F.sum("size").over(Window.partitionBy("doc_id"))
        pivots = self._try_pivots(
            leaves.withColumns({"component": col("doc_id"), "rank": centrality})
        )
        previous_max, (members, max_outside) = inf, self._unsettled(leaves)
        while self.slice_sketches < max_outside < 0.9 * previous_max:
            random_rank = xxhash64("doc_id", lit(max_outside))
            self._try_pivots(
                members.filter(col("outside") > self.slice_sketches).withColumn(
                    "rank", random_rank
                )
            )
            previous_max, (members, max_outside) = max_outside, self._unsettled(members)
        if max_outside:
            self._compare_exhaustively(members.drop("outside"), pivots)
        return self.components

    def _try_pivots(self, members: DataFrame) -> DataFrame:
        """Compare each document with its most frequent ``pivot``. A leaf's pivot is its highest-``rank`` member."""
        rank = struct("rank", "doc_id")
        pivots = members.groupBy("node").agg(
            max_by("doc_id", rank).alias("pivot"),
            max_by("component", rank).alias("pivot_component"),
        )
        unlinked = skew_aware_join(
            members.drop("rank"), disable_broadcast(pivots), ["node"]
        ).filter("component != pivot_component")
        expected_collisions = (
            self.paths.trees * (self.paths.min_percent / 100) ** self.paths.max_depth
        )
        collisions = (
            unlinked.groupBy("doc_id", "pivot")
            .count()
            .filter(col("count") >= expected_collisions / 2)
        )
        top_pivot = max_by("pivot", struct("count", "pivot")).alias("pivot")
        probes, n_probes = materialise_and_count(
            collisions.groupBy("doc_id").agg(top_pivot)
        )
        if n_probes:
            self._confirm(probes, probes.withColumn("doc_id", col("pivot")).distinct())
        return probes

    def _unsettled(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return the members of multi-component leaves, and the maximum count outside a leaf's ``main`` component."""
        labelled = members.select("node", "doc_id").join(
            disable_broadcast(self.components), "doc_id", "left"
        )
        labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
        component_sizes = labelled.groupBy("node", "component").count()
        leaf_stats = component_sizes.groupBy("node").agg(
            expr("max_by(component, (count, component)) AS main"),
            expr("sum(count) - max(count) AS outside"),
        )
        unresolved = skew_aware_join(
            labelled, disable_broadcast(leaf_stats.filter("outside > 0")), ["node"]
        )
        unresolved, metrics = materialize_with_metrics(
            unresolved, most=F.max("outside")
        )
        return unresolved, metrics["most"] or 0

    def _blocks(self, members: DataFrame, pivots: DataFrame) -> DataFrame:
        """Assign documents to leaf-sized blocks, grouped by component or by the pivot they failed to match."""
        group_key = when(
            expr("component = doc_id"), xxhash64(coalesce("pivot", "doc_id"))
        )
        documents = (
            members.select("doc_id", "component")
            .distinct()
            .join(disable_broadcast(pivots), "doc_id", "left")
        )
        documents = documents.select(
            "doc_id", group_key.otherwise(col("component")).alias("family")
        )
        salted_key = f"xxhash64(family, pmod(xxhash64(doc_id), ceil(count / {self.paths.leaf_size})))"
        # The high bits encode the group size, so blocks from larger groups sort last.
        block = f"shiftleft(bigint(log2(count)), 56) | shiftrightunsigned({salted_key}, 8) AS block"
        group_sizes = disable_broadcast(documents.groupBy("family").count())
        return skew_aware_join(documents, group_sizes, ["family"]).selectExpr(
            "doc_id", block
        )

    def _compare_exhaustively(self, members: DataFrame, pivots: DataFrame) -> None:
        """Compare the sketches of all unconnected members within each leaf, and verify the similar pairs.

        Candidates are emitted as block pairs, and the smaller block's texts are sent to the larger block.
        Document pairs in a large near-duplicate cluster therefore exist only inside tasks, as matrix products.
        """
        blocks, n_rows = materialise_and_count(self._blocks(members, pivots))
        sides = members.selectExpr(
            "*",
            "explode(if(component = main, array(false), array(false, true))) AS is_probe",
        )
        sketches = self.sets.select("doc_id", "n_shingles", "signature").join(
            broadcast_if_small(blocks, n_rows), "doc_id"
        )
        tiles = assign_tiles(sides, "node", lit(1), self.slice_sketches).join(
            disable_broadcast(sketches), "doc_id"
        )
        search = partial(
            _find_candidate_blocks,
            min_agreeing=self.paths.min_agreeing,
            min_percent=self.paths.min_percent,
        )
        pairs, n_pairs = materialise_and_count(
            search_tiles(tiles.drop("node", "doc_id"), search).distinct()
        )
        if n_pairs:
            probes = blocks.join(
                disable_broadcast(pairs.toDF("block", "host")), "block"
            ).select("doc_id", "host")
            self._confirm(
                probes,
                semi_join(
                    disable_broadcast(blocks), pairs.toDF("guest", "block"), ["block"]
                ),
            )

    def _confirm(self, probes: DataFrame, targets: DataFrame) -> None:
        """Verify probes against targets in the same group, and merge the components of matching pairs.

        Both inputs have two columns: ``doc_id`` and a group key.
        """
        sides = probes.select("*", lit(True)).union(targets.select("*", lit(False)))
        sizes = disable_broadcast(self.sets.select("doc_id", "n_bytes"))
        with_sizes = sides.toDF("doc_id", "meeting", "is_probe").join(sizes, "doc_id")
        weight = least(
            greatest("n_bytes", lit(SLICE_BYTES // SLICE_DOCUMENTS)), lit(SLICE_BYTES)
        )
        assignments = assign_tiles(with_sizes, "meeting", weight, SLICE_BYTES).select(
            "tile", "doc_id", "is_probe"
        )
        tiles = self.texts.join(build_id_lookup(assignments), "doc_id")
        search = partial(
            _find_exact_edges,
            width=self.paths.shingle_words,
            min_percent=self.paths.min_percent,
        )
        self.components = _merge_components(
            self.components.union(search_tiles(tiles, search))
        )


def _find_components(docs: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    permutations = (
        np.random.default_rng(settings.seed).integers(
            2**32, size=settings.tokens, dtype=np.uint32
        )
        | 1
    )
    sketch_fn = partial(sketch, width=settings.shingle_words, permutations=permutations)
    sketches = materialize(map_chunks(texts, sketch_fn, SKETCH_COLUMNS))
    equal_sets = sketches.filter("n_shingles > 0").groupBy(
        "set_digest", "n_shingles", "signature"
    )
    sets = materialize(
        equal_sets.agg(
            F.min("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes")
        )
    )

    components = disable_broadcast(
        _ComponentBuilder(texts, sets, settings).link(_assign_leaves(sets, settings))
    )
    labels = sets.join(components, "doc_id", "left").selectExpr(
        "set_digest", "coalesce(component, doc_id) AS component"
    )
    labelled = skew_aware_join(
        sketches.select("doc_id", "n_shingles", "set_digest"),
        disable_broadcast(labels),
        ["set_digest"],
        "left",
    )
    labelled = labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
    )
    return labelled.withColumn("kept", col("doc_id") == col("component_id"))


def find_near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per document.

    Each document is represented by its set of word shingles after lower-casing A-Z, without truncation.
    A text with too few words forms a single shingle. A null, empty or blank text has no shingles and
    matches nothing. Two documents are linked if their Jaccard similarity is at or above the threshold.

    Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Columns other than
    ``doc_id`` and ``text`` are ignored. Empty input produces empty output.
    """
    return _find_components(deduplicate_by_key(docs.select("doc_id", "text")), settings)


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as ``kept``, preserving all columns."""
    docs = deduplicate_by_key(docs)
    duplicate_ids = build_id_lookup(
        _find_components(docs, settings).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
