"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths shrink
geometrically, the edge list never grows, and no step collects a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from tillhouse.operators.joins import skew_aware_join, disable_broadcast
from tillhouse.storage.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    return skew_aware_join(
        edges, disable_broadcast(parents), ["low"], "left"
    ).selectExpr("high", "coalesce(parent, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    edges_with_parent = skew_aware_join(edges, disable_broadcast(parents), ["high"])
    return edges_with_parent.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), count("*").alias("degree"))
    )
    return nodes.filter("smallest < node AND degree > 1").isEmpty()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by the component's smallest node."""
    endpoints = (src_col, dst_col)
    canonical_edges = input_edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = materialize(canonical_edges.filter("high > low").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = edges.selectExpr("high AS node", "low AS component")
    return members.union(edges.select("low", "low").distinct())
