"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualedger.sources.shared import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (two bigint columns ``a`` and ``b``).

    Returns one row per node that has an edge to another node: ``node`` and
    ``root``, the smallest node reachable from it. Alternates large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond"), which need a number of rounds logarithmic in the node count. Every
    step is a partial minimum per node and a join with it, so a node with many
    edges is spread over tasks. Edges with a null end and loops are ignored.
    """
    current = written(_ordered(edges.filter("a <> b").select("a", "b")), "edges")
    before = None
    while (now := _digest(current)) != before:
        before = now
        current = written(_small_star(written(_large_star(current), "edges")), "edges")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Every edge once, from its larger to its smaller end."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _to_smallest(both, both.filter("b > a"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    linked = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _ordered(linked.union(smallest.select("a", F.col("low").alias("b"))))


def _to_smallest(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _ordered(moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and a hash sum that any change of the edge set alters."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
