"""Connected groups of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwise.session import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) with the smallest neighbour of u beside it."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u")


def _settled(edges: DataFrame) -> bool:
    """Whether every edge leads from a node with no other edge to the root of its group."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("root"))
    ends = ends.union(edges.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("root").alias("root")).where("up + root > 1").isEmpty()


def connected_groups(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, group`` for every node of ``edges``; ``group`` is the smallest node reachable from it.

    Star contraction: each round hangs the larger neighbours of every node on its
    smallest one, then does the same with the smaller neighbours. A chain shrinks
    geometrically, so a few rounds settle even very long ones; rounds go on until
    every node hangs on the root of its group. Each round is stored, a node with very many edges is reduced by
    partial aggregation, and the join back is one that adaptive execution can split.
    Edges with a null end are ignored; a node with only an edge to itself is its own group.
    """
    edges = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null")
    nodes = edges.select("u").union(edges.select("v")).distinct()
    now = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "groups")
    while not _settled(now):
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        near = _least_neighbour(larger)
        smaller = near.select("u", F.col("least").alias("v")).union(near.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")))
        now = stored(smaller.distinct(), "groups")
    return nodes.join(now, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("group"))
