"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.shared import materialised


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``.  Returns one row (node, component) for each node
    that is linked to another one; ``component`` is the smallest node reachable.  Null ends and
    loops are ignored; an empty edge list gives an empty result.

    Each round points the larger neighbours of a node, then its smaller ones, to the smallest node
    among them (Kiveris et al., 2014).  A node with very many edges is reduced to one row per task
    before the shuffle, and the number of edges never grows.
    """
    stars = materialised(_downwards(edges.select("a", "b")))
    seen = None
    while seen != (state := _state(stars)):
        seen = state
        stars = materialised(_small_star(_large_star(stars)))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downwards(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller node ``b``."""
    return (
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("low"))
    return both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row["n"], row["x"]
