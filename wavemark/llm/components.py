"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node with an edge; a component is named by its least node.

    ``edges`` has the columns ``a`` and ``b`` in any direction. Every step
    replaces edges by ones towards the least neighbour (large and small stars
    in turn), so the graph becomes one star for each component within a few
    steps, and a hub with very many neighbours never meets them in pairs.
    """
    edges, before = stored(_downward(edges), "edges"), None
    while True:
        edges = stored(_small_stars(_large_stars(edges)), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _downward(edges: DataFrame) -> DataFrame:
    return (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _large_stars(edges: DataFrame) -> DataFrame:
    """Points the larger neighbours of each node to its least neighbour, or to itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_stars(edges: DataFrame) -> DataFrame:
    """Points each node and its smaller neighbours to the least of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(moved.unionByName(least.select("a", F.col("least").alias("b"))))
