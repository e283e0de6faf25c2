"""Connected components of a graph given as pairs of ids, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicohort.llm.tables import materialise


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.min("dst").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Points every larger neighbour of a node to the least id around that node."""
    both = edges.union(edges.select("dst", "src"))
    least = _least_neighbour(both).select("src", F.least("src", "least").alias("least"))
    return both.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Points every node and its smaller neighbours to the least of them; ``src > dst`` in each pair."""
    least = _least_neighbour(edges)
    moved = edges.join(least, "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable id) for each id that another one reaches it from.

    ``edges`` has long columns ``src`` and ``dst``; loops and repeated pairs are allowed. The
    least node of a component isn't listed. Work per step is one or two joins of the edges;
    the number of steps grows with the logarithm of the longest path. Each step is written to
    the shared folder, so a lost executor repeats one step at most.
    """
    edges = edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    edges, before = materialise(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        before = state
        edges = materialise(_small_star(_large_star(edges)), "components")
