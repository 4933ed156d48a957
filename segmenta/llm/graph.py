"""Connected components over an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.common import saved


def _star(edges: DataFrame, to_smaller: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node among them and itself.

    The large star moves larger neighbours, the small star the smaller ones and
    the node.  Minima are pre-aggregated, so a hub is never gathered in one task.
    There is a minimum per node, too many to broadcast in every round.
    """
    both = edges if to_smaller else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Rows are (a, b): a is a neighbour of b.  For the small star b is the larger end.
    least = both.groupBy("b").agg(F.min("a").alias("m")).select("b", F.least("m", "b").alias("m"))
    moved = both.join(least.hint("merge"), "b")
    if to_smaller:
        new = moved.select(F.col("m").alias("a"), F.col("a").alias("b")).unionByName(
            least.select(F.col("m").alias("a"), "b"))
    else:
        new = moved.where("a > b").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return new.where("a < b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (a, b).

    Both stars are repeated until the edge set no longer changes; each round is a
    written table.  A chain of n nodes takes about log n rounds.
    """
    edges = saved(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "graph-edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        seen = state
        edges = saved(_star(_star(edges, False), True), "graph-edges")
