"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (columns a, b): columns node and
    root, an arbitrary but common member.

    In each pass every node joins its neighbour of least rank, and edges are
    carried over to what their ends joined; ranks are hashes drawn anew in
    each pass, so that long chains shrink by a constant share too.
    """
    edges = written(edges.filter("a != b").select("a", "b").distinct(), "edges")
    nodes, turn = None, 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c, turn=turn: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("id"))
        joined = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min(rank("b")), F.min(rank("a")))["id"].alias("root")), "joined")
        if nodes is None:
            nodes = joined
        else:
            step = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            nodes = written(nodes.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "nodes")
        ends = [joined.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab"]
        moved = edges.join(ends[0], "a").join(ends[1], "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        edges = written(moved.filter("a != b").distinct(), "edges")
        turn += 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if nodes is None else nodes
