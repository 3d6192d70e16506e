"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodelearn.llm.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest b of each a beside them."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of the undirected edges (a, b) the smallest node it can reach.

    Returns (node, component) for nodes on at least one edge; loops and edges
    with a null end are ignored. Each step groups by node with partial minima
    and writes its edges, so neither hot nodes nor the number of steps grow a
    task or the lineage. The number of steps grows with the logarithm of the
    longest path.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        # Large star: larger neighbours move to the smallest neighbour, or to the node itself.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        near = _to_smallest(large)
        edges = stored(
            near.select("a", F.col("low").alias("b")).union(near.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(),
            "edges",
        )
        last, mark = mark, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            break
    stars = edges.groupBy("a").agg(F.min("b").alias("component"))
    return stars.select(F.col("a").alias("node"), "component").union(edges.select("b", "b").distinct())
