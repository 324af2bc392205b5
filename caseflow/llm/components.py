"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.text import stored


def _toward_smallest(links: DataFrame, keep: str) -> DataFrame:
    """Point the chosen neighbours of each node at the smallest of node and neighbours."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    return links.join(smallest, F.col("a") == F.col("node")).where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the component's smallest node.

    Alternates two steps until the links no longer change: each node hands its
    larger neighbours, then its smaller ones, to the smallest neighbour.  The links never
    outgrow the edges, and a node with very many neighbours is a joined
    key that adaptive execution can split, not a collected group.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b")).distinct()
        state = now
        both = links.union(links.select("b", "a"))
        large = _toward_smallest(both, "b > a").where("a <> b").distinct()
        small = _toward_smallest(large, "b <> low").union(large.groupBy("a").agg(F.min("b").alias("b")))
        links = stored(small.where("a <> b").distinct())
