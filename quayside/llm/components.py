"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import settle


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node but the roots, from links (a, b) of 64-bit numbers.

    The root is the component's least node.  Links are rewired to ever smaller
    neighbours until nothing changes: first each node's larger neighbours go to
    its least neighbour, then its smaller ones.  Rounds grow with the logarithm
    of the graph, and no node's neighbours are ever gathered.  Links with a
    null end or from a node to itself are ignored.
    """
    edges = settle(links.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct())
    before = _summary(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = _least(both).withColumn("least", F.least("a", "least"))
        edges = both.join(least, "a").where("b > a").selectExpr("b a", "least b").distinct()
        smaller = edges.join(_least(edges), "a")
        edges = settle(
            smaller.where("b != least").selectExpr("b a", "least b").union(smaller.selectExpr("a", "least b")).distinct()
        )
        now = _summary(edges)
        if now == before:
            return edges.selectExpr("a node", "b root")
        before = now
