"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)``: for each node of ``edges (a, b)`` the smallest node it can reach.

    Each round links every node's larger neighbours to its smallest one and
    then every node's smaller neighbours to the smallest, until the edges are
    stars.  The number of rounds grows with the logarithm of the longest path.
    Minima are combined before the shuffle, so a hub costs no more than others.
    An edge from a node to itself keeps that node in the result.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    loops = edges.select("a", F.col("a").alias("b")).union(edges.select(F.col("b").alias("a"), "b"))
    edges, seen = stored(edges.union(loops).distinct(), "edges"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.filter("b >= a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).distinct())
        edges = stored(small, "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long")),
                        F.count_if(F.col("a") != F.col("b"))).first()
        if now == seen:
            return edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
        seen = now
