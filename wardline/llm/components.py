"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node on an edge; the component is its smallest node.

    Alternates two steps until nothing changes: link each node's greater neighbours to its
    smallest one, then its smaller neighbours. `edges` has the columns a and b, of one type.
    Each round is checkpointed in the shared folder, so lost executors cost one round at most.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
