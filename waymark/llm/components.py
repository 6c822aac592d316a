"""Connected components of a graph of numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it is connected to.

    Returns ``node`` and ``component``. Each step points the neighbours of a node at the
    smallest of them, first the larger ones, then the others, until nothing changes; the
    number of steps grows with the logarithm of the longest path. Nodes move as small rows
    that are combined before each shuffle.
    """
    edges = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Stored, so that the join shuffles both sides itself and Spark can split a node with very many neighbours.
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b")
        least = stored(large.groupBy("a").agg(F.min("b").alias("least")))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
        after = stored(small.where("a <> b").distinct())
        # Done when each node points at one other and none of those points anywhere.
        ends = after.select(F.col("a").alias("node"), F.lit(1).alias("points")).unionByName(
            after.select(F.col("b").alias("node"), F.lit(0).alias("points"))
        )
        pointing = ends.groupBy("node").agg(F.sum("points").alias("points"), F.min("points").alias("least"))
        if pointing.where("points > 1 or (points = 1 and least = 0)").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        edges = after
