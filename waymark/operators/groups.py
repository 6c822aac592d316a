"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _followed(rows: DataFrame, column: str, steps: DataFrame) -> DataFrame:
    """Replace the nodes of a column by those that ``steps`` (``node``, ``to``) lead to, if any."""
    steps = steps.select(F.col("node").alias("_node"), F.col("to").alias("_to"))
    found = rows.join(steps, F.col(column) == F.col("_node"), "left")
    return found.withColumn(column, F.coalesce("_to", column)).select(*rows.columns)


def connected_groups(links: DataFrame) -> DataFrame:
    """Each node of the links (``a``, ``b``) with the smallest node of its group, as ``node`` and ``group_id``.

    In each round every node with smaller neighbours joins the smallest of them, the chains
    this makes are shortened by half until all lead to their end, and nodes that joined are
    merged. At least half of the linked nodes go in each round. Nodes are combined before they
    move, so one with very many links is no burden.
    """
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    groups = links.select("a").union(links.select("b")).distinct().select(F.col("a").alias("node"), F.col("a").alias("group_id")).checkpoint()
    while not links.isEmpty():
        down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        steps = down.groupBy("node").agg(F.min("to").alias("to")).checkpoint()
        while not steps.join(steps.select(F.col("node").alias("to")), "to", "left_semi").isEmpty():
            steps = _followed(steps, "to", steps).checkpoint()
        groups = _followed(groups, "group_id", steps).checkpoint()
        links = _followed(_followed(links, "a", steps), "b", steps).where("a <> b").distinct().checkpoint()
    return groups
