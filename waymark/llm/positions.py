"""Number the rows of very large groups in order, with no group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.storage import stored


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add each row's ``position`` in its group, from 0, and the group's ``size``.

    Rows are dealt by range and sorted, so that a large group spans several tasks; each learns
    from a few counts where its rows begin. Groups must not be null. Equal rows get different
    positions. The result is stored, so it stays the same however often it is read.
    """
    by = [F.col(group), *order]
    # The line number keeps apart rows that are equal, so that these can go to several tasks too.
    lines = stored(rows.withColumn("_line", F.monotonically_increasing_id()))
    ordered = lines.repartitionByRange(*by, "_line").sortWithinPartitions(*by, "_line").drop("_line")
    # The upper bits of this number tell the task, the lower 33 count its rows.
    ordered = stored(ordered.withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)
    runs = ordered.groupBy(group, task.alias("_task")).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    own = Window.partitionBy(group)
    before = F.sum("_rows").over(own.orderBy("_task").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_rows")
    runs = runs.select(group, "_task", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(own).alias("size"))
    return (
        ordered.withColumn("_task", task)
        .join(runs, [group, "_task"])
        .withColumn("position", F.col("_at") + F.col("_shift"))
        .drop("_at", "_task", "_shift")
    )
