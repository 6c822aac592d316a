"""Running delivery counts per delivery and source as history ledger rows arrive.

Each micro-batch is counted per (delivery, source, person) and the counts are
written as that batch's partition of a partial-counts table, replacing the
partition if the batch is replayed after a restart. The summary adds the partial
counts up: rows are summed and people are counted once across batches, which is
exact without holding any set of people in one task or in the state store.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PARTIAL_SCHEMA = "delivery_id string, address_source string, Connect_ID string, rows bigint, batch_id bigint"


def _write_partials(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("delivery_id", "address_source", "Connect_ID").agg(
            F.count(F.lit(1)).alias("rows")
        )
        (partial.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output))

    return write


def start_ledger_summary_stream(
    spark: SparkSession,
    history_path: str,
    checkpoint: str,
    output: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start counting history rows as they arrive; partial counts go to ``output``."""
    options = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}
    history = (
        spark.readStream.schema(spark.read.parquet(history_path).schema).options(**options).parquet(history_path)
        .select("delivery_id", "address_source", "Connect_ID")
    )
    writer = (
        history.writeStream.foreachBatch(_write_partials(output))
        .option("checkpointLocation", checkpoint)
        .queryName(f"ledger_summary_{os.path.basename(checkpoint)}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ledger_summary(spark: SparkSession, output: str) -> DataFrame:
    """Rows and distinct people per (delivery_id, address_source) counted so far."""
    try:
        partials = spark.read.schema(PARTIAL_SCHEMA).parquet(output)
    except AnalysisException:
        partials = spark.createDataFrame([], PARTIAL_SCHEMA)
    return partials.groupBy("delivery_id", "address_source").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_distinct("Connect_ID").alias("participants"),
    )
