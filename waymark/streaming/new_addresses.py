"""Delivering new addresses continuously as responses and participant records arrive.

The two raw inputs are read as append-only file streams. A questionnaire response
is paired with its person's participants rows by a stream-stream join, whose state
keeps both sides so a response may arrive before or after its participants row.
Profile addresses need no state. Each micro-batch of view rows is checked against
the fingerprints delivered when the stream started, then appended to the history
ledger and, last, to the metadata ledger under one delivery id.

Restarts are safe. Progress lives in the checkpoint folder; a replayed micro-batch
carries the same batch time as its first attempt, so its rows equal those already
recorded and the multiset append adds nothing; the batch's output partition is
overwritten, not added to.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waymark.operators.delivery import delivered_hashes
from waymark.operators.standardize import address_view
from waymark.schema import DELIVERY_COLUMNS, VIEW_COLUMNS, VIEW_SCHEMA
from waymark.sources.ledger import LedgerStore

STREAM_COLUMNS = tuple(c for c in VIEW_COLUMNS if c != "ts_address_delivered")


def snapshot_delivered(store: LedgerStore, table: str, buckets: int | None = None) -> DataFrame:
    """Save the fingerprints delivered so far as a table bucketed by fingerprint.

    The stream checks every micro-batch against this fixed snapshot; bucketing it
    once means each batch's anti join shuffles only the batch, not the snapshot.
    ``buckets`` defaults to the store's fingerprint buckets, else the shuffle partitions.
    """
    spark = store.spark
    buckets = buckets or store.fingerprint_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not spark.catalog.tableExists(table):
        (delivered_hashes(store.metadata()).write.format("parquet")
         .bucketBy(buckets, "address_hash").sortBy("address_hash").saveAsTable(table))
    return spark.table(table)


def _deliver_batch(store: LedgerStore, delivered: DataFrame, delivery_id: str, output: str):
    def deliver(batch: DataFrame, batch_id: int) -> None:
        rows = (
            batch.join(delivered, "address_hash", "left_anti")
            .select(*VIEW_COLUMNS, F.lit(delivery_id).alias("delivery_id"),
                    F.col("ts_address_delivered").alias("delivery_date"))
            .select(*DELIVERY_COLUMNS)
        )
        # Materialize the batch's rows once; the three writes below reuse them.
        rows = rows.checkpoint(eager=True)
        store.append_missing(store.history_table, rows)
        store.append_missing(store.metadata_table, rows)
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output))

    return deliver


def start_new_address_stream(
    spark: SparkSession,
    participants_path: str,
    questionnaire_path: str,
    store: LedgerStore,
    delivery_id: str,
    checkpoint: str,
    output: str,
    snapshot_table: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; ``output`` receives every delivered row, partitioned by batch.

    With ``available_now`` the stream processes what has arrived and stops;
    otherwise it keeps running, polling for new files.
    """
    store.create_tables()
    delivered = snapshot_delivered(store, snapshot_table)
    options = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}
    participants = spark.readStream.schema(spark.read.parquet(participants_path).schema) \
        .options(**options).parquet(participants_path)
    questionnaire = spark.readStream.schema(spark.read.parquet(questionnaire_path).schema) \
        .options(**options).parquet(questionnaire_path)
    view = address_view(participants, questionnaire, F.current_timestamp())
    writer = (
        view.writeStream.foreachBatch(_deliver_batch(store, delivered, delivery_id, output))
        .option("checkpointLocation", checkpoint)
        .queryName(f"new_addresses_{os.path.basename(checkpoint)}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_rows(spark: SparkSession, output: str) -> DataFrame:
    """Rows delivered by the stream so far, without the batch time."""
    schema = T.StructType([f for f in VIEW_SCHEMA.fields if f.name in STREAM_COLUMNS])
    try:
        return spark.read.schema(schema).parquet(output).select(*STREAM_COLUMNS)
    except AnalysisException:
        # No batch has delivered a row yet.
        return spark.createDataFrame([], schema)
