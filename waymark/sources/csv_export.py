"""CSV exports of a delivery for the outside geocoder and for staff review.

Files are written in parallel, one shard per task, with a header. Quotes are
doubled inside quoted fields, white space is kept exactly, timestamps keep
microseconds, and NULL is an empty field, so reading a folder back with its schema
gives the rows that were written, long, multi-line and non-ASCII values included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waymark.functions.fingerprint import address_fingerprint
from waymark.functions.time import export_folder_of, strip_timezone
from waymark.schema import DELIVERY_COLUMNS, DELIVERY_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

REVIEW_ORDER = ("Connect_ID", "address_nickname", "historical_order")


def delivery_rows(history: DataFrame, delivery_id: str) -> DataFrame:
    """Every history row of one delivery in the current delivery's 21 columns.

    The fingerprint is recomputed from the row's 15 hash inputs, which the history
    ledger keeps in full.
    """
    rows = history.where(F.col("delivery_id") == F.lit(delivery_id))
    return rows.withColumn("address_hash", address_fingerprint()).select(*DELIVERY_COLUMNS)


def export_folder(export_root: str, delivery_id: str) -> str:
    return os.path.join(export_root, export_folder_of(delivery_id))


def write_csv(rows: DataFrame, folder: str) -> str:
    """Write sharded CSV files with a header to ``folder``, replacing earlier files there."""
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
    return folder


def read_csv(spark: SparkSession, folder: str, schema: T.StructType = DELIVERY_SCHEMA) -> DataFrame:
    """Read an export back with an explicit schema."""
    # An empty field is NULL and a quoted empty one is ''. What marks NULL inside Spark must differ from both.
    options = {**CSV_OPTIONS, "multiLine": "true", "emptyValue": "", "nullValue": "\x00"}
    return spark.read.schema(schema).options(**options).csv(folder)


def export_csv(history: DataFrame, delivery_id: str, export_root: str) -> str:
    """Export every delivered row of one delivery id to ``<export_root>/<yyyyMMdd>/``.

    Returns the folder. A second run under the same id exports all of the id's rows
    again, over the same folder.
    """
    return write_csv(delivery_rows(history, delivery_id), export_folder(export_root, delivery_id))


def review_schema(schema: T.StructType = DELIVERY_SCHEMA) -> T.StructType:
    return T.StructType([
        T.StructField(f.name, T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType) else f.dataType, True)
        for f in schema.fields
    ])


def export_review_extract(history: DataFrame, delivery_id: str, folder: str) -> str:
    """Write one delivery sorted by person, nickname and history position, NULLs last.

    Timestamps become zone-free UTC wall-clock values, which spreadsheets show as
    written. The sort is a range-partitioned distributed sort, so shard files hold
    consecutive key ranges: read in file-name order they give the rows in order.
    """
    rows = strip_timezone(delivery_rows(history, delivery_id))
    ordered = rows.orderBy(*[F.col(c).asc_nulls_last() for c in REVIEW_ORDER])
    return write_csv(ordered, folder)


def read_in_file_order(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read shard files back in file-name order, each file's rows in their written order."""
    rows = read_csv(spark, folder, schema).select(
        "*",
        F.input_file_name().alias("_file"),
        F.monotonically_increasing_id().alias("_position"),
    )
    return rows.orderBy("_file", "_position").drop("_file", "_position")
