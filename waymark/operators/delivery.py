"""Finding the addresses not yet delivered and stamping them with the run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.time import run_timestamp
from waymark.schema import DELIVERY_COLUMNS, VIEW_COLUMNS


def delivered_hashes(metadata: DataFrame) -> DataFrame:
    """Every fingerprint delivered so far, once each.

    The distinct is computed map-side before the shuffle, so a fingerprint
    recorded many times costs one row per task, not one per record.
    """
    return metadata.select("address_hash").distinct()


def anti_join_delivered(view: DataFrame, metadata: DataFrame) -> DataFrame:
    """View rows whose fingerprint appears in no metadata row, of any delivery.

    Rows of the view sharing a fingerprint are kept or dropped together, and
    repeats are kept. The ledger joins as it is: with nothing between its shuffle and
    the join, adaptive execution can split a fingerprint that many rows share.
    """
    delivered = metadata.select("address_hash").where(F.col("address_hash").isNotNull())
    return view.join(delivered, "address_hash", "left_anti").select(*VIEW_COLUMNS)


def stamp_delivery(rows: DataFrame, delivery_id: str, as_of: dt.datetime) -> DataFrame:
    """Add the run's delivery id and time; every row of a run carries the same two values."""
    return rows.select(
        *VIEW_COLUMNS,
        F.lit(delivery_id).alias("delivery_id"),
        run_timestamp(as_of).alias("delivery_date"),
    )


def new_addresses(view: DataFrame, metadata: DataFrame, delivery_id: str, as_of: dt.datetime) -> DataFrame:
    """Undelivered view rows, stamped for this run, in the current delivery's 21 columns."""
    return stamp_delivery(anti_join_delivered(view, metadata), delivery_id, as_of).select(*DELIVERY_COLUMNS)


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the number of rows, as ``new_addresses``."""
    return df.agg(F.count(F.lit(1)).alias("new_addresses"))
