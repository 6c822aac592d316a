"""Keeping the ledgers in order: repairs after interrupted runs, and erasing people who ask for it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark import slots as SL
from waymark.functions.fingerprint import address_fingerprint
from waymark.functions.ids import connect_id_text
from waymark.operators.standardize import address_view
from waymark.schema import ADDRESS_FIELDS, METADATA_COLUMNS
from waymark.sources.ledger import LedgerStore

#: What identifies an address beside its text.
OWNER = ("Connect_ID", "address_src_question_cid", "address_nickname", "address_source")
ROW_COLUMNS = (
    "delivery_id", "delivery_date", "Connect_ID", "address_src_question_cid", "address_nickname", "address_hash",
    "ts_address_delivered", "address_source", "historical_order", "ts_user_profile_updated", *ADDRESS_FIELDS,
)


def half_recorded_rows(metadata: DataFrame, history: DataFrame, texts: list[DataFrame]) -> DataFrame:
    """The rows of each ledger whose delivery and fingerprint the other one lacks, made whole again.

    ``outcome`` names the ledger to add the row to. A history row has all that the metadata
    needs. The address text of a metadata row is looked up by fingerprint and owner in ``texts``;
    if none has it, or they disagree, the row is ``unrecoverable`` and its fields are NULL.
    """
    history = history.withColumn("address_hash", address_fingerprint())
    pair = ["delivery_id", "address_hash"]
    for_metadata = history.join(metadata.select(*pair), pair, "left_anti").select(F.lit("metadata").alias("outcome"), *ROW_COLUMNS)
    for_history = metadata.join(history.select(*pair), pair, "left_anti").select(*METADATA_COLUMNS)

    key, fields = ["address_hash", *OWNER], F.struct(*ADDRESS_FIELDS)
    lost = for_history.select(*key)
    known = [t.withColumn("address_hash", address_fingerprint()).select(*key, fields.alias("fields")) for t in (history, *texts)]
    known = reduce(DataFrame.unionByName, known).join(lost, key, "left_semi")
    # Two different texts under one key differ in their least and greatest.
    known = known.groupBy(*key).agg(F.min("fields").alias("fields"), F.max("fields").alias("other")).where("fields <=> other")
    found = for_history.join(known.drop("other"), key, "left").select(
        F.when(F.col("fields").isNull(), "unrecoverable").otherwise("history").alias("outcome"),
        *METADATA_COLUMNS,
        *[F.col(f"fields.{f}").alias(f) for f in ADDRESS_FIELDS],
    )
    return for_metadata.unionByName(found.select("outcome", *ROW_COLUMNS))


def repair_ledgers(store: LedgerStore, participants: DataFrame, questionnaire: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add to each ledger the rows that only the other one holds; existing rows don't change.

    Rows whose address text is lost go to the store's table of unrecoverable rows, which is
    replaced each time. Returns all of them with their ``outcome``. A repair that was
    interrupted can be repeated: what it added by then is no longer missing.
    """
    store.create_tables()
    texts = [store.current(), address_view(participants, questionnaire, as_of)]
    rows = half_recorded_rows(store.metadata(), store.history(), texts).checkpoint()
    store.append(store.history_table, rows.where("outcome = 'history'"))
    store.append(store.metadata_table, rows.where("outcome = 'metadata'"))
    store.replace_unrecoverable(rows.where("outcome = 'unrecoverable'").drop("outcome"))
    return rows


def people_to_erase(participants: DataFrame) -> DataFrame:
    """Everyone with a participants row that asks for destruction. A missing code is no request."""
    asked = F.col("Connect_ID").isNotNull() & (F.col(SL.NO_DESTRUCTION_COLUMN) != SL.NO_DESTRUCTION_CODE)
    return participants.where(asked).select(connect_id_text(participants).alias("Connect_ID")).distinct()


def purge_destroyed_participants(store: LedgerStore, participants: DataFrame) -> DataFrame:
    """Erase all that the three ledger tables hold about people who asked for it; reports what went."""
    return store.remove_people(people_to_erase(participants))
