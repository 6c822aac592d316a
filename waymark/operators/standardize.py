"""Combining, cleaning and fingerprinting address rows into the address view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark import slots as SL
from waymark.functions.fingerprint import address_fingerprint
from waymark.functions.text import any_not_null, blank_to_null
from waymark.operators.profile import profile_addresses
from waymark.operators.questionnaire import questionnaire_addresses
from waymark.schema import ADDRESS_FIELDS, RAW_ADDRESS_COLUMNS, VIEW_COLUMNS


def union_sources(questionnaire_rows: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """Bag union of questionnaire and profile rows, columns matched by name."""
    return questionnaire_rows.select(*RAW_ADDRESS_COLUMNS).unionByName(profile_rows.select(*RAW_ADDRESS_COLUMNS))


def standardize_addresses(rows: DataFrame) -> DataFrame:
    """Cast the descriptive columns and clean the 11 address fields.

    Each field is trimmed of Unicode white space and '' becomes NULL. Case, inner
    spaces and punctuation are left alone: there is no abbreviation or zip check.
    Cleaning twice equals cleaning once.
    """
    return rows.select(
        F.col("Connect_ID").cast("string").alias("Connect_ID"),
        F.col("ts_user_profile_updated").cast("timestamp").alias("ts_user_profile_updated"),
        F.col("ts_address_delivered").cast("timestamp").alias("ts_address_delivered"),
        F.col("address_src_question_cid").cast("string").alias("address_src_question_cid"),
        F.col("address_nickname").cast("string").alias("address_nickname"),
        F.col("address_source").cast("string").alias("address_source"),
        F.col("historical_order").cast("bigint").alias("historical_order"),
        *[blank_to_null(f).alias(f) for f in ADDRESS_FIELDS],
    )


def drop_empty_addresses(rows: DataFrame) -> DataFrame:
    """Keep cleaned rows with at least one of the 11 address fields still filled."""
    return rows.where(any_not_null(ADDRESS_FIELDS))


def with_fingerprint(rows: DataFrame) -> DataFrame:
    return rows.withColumn("address_hash", address_fingerprint()).select(*VIEW_COLUMNS)


def address_view(
    participants: DataFrame,
    questionnaire: DataFrame,
    as_of: dt.datetime,
    slots=SL.QUESTIONNAIRE_SLOTS,
) -> DataFrame:
    """All eligible participants' cleaned, fingerprinted addresses from both sources.

    Repeated rows are kept: equal addresses in one run are all delivered.
    """
    raw = union_sources(
        questionnaire_addresses(questionnaire, participants, as_of, slots),
        profile_addresses(participants, as_of),
    )
    return with_fingerprint(drop_empty_addresses(standardize_addresses(raw)))
