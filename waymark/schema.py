"""Column lists and schemas of the address rows and the three ledger tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 address fields, in the order of the address view.
ADDRESS_FIELDS = (
    "address_line_1", "address_line_2",
    "street_num", "street_name", "apartment_num",
    "city", "state", "zip_code", "country",
    "cross_street_1", "cross_street_2",
)

# Address fields in the order the completeness report lists them.
COMPLETENESS_ORDER = (
    "street_num", "street_name", "apartment_num", "city", "state", "zip_code", "country",
    "cross_street_1", "cross_street_2", "address_line_1", "address_line_2",
)

# Descriptive columns that precede the address fields in every address row.
DESCRIPTIVE_COLUMNS = (
    "Connect_ID", "ts_user_profile_updated", "ts_address_delivered",
    "address_src_question_cid", "address_nickname", "address_source", "historical_order",
)

# Canonical raw address row (before cleaning) and the address view row.
RAW_ADDRESS_COLUMNS = DESCRIPTIVE_COLUMNS + ADDRESS_FIELDS
VIEW_COLUMNS = RAW_ADDRESS_COLUMNS + ("address_hash",)

# A delivered row as kept in the current delivery table and exported.
DELIVERY_COLUMNS = VIEW_COLUMNS + ("delivery_id", "delivery_date")

# Inputs of the address fingerprint, in the order they are joined.
HASH_INPUTS = (
    "Connect_ID", "address_src_question_cid", "address_nickname", "address_source",
) + ADDRESS_FIELDS

_TYPES = {
    "ts_user_profile_updated": T.TimestampType(),
    "ts_address_delivered": T.TimestampType(),
    "delivery_date": T.TimestampType(),
    "historical_order": T.LongType(),
}


def _struct(columns) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in columns])


RAW_ADDRESS_SCHEMA = _struct(RAW_ADDRESS_COLUMNS)
VIEW_SCHEMA = _struct(VIEW_COLUMNS)
DELIVERY_SCHEMA = _struct(DELIVERY_COLUMNS)

# Metadata ledger: one row per delivered address, fingerprint but no address text.
METADATA_COLUMNS = (
    "delivery_id", "delivery_date", "Connect_ID", "address_src_question_cid",
    "address_nickname", "address_hash", "ts_address_delivered", "address_source",
    "historical_order", "ts_user_profile_updated",
)
METADATA_SCHEMA = _struct(METADATA_COLUMNS)

# History ledger: one row per delivered address with its text, no fingerprint.
HISTORY_COLUMNS = (
    "delivery_id", "delivery_date", "Connect_ID", "ts_user_profile_updated",
    "address_src_question_cid", "address_nickname", "address_source",
    "ts_address_delivered", "historical_order",
) + ADDRESS_FIELDS
HISTORY_SCHEMA = _struct(HISTORY_COLUMNS)

# The current delivery table as first created, before a run replaces it.
CURRENT_INITIAL_SCHEMA = HISTORY_SCHEMA

# Columns a history append may fill from the current delivery; others get NULL.
HISTORY_FILLABLE = frozenset(DELIVERY_COLUMNS)

# Table names used by the ledger store and by the tables folder given to jobs.
PARTICIPANTS = "participants"
QUESTIONNAIRE = "questionnaire"
METADATA_TABLE = "address_delivery_metadata"
HISTORY_TABLE = "address_deliveries"
CURRENT_TABLE = "address_delivery_current"
