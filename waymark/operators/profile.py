"""Profile extraction: current and historical addresses of eligible participants.

A participants row carries three current addresses at the top level and a history
array whose elements repeat the same columns with an update time. Every extract
here is a generator over the row itself, so it needs no shuffle: the current
addresses of all three kinds come out of one ``inline`` call per row, and the
historical ones out of ``posexplode`` followed by one ``inline`` per element.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark import slots as SL
from waymark.functions.ids import connect_id_text
from waymark.functions.sql_text import ident, text
from waymark.functions.text import any_filled
from waymark.functions.time import parse_utc, run_timestamp
from waymark.operators.eligibility import eligible_rows
from waymark.schema import RAW_ADDRESS_COLUMNS

PROFILE_FIELDS = ("address_line_1", "address_line_2", "city", "state", "zip_code")


def _entry_sql(kind: SL.ProfileKind, source: str, order: str, updated: str) -> str:
    """One candidate address: update text, question id, nickname, position and 5 values.

    ``source`` prefixes the five column names: '' for the top level, '_element.' for
    an element of the history array.
    """
    fields = [
        f"'_updated_text', CAST({updated} AS STRING)",
        f"'address_src_question_cid', {text(kind.question)}",
        f"'address_nickname', {text(kind.nickname)}",
        f"'historical_order', CAST({order} AS BIGINT)",
        *[f"'{name}', CAST({source}{ident(c)} AS STRING)" for name, c in zip(PROFILE_FIELDS, kind.columns)],
    ]
    return "named_struct(" + ", ".join(fields) + ")"


def _current_entries_sql(kinds) -> str:
    return "array(" + ", ".join(_entry_sql(k, "", "0", "NULL") for k in kinds) + ")"


def _element_entries_sql(kinds) -> str:
    return "array(" + ", ".join(
        _entry_sql(k, "_element.", "_position + 1", f"_element.{ident(SL.HISTORY_TIME_FIELD)}") for k in kinds
    ) + ")"


def _canonical(candidates: DataFrame, as_of, updated) -> DataFrame:
    return candidates.where(any_filled(PROFILE_FIELDS)).select(
        "Connect_ID",
        updated.alias("ts_user_profile_updated"),
        run_timestamp(as_of).alias("ts_address_delivered"),
        "address_src_question_cid",
        "address_nickname",
        F.lit(SL.PROFILE_SOURCE).alias("address_source"),
        "historical_order",
        "address_line_1",
        "address_line_2",
        F.lit(None).cast("string").alias("street_num"),
        F.lit(None).cast("string").alias("street_name"),
        F.lit(None).cast("string").alias("apartment_num"),
        "city",
        "state",
        "zip_code",
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("cross_street_1"),
        F.lit(None).cast("string").alias("cross_street_2"),
    ).select(*RAW_ADDRESS_COLUMNS)


def profile_rows(
    participants: DataFrame,
    as_of,
    kinds=SL.PROFILE_KINDS,
    current: bool = True,
    history: bool = True,
) -> DataFrame:
    """Canonical raw address rows from eligible participants' profiles.

    Keeps addresses with a raw field neither NULL nor ''. ``historical_order`` is 0
    for a current address and the 1-based array position for a history element,
    counted over all elements before any filtering, so it can have gaps. The update
    time is read as a UTC instant after filtering; unreadable text fails the job.

    Current and historical addresses are two branches, each one generator that
    Spark compiles; each branch reads only its own columns (top-level addresses,
    or the history array), so together they read the table about once.
    """
    rows = eligible_rows(participants)
    parts = []
    if current:
        entries = rows.select("Connect_ID", F.expr(f"inline({_current_entries_sql(kinds)})"))
        parts.append(_canonical(entries, as_of, F.lit(None).cast("timestamp")))
    if history:
        elements = rows.select("Connect_ID", F.posexplode(SL.HISTORY_COLUMN).alias("_position", "_element"))
        entries = elements.select("Connect_ID", F.expr(f"inline({_element_entries_sql(kinds)})"))
        parts.append(_canonical(entries, as_of, parse_utc("_updated_text")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _kind(nickname: str) -> tuple[SL.ProfileKind, ...]:
    return tuple(k for k in SL.PROFILE_KINDS if k.nickname == nickname)


def current_physical(participants: DataFrame, as_of: dt.datetime) -> DataFrame:
    return profile_rows(participants, as_of, _kind("user_profile_physical_address"), history=False)


def current_mailing(participants: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Emitted whether or not the person also has a physical address."""
    return profile_rows(participants, as_of, _kind("user_profile_mailing_address"), history=False)


def current_alternative(participants: DataFrame, as_of: dt.datetime) -> DataFrame:
    return profile_rows(participants, as_of, _kind("user_profile_alternative_address"), history=False)


def history_physical(participants: DataFrame, as_of: dt.datetime) -> DataFrame:
    return profile_rows(participants, as_of, _kind("user_profile_physical_address"), current=False)


def history_mailing(participants: DataFrame, as_of: dt.datetime) -> DataFrame:
    return profile_rows(participants, as_of, _kind("user_profile_mailing_address"), current=False)


def history_alternative(participants: DataFrame, as_of: dt.datetime) -> DataFrame:
    return profile_rows(participants, as_of, _kind("user_profile_alternative_address"), current=False)


def profile_addresses(participants: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All six profile extracts (3 kinds, current and history) as one bag of rows."""
    return profile_rows(participants, as_of)


def unnest_history(participants: DataFrame) -> DataFrame:
    """One row per history element of every participants row, with its 0-based position.

    A NULL or empty array gives no row; elements without an address still give one.
    """
    return participants.select(
        connect_id_text(participants).alias("Connect_ID"),
        F.posexplode(SL.HISTORY_COLUMN).alias("element_position", "_element"),
    ).select(
        "Connect_ID",
        F.col("element_position").cast("bigint").alias("element_position"),
        F.col(f"_element.{SL.HISTORY_TIME_FIELD}").cast("string").alias(SL.HISTORY_TIME_FIELD),
    )


def history_update_times(participants: DataFrame) -> DataFrame:
    """Every history element's update time read as a UTC instant, with its 1-based position."""
    return participants.select(
        connect_id_text(participants).alias("Connect_ID"),
        F.posexplode(F.col(SL.HISTORY_COLUMN)[SL.HISTORY_TIME_FIELD]).alias("_position", "_text"),
    ).select(
        "Connect_ID",
        (F.col("_position") + 1).cast("bigint").alias("historical_order"),
        parse_utc("_text").alias("ts_user_profile_updated"),
    )
