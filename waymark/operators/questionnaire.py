"""Questionnaire extraction: one wide response row becomes one row per address slot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark import slots as SL
from waymark.functions.ids import connect_id_text
from waymark.functions.sql_text import ident, text
from waymark.functions.text import any_filled
from waymark.functions.time import run_timestamp
from waymark.operators.eligibility import questionnaire_eligible

PRIMARY_FIELDS = ("street_num", "street_name", "apartment_num", "city", "state", "zip_code", "country")
BACKUP_FIELDS = ("backup_city", "backup_state", "backup_zip_code", "backup_country")
CROSS_FIELDS = ("cross_street_1", "cross_street_2")
SLOT_COLUMNS = (
    ("Connect_ID", "address_src_question_cid", "address_nickname")
    + PRIMARY_FIELDS + BACKUP_FIELDS + CROSS_FIELDS
)
# Slot values after the backup fallback, in canonical order.
CHOSEN_FIELDS = (
    "street_num", "street_name", "apartment_num", "city", "state", "zip_code", "country",
    "cross_street_1", "cross_street_2",
)


def _slot_struct_sql(slot: SL.QuestionnaireSlot) -> str:
    values = zip(
        PRIMARY_FIELDS + BACKUP_FIELDS + CROSS_FIELDS,
        slot.primary_columns + slot.backup_columns + slot.cross_columns,
    )
    fields = [
        f"'address_src_question_cid', {text(slot.question)}",
        f"'address_nickname', {text(slot.nickname)}",
        *[f"'{name}', CAST({ident(column)} AS STRING)" for name, column in values],
    ]
    return "named_struct(" + ", ".join(fields) + ")"


def unpivot_questionnaire(
    questionnaire: DataFrame, slots=SL.QUESTIONNAIRE_SLOTS, skip_unanswered: bool = False
) -> DataFrame:
    """One row per response and slot, raw values; with ``skip_unanswered`` only slots holding a value.

    By default exactly 25 rows come out per response, all-NULL slots included. One
    ``inline`` generator over an array of per-slot structs keeps this a single scan
    of the wide table with no shuffle, however many slots there are. The generator is
    handed to Spark as one expression: building hundreds of column objects one by
    one from Python costs seconds of driver time per query. Most slots of most
    responses are empty; ``skip_unanswered`` drops them inside the generator, before
    they become rows.
    """
    structs = "array(" + ", ".join(_slot_struct_sql(s) for s in slots) + ")"
    if skip_unanswered:
        answered = " OR ".join(f"s.{f} IS NOT NULL" for f in PRIMARY_FIELDS + BACKUP_FIELDS + CROSS_FIELDS)
        structs = f"filter({structs}, s -> {answered})"
    generator = f"inline({structs})"
    return questionnaire.select(
        connect_id_text(questionnaire).alias("Connect_ID"),
        F.expr(generator),
    )


def fallback_fields(slot_rows: DataFrame) -> DataFrame:
    """City, state, zip and country from the primary question, else the backup, field by field.

    This runs before any cleaning, so a primary of '' or of white space wins over a
    backup value.
    """
    chosen = {
        f: F.coalesce(F.col(f), F.col(f"backup_{f}"))
        for f in ("city", "state", "zip_code", "country")
    }
    return slot_rows.withColumns(chosen).drop(*BACKUP_FIELDS)


def slot_addresses(
    questionnaire: DataFrame, slots=SL.QUESTIONNAIRE_SLOTS, skip_unanswered: bool = False
) -> DataFrame:
    """Unpivoted slots with the backup fallback applied: id, question id, nickname, 9 values."""
    return fallback_fields(unpivot_questionnaire(questionnaire, slots, skip_unanswered))


def any_field_nonempty(questionnaire: DataFrame, slots=SL.QUESTIONNAIRE_SLOTS) -> DataFrame:
    """Per response and slot, whether any chosen value is neither NULL nor ''."""
    rows = slot_addresses(questionnaire, slots)
    return rows.select("Connect_ID", "address_nickname", any_filled(CHOSEN_FIELDS).alias("nonempty"))


def _pair_with_participants(rows: DataFrame, participants: DataFrame) -> DataFrame:
    # A direct join, so that adaptive execution can split a person with very many rows.
    return rows.join(questionnaire_eligible(participants).select("Connect_ID"), "Connect_ID", "inner")


def join_eligible(questionnaire: DataFrame, participants: DataFrame, slots=SL.QUESTIONNAIRE_SLOTS) -> DataFrame:
    """Each slot row paired with every questionnaire-eligible participants row of the same id.

    The ids must match exactly as text. No emptiness filter is applied.
    """
    rows = slot_addresses(questionnaire, slots)
    return _pair_with_participants(rows, participants).select(
        "Connect_ID", "address_src_question_cid", "address_nickname", *CHOSEN_FIELDS
    )


def questionnaire_addresses(
    questionnaire: DataFrame, participants: DataFrame, as_of, slots=SL.QUESTIONNAIRE_SLOTS
) -> DataFrame:
    """Canonical raw address rows from the questionnaire of eligible, complete participants.

    Empty slots are dropped before the join so that only filled slots are shuffled.
    """
    rows = slot_addresses(questionnaire, slots, skip_unanswered=True).where(any_filled(CHOSEN_FIELDS))
    paired = _pair_with_participants(rows, participants)
    return paired.select(
        "Connect_ID",
        F.lit(None).cast("timestamp").alias("ts_user_profile_updated"),
        run_timestamp(as_of).alias("ts_address_delivered"),
        "address_src_question_cid",
        "address_nickname",
        F.lit(SL.QUESTIONNAIRE_SOURCE).alias("address_source"),
        F.lit(None).cast("bigint").alias("historical_order"),
        F.lit(None).cast("string").alias("address_line_1"),
        F.lit(None).cast("string").alias("address_line_2"),
        *CHOSEN_FIELDS,
    )
