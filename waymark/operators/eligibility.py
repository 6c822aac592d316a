"""Which participants rows may give addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark import slots as SL
from waymark.functions.ids import connect_id_text


def is_eligible() -> Column:
    """Id present, verified, and no data-destruction request. A NULL code fails."""
    return (
        F.col("Connect_ID").isNotNull()
        & (F.col(SL.VERIFIED_COLUMN) == F.lit(SL.VERIFIED_CODE))
        & (F.col(SL.NO_DESTRUCTION_COLUMN) == F.lit(SL.NO_DESTRUCTION_CODE))
    )


def is_questionnaire_eligible() -> Column:
    """Eligible, and the questionnaire is complete."""
    return is_eligible() & (F.col(SL.QUESTIONNAIRE_STATUS_COLUMN) == F.lit(SL.QUESTIONNAIRE_COMPLETE_CODE))


def eligible_rows(participants: DataFrame) -> DataFrame:
    """Eligible participants rows, all columns, with Connect_ID as text. Repeats stay."""
    return participants.where(is_eligible()).withColumn("Connect_ID", connect_id_text(participants))


def _status_projection(df: DataFrame, source: DataFrame) -> DataFrame:
    return df.select(
        connect_id_text(source).alias("Connect_ID"),
        *[F.col(c).cast("bigint").alias(c) for c in SL.STATUS_COLUMNS],
    )


def eligible_participants(participants: DataFrame) -> DataFrame:
    """Participants who may be contacted: id text and the three status codes."""
    return _status_projection(participants.where(is_eligible()), participants)


def questionnaire_eligible(participants: DataFrame) -> DataFrame:
    """Participants whose questionnaire addresses may be used."""
    return _status_projection(participants.where(is_questionnaire_eligible()), participants)


def eligible_ids(participants: DataFrame) -> DataFrame:
    """Distinct eligible person ids as text (one column, Connect_ID)."""
    return eligible_participants(participants).select("Connect_ID").distinct()
