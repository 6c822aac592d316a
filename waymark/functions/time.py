"""Time handling that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.sql_text import ident, text

# ISO date and time with 'T' or a space, optional fraction and an optional 'Z'.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"

DELIVERY_PREFIX = "DELIVERY_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_utc_sql(sql: str) -> str:
    """SQL text of :func:`try_parse_utc` applied to the SQL expression ``sql``."""
    utc_text = f"CASE WHEN endswith({sql}, 'Z') THEN {sql} ELSE concat({sql}, 'Z') END"
    return f"CASE WHEN {sql} RLIKE {text(ISO_UTC_PATTERN)} THEN try_cast({utc_text} AS TIMESTAMP) END"


def parse_utc_sql(sql: str) -> str:
    """SQL text of :func:`parse_utc` applied to the SQL expression ``sql``."""
    parsed = try_parse_utc_sql(sql)
    failure = f"raise_error(concat('unreadable profile update time: ', {sql}))"
    return (
        f"CAST(CASE WHEN {sql} IS NULL THEN NULL WHEN ({parsed}) IS NOT NULL THEN ({parsed}) "
        f"ELSE {failure} END AS TIMESTAMP)"
    )


def try_parse_utc(c) -> Column:
    """Read ISO text as a UTC instant; NULL when the text is NULL or not such a timestamp."""
    if isinstance(c, str):
        return F.expr(try_parse_utc_sql(ident(c)))
    utc_text = F.when(c.endswith("Z"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_UTC_PATTERN), utc_text.try_cast("timestamp"))


def parse_utc(c: str) -> Column:
    """Read ISO text as a UTC instant. NULL stays NULL; any other unreadable text fails the job."""
    return F.expr(parse_utc_sql(ident(c)))


def utc_wall_clock(c) -> Column:
    """A zone-free timestamp holding the UTC wall-clock reading of an instant."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), epoch)


def utc_date_text(c) -> Column:
    """The UTC calendar date of an instant as yyyyMMdd."""
    return F.date_format(utc_wall_clock(c), "yyyyMMdd")


def delivery_id_for(c) -> Column:
    """'DELIVERY_' followed by the UTC date of the run time; a later run that day shares it."""
    return F.concat(F.lit(DELIVERY_PREFIX), utc_date_text(c))


def delivery_id_of(as_of: dt.datetime) -> str:
    """Python form of delivery_id_for, for naming a run before any data is read."""
    return DELIVERY_PREFIX + as_utc(as_of).strftime("%Y%m%d")


def export_folder_of(delivery_id: str) -> str:
    """Export folder name for a delivery id: its date part."""
    return delivery_id[len(DELIVERY_PREFIX):] if delivery_id.startswith(DELIVERY_PREFIX) else delivery_id


def as_utc(value: dt.datetime) -> dt.datetime:
    """An aware UTC datetime; naive values are taken as UTC."""
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def run_timestamp(as_of) -> Column:
    """The run's single instant as a literal, so every row of a run carries the same time.

    A Column is passed through, for example ``current_timestamp()`` in a stream,
    where it is the micro-batch's time, fixed and recorded for each batch.
    """
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    return F.lit(as_utc(as_of)).cast("timestamp")


def strip_timezone(df: DataFrame) -> DataFrame:
    """Make every timestamp column zone-free, holding its UTC wall-clock time."""
    return df.select(*[
        utc_wall_clock(f.name).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name)
        for f in df.schema.fields
    ])
