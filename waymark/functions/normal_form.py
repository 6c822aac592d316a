"""A normal form of addresses, in which letter case and the amount of white space don't matter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions.text import WHITESPACE, blank_to_null
from waymark.schema import ADDRESS_FIELDS

PLACE_FIELDS = ("city", "state", "zip_code", "country", "cross_street_1", "cross_street_2")
PLACE_COLUMNS = ("street", "unit", *PLACE_FIELDS)


def normal_text(c: str | Column) -> Column:
    """Upper case, each run of white space one space, none at the ends; NULL if nothing is left.

    Spelling, abbreviations and punctuation stay as they are.
    """
    c = F.col(c) if isinstance(c, str) else c
    return blank_to_null(F.regexp_replace(F.upper(c), f"[{WHITESPACE}]+", " "))


def joined_text(*columns: Column) -> Column:
    """The columns that aren't NULL, joined by one space; NULL if all are."""
    return F.nullif(F.concat_ws(" ", *columns), F.lit(""))


def place() -> list[Column]:
    """The columns that tell places apart: street, unit, city, state, zip code, country and cross streets.

    Profile addresses have their street in the address lines, those of the questionnaire in
    parts; the same place reads the same either way.
    """
    return [
        joined_text(*map(normal_text, ("address_line_1", "street_num", "street_name"))).alias("street"),
        joined_text(*map(normal_text, ("address_line_2", "apartment_num"))).alias("unit"),
        *[normal_text(f).alias(f) for f in PLACE_FIELDS],
    ]


def exact_key(columns: list[Column]) -> Column:
    """One text that is equal only where all columns are, NULL being equal to NULL."""
    return F.to_json(F.struct(*[c.alias(f"c{k}") for k, c in enumerate(columns)]), {"ignoreNullFields": "false"})


def same_fields_key() -> Column:
    """Equal where the 11 address fields are exactly the same."""
    return exact_key([F.col(f) for f in ADDRESS_FIELDS])


def same_spelling_key() -> Column:
    """Equal where the normal forms of the 11 address fields are the same."""
    return exact_key([normal_text(f) for f in ADDRESS_FIELDS])
