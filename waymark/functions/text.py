"""Column expressions for cleaning raw address text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions.sql_text import any_of, ident, text

# Unicode white space removed around address values: U+0009-000D, U+0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# U+200B (zero-width space) is not white space and stays.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null_sql(sql: str) -> str:
    """SQL text of :func:`blank_to_null` applied to the SQL expression ``sql``."""
    return f"nullif(btrim(CAST({sql} AS STRING), {text(WHITESPACE)}), '')"


def blank_to_null(c) -> Column:
    """Trim Unicode white space at both ends; an empty result becomes NULL."""
    if isinstance(c, str):
        return F.expr(blank_to_null_sql(ident(c)))
    return F.nullif(F.btrim(c.cast("string"), F.lit(WHITESPACE)), F.lit(""))


def is_filled_sql(sql: str) -> str:
    return f"({sql} IS NOT NULL AND {sql} <> '')"


def is_filled(c) -> Column:
    """True when a raw value is neither NULL nor exactly ''. White space counts as filled."""
    if isinstance(c, str):
        return F.expr(is_filled_sql(ident(c)))
    return c.isNotNull() & (c != F.lit(""))


def any_filled(cols) -> Column:
    """True when any of the raw columns is filled (before cleaning)."""
    if all(isinstance(c, str) for c in cols):
        return F.expr(any_of(is_filled_sql(ident(c)) for c in cols))
    return reduce(lambda a, b: a | b, [is_filled(c) for c in cols])


def any_not_null(cols) -> Column:
    """True when any of the (cleaned) columns is not NULL."""
    if all(isinstance(c, str) for c in cols):
        return F.expr("coalesce(" + ", ".join(ident(c) for c in cols) + ") IS NOT NULL")
    return F.coalesce(*[_col(c) for c in cols]).isNotNull()
