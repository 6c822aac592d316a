"""The address fingerprint that decides whether an address was delivered."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions.sql_text import ident
from waymark.schema import HASH_INPUTS


def address_fingerprint(columns=HASH_INPUTS) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of the inputs joined with no separator.

    NULL inputs count as ''. The hash ignores the history position and the
    timestamps, so an address that moves into history is not sent again; it is
    sensitive to case and inner spaces. With no separator, '1' + '23rd St' and
    '12' + '3rd St' collide; existing ledgers depend on this, so it is kept.
    """
    return F.expr("md5(concat_ws('', " + ", ".join(f"CAST({ident(c)} AS STRING)" for c in columns) + "))")
