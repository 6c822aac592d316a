"""Person ids as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def connect_id_text(df: DataFrame, column: str = "Connect_ID") -> Column:
    """The person id as text in plain digits.

    Integer ids are cast; text ids are kept as they are (never trimmed). Floating
    point ids would print as '1.2E9' and change every fingerprint, so they are refused.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.StringType)):
        return F.col(column).cast("string")
    if isinstance(dtype, T.DecimalType) and dtype.scale == 0:
        return F.col(column).cast("string")
    raise TypeError(f"{column} must be an integer or text column, not {dtype.simpleString()}")
