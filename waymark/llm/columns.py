"""Keep the columns of an operator apart from those that its input already has."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(taken: Iterable[str], name: str) -> str:
    """The name, with as many underscores after it as it takes to differ from all others."""
    taken = {x.lower() for x in taken}
    while name.lower() in taken:
        name += "_"
    return name


def packed(rows: DataFrame, **named) -> DataFrame:
    """All columns of a frame in one struct, ``own``, beside some named expressions over them."""
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("own")
    return rows.select(own, *[expression.alias(name) for name, expression in named.items()])
