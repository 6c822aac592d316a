"""Comparing Spark results with expected rows as multisets, floats to a tolerance."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):  # numpy scalars
        return _norm(v.item())
    return v


def bag(rows, columns=None):
    out = collections.Counter()
    for r in rows:
        if isinstance(r, dict):
            values = [r[c] for c in columns]
        elif columns is not None and hasattr(r, "asDict"):
            d = r.asDict()
            values = [d[c] for c in columns]
        else:
            values = list(r)
        out[tuple(_norm(v) for v in values)] += 1
    return out


def assert_same_rows(df, expected, columns=None):
    columns = columns or df.columns
    got = bag(df.collect(), columns)
    want = bag(expected, columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
