"""Laws of the cleaning and fingerprint rules, checked on generated values."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waymark.functions.fingerprint import address_fingerprint
from waymark.functions.text import WHITESPACE, blank_to_null
from waymark.schema import HASH_INPUTS

ALPHABET = st.sampled_from(list(WHITESPACE) + list("ab Z,\"'​é東") + [" "])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=8)), min_size=1, max_size=30)


def _expected(v):
    if v is None:
        return None
    v = v.strip(WHITESPACE)
    return v or None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=TEXTS)
def test_cleaning_trims_unicode_space_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(blank_to_null("v").alias("v"))
    twice = once.select(blank_to_null("v").alias("v"))
    got_once = [r.v for r in once.collect()]
    assert got_once == [_expected(v) for v in values]
    assert [r.v for r in twice.collect()] == got_once


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=4)),
                              min_size=len(HASH_INPUTS), max_size=len(HASH_INPUTS)), min_size=1, max_size=10))
def test_fingerprint_is_md5_of_joined_inputs(spark, rows):
    schema = ", ".join(f"{c} string" for c in HASH_INPUTS)
    df = spark.createDataFrame([tuple(r) for r in rows], schema)
    got = [r.h for r in df.select(address_fingerprint().alias("h")).collect()]
    want = [hashlib.md5("".join(v or "" for v in r).encode("utf-8")).hexdigest() for r in rows]
    assert got == want


def test_white_space_only_becomes_null(spark):
    df = spark.createDataFrame([(WHITESPACE,), ("​",)], "v string")
    assert [r.v for r in df.select(blank_to_null(F.col("v")).alias("v")).collect()] == [None, "​"]
