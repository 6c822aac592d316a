"""Jobs without a SQL statement, checked against plain Python over the same tables."""

import collections
import datetime as dt
import os

import brute
import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows

from waymark import schema as S
from waymark.plans import jobs

AS_OF = dt.datetime(2025, 12, 31, 15, tzinfo=dt.timezone.utc)
RUN_ID = "DELIVERY_20251231"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder


def _rows(tables, name):
    return brute.rows(f"{tables}/{name}.parquet")


def _key(r, columns):
    return tuple(r[c] for c in columns)


def _missing(current, ledger, columns):
    """Multiset difference per delivery id of the current rows projected on ``columns``."""
    ids = {r["delivery_id"] for r in current}
    have = collections.Counter(_key(r, columns) for r in ledger if r["delivery_id"] in ids)
    out = []
    for r in current:
        k = _key(r, columns)
        if have[k] > 0:
            have[k] -= 1
        else:
            out.append(r)
    return out


def _current_with_ledger_columns(tables, columns):
    current = _rows(tables, S.CURRENT_TABLE)
    return [{c: r.get(c) for c in columns} | {"delivery_id": r["delivery_id"]} for r in current]


def test_raw_extracts_match_the_rules(spark, tables):
    raw = brute.raw_view(tables, AS_OF)
    assert_same_rows(jobs.union_sources(spark, tables), raw, list(S.RAW_ADDRESS_COLUMNS))
    profile = [r for r in raw if r["address_source"] == "user_profile"]
    assert_same_rows(jobs.profile_addresses(spark, tables), profile, list(S.RAW_ADDRESS_COLUMNS))
    for name, nickname, current in [
        ("current_physical", "user_profile_physical_address", True),
        ("history_mailing", "user_profile_mailing_address", False),
        ("history_alternative", "user_profile_alternative_address", False),
    ]:
        part = [r for r in profile if r["address_nickname"] == nickname and (r["historical_order"] == 0) == current]
        assert_same_rows(getattr(jobs, name)(spark, tables), part, list(S.RAW_ADDRESS_COLUMNS))
    quest = [r for r in raw if r["address_source"] == "module4"]
    assert_same_rows(jobs.questionnaire_addresses(spark, tables), quest, list(S.RAW_ADDRESS_COLUMNS))


def test_append_history_adds_what_is_missing(spark, tables):
    history = _rows(tables, S.HISTORY_TABLE)
    current = _current_with_ledger_columns(tables, S.HISTORY_COLUMNS)
    expected = _missing(current, history, S.HISTORY_COLUMNS)
    assert_same_rows(jobs.append_history(spark, tables), expected, list(S.HISTORY_COLUMNS))


def test_append_metadata_adds_what_is_missing(spark, tables):
    metadata = _rows(tables, S.METADATA_TABLE)
    current = _current_with_ledger_columns(tables, S.METADATA_COLUMNS)
    expected = _missing(current, metadata, S.METADATA_COLUMNS)
    assert_same_rows(jobs.append_metadata(spark, tables), expected, list(S.METADATA_COLUMNS))


def test_record_and_resume(spark, tables):
    current = _rows(tables, S.CURRENT_TABLE)
    history = _rows(tables, S.HISTORY_TABLE)
    metadata = _rows(tables, S.METADATA_TABLE)
    recorded = jobs.record_delivery(spark, tables).collect()
    assert sorted(r.ledger for r in recorded) == sorted(
        ["history"] * len(_missing(current, history, S.HISTORY_COLUMNS))
        + ["metadata"] * len(_missing(current, metadata, S.METADATA_COLUMNS)))
    resumed = jobs.resume_delivery(spark, tables)
    ids = {r["delivery_id"] for r in current}
    complete = [r for r in history if r["delivery_id"] in ids] + _missing(current, history, S.HISTORY_COLUMNS)
    expected = [dict(r, address_hash=brute.fingerprint(r)) for r in complete]
    assert_same_rows(resumed, expected, list(S.DELIVERY_COLUMNS))


def test_delete_delivery_keeps_other_ids(spark, tables):
    metadata = _rows(tables, S.METADATA_TABLE)
    expected = [r for r in metadata if r["delivery_id"] != jobs.DEFAULT_DELIVERY_ID]
    assert_same_rows(jobs.delete_delivery(spark, tables), expected, list(S.METADATA_COLUMNS))


def test_rollback_and_redeliver(spark, tables):
    view = brute.address_view(tables, AS_OF)
    kept = {r["address_hash"] for r in _rows(tables, S.METADATA_TABLE) if r["delivery_id"] != jobs.DEFAULT_DELIVERY_ID}
    expected = [dict(r, delivery_id=RUN_ID, delivery_date=AS_OF) for r in view if r["address_hash"] not in kept]
    assert_same_rows(jobs.rollback_and_redeliver(spark, tables), expected, list(S.DELIVERY_COLUMNS))


def test_run_delivery_returns_new_rows(spark, tables):
    view = brute.address_view(tables, AS_OF)
    delivered = {r["address_hash"] for r in _rows(tables, S.METADATA_TABLE)}
    expected = [dict(r, delivery_id=RUN_ID, delivery_date=AS_OF) for r in view if r["address_hash"] not in delivered]
    assert_same_rows(jobs.run_delivery(spark, tables), expected, list(S.DELIVERY_COLUMNS))
    assert_same_rows(jobs.replace_current_delivery(spark, tables), expected, list(S.DELIVERY_COLUMNS))


def test_create_tables_describes_the_given_tables(spark, tables):
    expected = []
    for name in (S.METADATA_TABLE, S.HISTORY_TABLE, S.CURRENT_TABLE):
        schema = pq.read_schema(f"{tables}/{name}.parquet")
        for i, field in enumerate(schema, start=1):
            kind = {"string": "string", "int64": "bigint"}.get(str(field.type), "timestamp")
            expected.append({"table_name": name, "position": i, "column_name": field.name, "data_type": kind})
    assert_same_rows(jobs.create_tables(spark, tables), expected)


def test_export_extract_and_order(spark, tables):
    history = [r for r in _rows(tables, S.HISTORY_TABLE) if r["delivery_id"] == jobs.DEFAULT_DELIVERY_ID]
    expected = [dict(r, address_hash=brute.fingerprint(r)) for r in history]
    assert_same_rows(jobs.export_csv(spark, tables), expected, list(S.DELIVERY_COLUMNS))
    extract = jobs.export_review_extract(spark, tables).collect()
    assert len(extract) == len(history)

    def order(r):
        return (r.Connect_ID is None, r.Connect_ID or "", r.address_nickname is None, r.address_nickname or "",
                r.historical_order is None, r.historical_order or 0)

    assert [order(r) for r in extract] == sorted(order(r) for r in extract)
    ordered = jobs.order_export(spark, tables).collect()
    assert [order(r) for r in ordered] == sorted(order(r) for r in ordered)
    assert len(ordered) == len(_rows(tables, S.CURRENT_TABLE))
