"""CSV exports read back equal to the ledger rows, awkward values included."""

import datetime as dt
import os

from compare import assert_same_rows

from waymark.functions.time import strip_timezone
from waymark.schema import HISTORY_SCHEMA
from waymark.sources import csv_export as CSV

UTC = dt.timezone.utc


def _history(spark):
    # Made-up delivered rows with commas, quotes, line breaks, long and non-ASCII text and NULLs.
    base = dict(delivery_id="DELIVERY_20250101", delivery_date=dt.datetime(2025, 1, 1, 0, 0, 0, 123456, UTC),
                Connect_ID="1", ts_user_profile_updated=None, address_src_question_cid="207908218",
                address_nickname="user_profile_physical_address", address_source="user_profile",
                ts_address_delivered=dt.datetime(2025, 1, 1, 0, 0, 0, 1, UTC), historical_order=0,
                address_line_1=None, address_line_2=None, street_num=None, street_name=None, apartment_num=None,
                city=None, state=None, zip_code=None, country=None, cross_street_1=None, cross_street_2=None)
    rows = [
        dict(base, address_line_1='12 "Main", St', city="San José"),
        dict(base, Connect_ID="2", address_line_1="Line one\nline two\r\nline three", address_line_2="x" * 2000),
        dict(base, Connect_ID="3", historical_order=None, address_line_1=" inner  spaces ", city="東京", state=""),
        dict(base, Connect_ID="10", historical_order=2, zip_code="02115",
             ts_user_profile_updated=dt.datetime(2024, 3, 5, 12, 34, 56, 789000, UTC), city="Zero​"),
        dict(base, delivery_id="DELIVERY_20250115", Connect_ID="4", city="Other delivery"),
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in HISTORY_SCHEMA.fields) for r in rows], HISTORY_SCHEMA)


def test_export_round_trip(spark, scratch):
    history = _history(spark)
    folder = CSV.export_csv(history, "DELIVERY_20250101", os.path.join(scratch, "exports"))
    assert folder.endswith(os.path.join("exports", "20250101"))
    back = CSV.read_csv(spark, folder)
    expected = CSV.delivery_rows(history, "DELIVERY_20250101").collect()
    assert len(expected) == 4
    assert_same_rows(back, expected)


def test_export_replaces_earlier_files(spark, scratch):
    history = _history(spark)
    root = os.path.join(scratch, "exports")
    CSV.export_csv(history, "DELIVERY_20250101", root)
    folder = CSV.export_csv(history.where("Connect_ID = '1'"), "DELIVERY_20250101", root)
    assert CSV.read_csv(spark, folder).count() == 1


def test_review_extract_is_sorted_and_zone_free(spark, scratch):
    history = _history(spark)
    folder = os.path.join(scratch, "review")
    CSV.export_review_extract(history, "DELIVERY_20250101", folder)
    back = CSV.read_in_file_order(spark, folder, CSV.review_schema()).collect()
    keys = [(r.Connect_ID, r.address_nickname, r.historical_order) for r in back]
    assert [k[0] for k in keys] == ["1", "10", "2", "3"]  # text order by code point
    first = back[1]
    assert first.ts_user_profile_updated == dt.datetime(2024, 3, 5, 12, 34, 56, 789000)
    expected = strip_timezone(CSV.delivery_rows(history, "DELIVERY_20250101")).collect()
    assert_same_rows(spark.createDataFrame(back, CSV.review_schema()), expected)


def test_strip_timezone_ignores_the_session_zone(spark):
    history = _history(spark)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = strip_timezone(history.select("delivery_date")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].delivery_date == dt.datetime(2025, 1, 1, 0, 0, 0, 123456)
