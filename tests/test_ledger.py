"""Delivery runs against a ledger store: reruns, edits, rollbacks and retries."""

import datetime as dt
import os
import uuid

import pytest
from builders import (address, element, golden_participants, golden_questionnaire, participants_df,
                      questionnaire_df, slot)

from waymark.operators.reports import summary_statistics
from waymark.plans import delivery_run as RUN
from waymark.sources.csv_export import export_folder, read_csv
from waymark.sources.ledger import LedgerStore

FIRST = dt.datetime(2025, 2, 1, 9, tzinfo=dt.timezone.utc)
LATER_SAME_DAY = dt.datetime(2025, 2, 1, 17, tzinfo=dt.timezone.utc)
NEXT = dt.datetime(2025, 2, 15, 9, tzinfo=dt.timezone.utc)


@pytest.fixture()
def store(spark, scratch):
    return LedgerStore.open(spark, f"ledger_{uuid.uuid4().hex[:10]}", os.path.join(scratch, "db"))


def run(spark, store, scratch, people, responses, as_of):
    return RUN.run_delivery(
        store, participants_df(spark, people), questionnaire_df(spark, responses), as_of,
        os.path.join(scratch, "exports"), os.path.join(scratch, "reports"),
    )


def counts(store):
    return store.metadata().count(), store.history().count(), store.current().count()


def test_first_run_records_and_exports(spark, store, scratch):
    new = run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST)
    assert new.count() == 7
    assert counts(store) == (7, 7, 7)
    assert {r.delivery_id for r in store.metadata().collect()} == {"DELIVERY_20250201"}
    exported = read_csv(spark, export_folder(os.path.join(scratch, "exports"), "DELIVERY_20250201"))
    assert sorted(r.address_hash for r in exported.collect()) == sorted(r.address_hash for r in new.collect())
    report = spark.read.parquet(os.path.join(scratch, "reports", "DELIVERY_20250201"))
    overview = report.where("report = 'overview'").collect()[0]
    assert (overview["count"], overview["average"]) == (7, 3.5)


def test_second_run_finds_nothing_and_empties_current(spark, store, scratch):
    run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST)
    again = run(spark, store, scratch, golden_participants(), golden_questionnaire(), NEXT)
    assert again.count() == 0
    assert counts(store) == (7, 7, 0)


def _edited(change):
    people = golden_participants()
    change(people)
    return people


@pytest.mark.parametrize("change, expected", [
    # Case changes the fingerprint.
    (lambda p: p[0].update(address("mailing", "PO BOX 7", None, "Rockville", "MD", "20850")), 1),
    # Outer white space does not.
    (lambda p: p[0].update(address("mailing", "  PO Box 7\t", None, " Rockville", "MD", "20850")), 0),
    # Moving the mailing address into history does not either.
    (lambda p: (p[0].update(address("mailing")), p[0]["d_569151507"].append(
        element("2024-05-01T00:00:00Z", mailing=address("mailing", "PO Box 7", None, "Rockville", "MD", "20850"))
    )), 0),
    # Completing the questionnaire makes person 2's response deliverable.
    (lambda p: p[1].update({"d_663265240": 231311385}), 1),
])
def test_edits_after_first_delivery(spark, store, scratch, change, expected):
    run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST)
    new = run(spark, store, scratch, _edited(change), golden_questionnaire(), NEXT)
    assert new.count() == expected
    assert counts(store)[0] == 7 + expected


def test_joined_fields_collide_and_are_not_redelivered(spark, store, scratch):
    run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST)
    responses = golden_questionnaire()
    responses[0].update(slot("home_address_01", street_num="1", street_name="2Main St", backup_city="Bethesda",
                             state="MD", zip_code="20814"))
    assert run(spark, store, scratch, golden_participants(), responses, NEXT).count() == 0


def test_rollback_then_run_finds_the_same_rows(spark, store, scratch):
    first = run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST)
    hashes = sorted(r.address_hash for r in first.collect())
    store.delete_delivery("DELIVERY_20250201")
    assert counts(store) == (0, 0, 7)
    again = run(spark, store, scratch, golden_participants(), golden_questionnaire(), NEXT)
    assert sorted(r.address_hash for r in again.collect()) == hashes


def test_rollback_of_unknown_id_changes_nothing(spark, store, scratch):
    run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST)
    store.delete_delivery("DELIVERY_19990101")
    store.delete_delivery("delivery_20250201")  # ids match exactly, case included
    assert counts(store) == (7, 7, 7)


def test_edit_delivered_later_the_same_day_exports_the_whole_id(spark, store, scratch):
    run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST)
    people = _edited(lambda p: p[0].update(address("mailing", "PO BOX 7", None, "Rockville", "MD", "20850")))
    new = run(spark, store, scratch, people, golden_questionnaire(), LATER_SAME_DAY)
    assert new.count() == 1
    assert counts(store) == (8, 8, 1)
    exported = read_csv(spark, export_folder(os.path.join(scratch, "exports"), "DELIVERY_20250201"))
    assert exported.count() == 8


def test_retry_after_failed_export_records_nothing_twice(spark, store, scratch):
    store.create_tables()
    people, responses = participants_df(spark, golden_participants()), questionnaire_df(spark, golden_questionnaire())
    current = RUN.find_new_addresses(store, people, responses, FIRST)
    store.append_missing(store.history_table, current)  # the run stops here
    again = run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST)
    assert again.count() == 7
    assert counts(store) == (7, 7, 7)


def test_retry_minutes_later_records_and_exports_nothing_twice(spark, store, scratch):
    store.create_tables()
    people, responses = participants_df(spark, golden_participants()), questionnaire_df(spark, golden_questionnaire())
    current = RUN.find_new_addresses(store, people, responses, FIRST)
    store.append_missing(store.history_table, current)  # the run stops here
    run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST + dt.timedelta(minutes=5))
    assert counts(store) == (7, 7, 7)
    assert read_csv(spark, export_folder(os.path.join(scratch, "exports"), "DELIVERY_20250201")).count() == 7


def test_resume_on_an_empty_store(spark, store, scratch):
    exported = RUN.resume_delivery(store, os.path.join(scratch, "exports"), os.path.join(scratch, "reports"))
    assert exported.count() == 0 and "address_hash" in exported.columns


def test_appends_take_any_number_of_delivery_ids(spark, store, scratch):
    run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST)
    one = store.current().limit(1).drop("delivery_id")
    many = one.crossJoin(spark.range(1001).selectExpr("concat('DELIVERY_', 20300000 + id) AS delivery_id"))
    assert store.missing_rows(store.metadata_table, many).count() == 1001
    assert RUN._current_ids(many)[-1] == "DELIVERY_20301000"


def test_record_delivery_is_idempotent_and_keeps_repeats(spark, store, scratch):
    store.create_tables()
    people = golden_participants()
    people.append(dict(people[0]))  # a repeated row repeats all of person 1's rows: 13 in all
    RUN.find_new_addresses(store, participants_df(spark, people), questionnaire_df(spark, golden_questionnaire()),
                           FIRST)
    appended = RUN.record_delivery(store).collect()
    assert len([r for r in appended if r.ledger == "history"]) == 13
    assert len([r for r in appended if r.ledger == "metadata"]) == 13
    assert all(r.address_hash is not None for r in appended)
    assert RUN.record_delivery(store).count() == 0
    assert counts(store) == (13, 13, 13)


def test_history_with_extra_columns_is_conformed(spark, store, scratch):
    spark.sql(
        f"CREATE TABLE {store.name('address_deliveries')} (delivery_id string, delivery_date timestamp, "
        "Connect_ID string, ts_user_profile_updated timestamp, address_src_question_cid string, "
        "address_nickname string, address_source string, ts_address_delivered timestamp, historical_order bigint, "
        "address_line_1 string, address_line_2 string, street_num string, street_name string, apartment_num string, "
        "city string, state string, zip_code string, country string, cross_street_1 string, cross_street_2 string, "
        "note string, address_hash string) USING parquet PARTITIONED BY (delivery_id)"
    )
    run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST)
    rows = store.history().collect()
    assert len(rows) == 7
    assert all(r.note is None and r.address_hash is not None for r in rows)


def test_report_on_unknown_delivery(spark, store, scratch):
    run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST)
    rows = summary_statistics(store.history(), "DELIVERY_19990101").collect()
    assert sorted((r.report, r["count"], r.average) for r in rows) == [("overview", 0, None), ("participants", 0, None)]


def test_create_tables_keeps_existing_rows(spark, store, scratch):
    run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST)
    store.create_tables()
    assert counts(store) == (7, 7, 7)
    described = store.describe().collect()
    assert [r.column_name for r in described if r.table_name == "address_delivery_metadata"][0] == "delivery_id"


def test_a_run_after_a_rollback_on_the_same_day_has_its_own_time(spark, store, scratch):
    run(spark, store, scratch, golden_participants(), golden_questionnaire(), FIRST)
    store.delete_delivery("DELIVERY_20250201")
    again = run(spark, store, scratch, golden_participants(), golden_questionnaire(), LATER_SAME_DAY)
    assert {r.delivery_date for r in again.collect()} == {LATER_SAME_DAY.replace(tzinfo=None)}
    assert counts(store) == (7, 7, 7)
