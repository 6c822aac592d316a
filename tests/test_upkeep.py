"""Scheduled deliveries, repairs and purges of the ledgers, against plain Python."""

import collections
import datetime as dt
import os
import subprocess
import sys
import uuid

import brute
import pytest
from builders import golden_participants, golden_questionnaire, participant, participants_df, questionnaire_df
from compare import assert_same_rows

from waymark import schema as S
from waymark.plans import delivery_run as RUN
from waymark.plans import jobs, upkeep
from waymark.sources.ledger import UNRECOVERABLE, LedgerStore

AS_OF = dt.datetime(2025, 12, 31, 15, tzinfo=dt.timezone.utc)
LEDGERS = (S.METADATA_TABLE, S.HISTORY_TABLE, S.CURRENT_TABLE)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def opened(spark, location, **options):
    """The store as a later program finds it: nothing is known but its folder."""
    return LedgerStore.open(spark, f"upkeep_{uuid.uuid4().hex[:10]}", location, **options)


def test_scheduled_deliveries(spark, tables):
    delivered = [r["address_hash"] for r in brute.rows(f"{tables}/{S.METADATA_TABLE}.parquet")]
    view = brute.address_view(tables, AS_OF)
    new = sum(r["address_hash"] not in set(delivered) for r in view)
    expected = [
        (AS_OF, "DELIVERY_20251231", len(view), new, len(delivered) + new),
        (AS_OF + dt.timedelta(days=14), "DELIVERY_20260114", len(view), 0, len(delivered) + new),
    ]
    assert_same_rows(jobs.scheduled_delivery(spark, tables), expected)
    assert spark.table("addresses_all").count() == len(view)


def test_two_programs_share_lasting_ledgers(data_dir, scratch):
    options = "--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=4 --master local[4] pyspark-shell"
    rows = []
    for n, day in enumerate(("2025-12-31", "2026-01-14")):
        command = ["deliver", f"{data_dir}/sf0.001", "--ledgers", f"{scratch}/ledgers", "--as-of", f"{day}T15:00:00Z", "--output", f"{scratch}/{n}"]
        subprocess.run([sys.executable, "-m", "waymark", *command], check=True, env=os.environ | {"PYSPARK_SUBMIT_ARGS": options})
        rows += brute.rows(f"{scratch}/{n}")
    assert rows[0]["new_rows"] > 0 == rows[1]["new_rows"]
    assert rows[0]["view_rows"] == rows[1]["view_rows"] and rows[0]["metadata_rows"] == rows[1]["metadata_rows"]


def files(folder):
    return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_changes_to_given_ledgers_write_only_what_changes(spark, data_dir, scratch):
    given = {t: spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in LEDGERS}
    store = opened(spark, f"{scratch}/own", given=given)
    store.create_tables()
    missing = store.append_missing(store.metadata_table, store.current().limit(3)).count()
    store.delete_delivery("DELIVERY_20250101")
    left = given[S.METADATA_TABLE].where("delivery_id <> 'DELIVERY_20250101'").count()
    assert store.metadata().count() == left + missing
    assert sum(files(f"{scratch}/own").values()) < 30_000 < os.path.getsize(f"{data_dir}/sf0.01/{S.METADATA_TABLE}.parquet")


def repaired(tables):
    """The expected outcome of a repair, row by row."""
    metadata, history, current = (brute.rows(f"{tables}/{t}.parquet") for t in LEDGERS)
    history = [{**r, "address_hash": brute.fingerprint(r)} for r in history]
    pairs = [{(r["delivery_id"], r["address_hash"]) for r in rows} for rows in (metadata, history)]
    texts = collections.defaultdict(set)
    for r in [*history, *current, *brute.address_view(tables, AS_OF)]:
        texts[brute.fingerprint(r), *(r[c] for c in upkeep.OWNER)].add(tuple(r[f] for f in brute.FIELDS))
    out = [{**r, "outcome": "metadata"} for r in history if (r["delivery_id"], r["address_hash"]) not in pairs[0]]
    for r in metadata:
        if (r["delivery_id"], r["address_hash"]) not in pairs[1]:
            found = texts[r["address_hash"], *(r[c] for c in upkeep.OWNER)]
            fields = next(iter(found)) if len(found) == 1 else [None] * 11
            out.append({**r, **dict(zip(brute.FIELDS, fields)), "outcome": "history" if len(found) == 1 else "unrecoverable"})
    return out


def test_repair(spark, tables):
    expected = repaired(tables)
    assert_same_rows(jobs.repair_ledgers(spark, tables), expected, ["outcome", *upkeep.ROW_COLUMNS])
    assert {r["outcome"] for r in expected} >= {"metadata", "history"}


def test_a_second_repair_finds_only_what_is_lost(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    store = opened(spark, f"{scratch}/own", given={t: spark.read.parquet(f"{folder}/{t}.parquet") for t in LEDGERS})
    # Made-up row: its fingerprint belongs to no address text.
    store.create_tables()
    store.append(store.metadata_table, store.metadata().limit(1).selectExpr("* except (address_hash)", "'lost' AS address_hash"))
    people, responses = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("participants", "questionnaire"))
    first = upkeep.repair_ledgers(store, people, responses, AS_OF).where("outcome = 'unrecoverable'").collect()
    again = upkeep.repair_ledgers(store, people, responses, AS_OF).collect()
    assert "lost" in {r.address_hash for r in again} and sorted(map(str, again)) == sorted(map(str, first))
    assert spark.table(store.name(UNRECOVERABLE)).count() == len(again)


def test_purge(spark, tables):
    gone = {
        str(p["Connect_ID"]) for p in brute.rows(f"{tables}/participants.parquet")
        if p["Connect_ID"] is not None and p["d_831041022"] not in (None, 104430631)
    }
    expected = []
    for table in LEDGERS:
        own = collections.defaultdict(list)
        for r in brute.rows(f"{tables}/{table}.parquet"):
            own[r["delivery_id"]].append(r["Connect_ID"])
        for delivery_id, people in own.items():
            hit = [p for p in people if p in gone]
            expected.append((table, delivery_id, len(hit), len(people) - len(hit), len(set(hit))))
    assert_same_rows(jobs.purge_destroyed_participants(spark, tables), expected)


def test_purge_of_lasting_ledgers_leaves_other_deliveries_alone(spark, scratch):
    """Person 2 is in the first delivery only; person 9, alone in the second, is erased with it."""
    people, responses = golden_participants(), questionnaire_df(spark, golden_questionnaire())
    later = [*people, participant(9, mailing={"d_521824358": "4 Ash Ct"})]
    for rows, day in ((people, 1), (later, 15)):
        RUN.deliver(participants_df(spark, rows), responses, scratch, dt.datetime(2025, 2, day, tzinfo=dt.timezone.utc))
    store = opened(spark, f"{scratch}/ledgers")
    before = files(f"{scratch}/ledgers/{S.METADATA_TABLE}")
    later[-1]["d_831041022"] = 353358909
    asked = participants_df(spark, later[-1:])
    report = upkeep.purge_destroyed_participants(store, asked)
    assert {(r.table_name, r.delivery_id): (r.removed_rows, r.kept_rows) for r in report.collect()} == {
        (S.METADATA_TABLE, "DELIVERY_20250201"): (0, 7), (S.METADATA_TABLE, "DELIVERY_20250215"): (1, 0),
        (S.HISTORY_TABLE, "DELIVERY_20250201"): (0, 7), (S.HISTORY_TABLE, "DELIVERY_20250215"): (1, 0),
        (S.CURRENT_TABLE, "DELIVERY_20250215"): (1, 0),
    }
    assert files(f"{scratch}/ledgers/{S.METADATA_TABLE}") == {f: n for f, n in before.items() if "20250201" in f}
    later_program = opened(spark, f"{scratch}/ledgers")
    assert later_program.metadata().count() == later_program.history().count() == 7
    assert upkeep.purge_destroyed_participants(later_program, asked).where("removed_rows > 0").isEmpty()
