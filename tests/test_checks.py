"""Input checks, ledger checks and coverage reports against plain Python computations."""

import collections
import datetime as dt
import hashlib
import os

import brute
import pytest
from builders import (element, golden_participants, golden_questionnaire, participants_df,
                      questionnaire_df, slot)
from compare import assert_same_rows

from waymark.operators import delivery as D
from waymark.operators import profile as P
from waymark.operators import quality as Q
from waymark.operators.standardize import address_view
from waymark.sources import inputs as IN

AS_OF = dt.datetime(2025, 12, 31, 15, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder


def _ids(rows):
    return [None if r["Connect_ID"] is None else str(r["Connect_ID"]) for r in rows]


def test_orphan_responses(spark, tables):
    people = set(i for i in _ids(brute.rows(f"{tables}/participants.parquet", ["Connect_ID"])) if i)
    responses = collections.Counter(
        r["Connect_ID"] for r in brute.rows(f"{tables}/questionnaire.parquet", ["Connect_ID"]) if r["Connect_ID"]
    )
    expected = [{"Connect_ID": k, "responses": v} for k, v in responses.items() if k not in people]
    got = Q.orphan_responses(IN.read_questionnaire(spark, tables), IN.read_participants(spark, tables))
    assert_same_rows(got, expected)


def test_repeated_participants(spark, tables):
    rows = brute.rows(f"{tables}/participants.parquet")
    groups = collections.defaultdict(list)
    for r in rows:
        if r["Connect_ID"] is not None:
            groups[str(r["Connect_ID"])].append(repr(sorted(r.items())))
    expected = [{"Connect_ID": k, "rows": len(v), "identical": len(set(v)) == 1}
                for k, v in groups.items() if len(v) > 1]
    assert_same_rows(Q.repeated_participants(IN.read_participants(spark, tables)), expected)


def _breaks(rows):
    out = []
    for r in rows:
        if r["Connect_ID"] is None:
            continue
        previous = None
        for i, e in enumerate(r["d_569151507"] or []):
            t = brute.parse_time(e["d_371303487"])
            if t is not None and previous is not None and t < previous:
                out.append({"Connect_ID": str(r["Connect_ID"]), "historical_order": i + 1,
                            "ts_user_profile_updated": t, "previous_updated": previous})
            if t is not None:
                previous = t
    return out


def test_history_time_order_breaks(spark, tables):
    rows = brute.rows(f"{tables}/participants.parquet")
    assert_same_rows(Q.history_time_order_breaks(IN.read_participants(spark, tables)), _breaks(rows))


def test_input_quality_report(spark, tables):
    people = brute.rows(f"{tables}/participants.parquet")
    responses = brute.rows(f"{tables}/questionnaire.parquet", ["Connect_ID"])
    pids, qids = _ids(people), [r["Connect_ID"] for r in responses]
    known = set(i for i in pids if i)
    elements = [e for r in people for e in (r["d_569151507"] or [])]
    expected = {
        "participants_null_id": pids.count(None),
        "participants_extra_rows": len([i for i in pids if i]) - len(known),
        "questionnaire_null_id": qids.count(None),
        "questionnaire_extra_rows": len([i for i in qids if i]) - len(set(i for i in qids if i)),
        "questionnaire_orphan_rows": len([i for i in qids if i and i not in known]),
        "history_null_time": sum(1 for e in elements if e["d_371303487"] is None),
        "history_bad_time": 0,
        "history_out_of_order": len(_breaks(people)),
    }
    got = Q.input_quality_report(IN.read_participants(spark, tables), IN.read_questionnaire(spark, tables))
    assert [r.check_name for r in got.collect()] == list(expected)
    assert {r.check_name: r["count"] for r in got.collect()} == expected


def test_bad_update_time_is_counted_and_fails_strict_reading(spark):
    # Made-up history texts: one readable, one not.
    people = [golden_participants()[0]]
    people[0]["d_569151507"] = [element("2024-01-01T00:00:00Z"), element("yesterday")]
    df = participants_df(spark, people)
    report = {r.check_name: r["count"] for r in Q.input_quality_report(df, questionnaire_df(spark, [])).collect()}
    assert report["history_bad_time"] == 1
    with pytest.raises(Exception, match="unreadable profile update time"):
        P.history_update_times(df).collect()


def test_repeated_metadata_rows(spark, tables):
    rows = brute.rows(f"{tables}/address_delivery_metadata.parquet")
    columns = list(rows[0])
    c = collections.Counter(tuple(r[k] for k in columns) for r in rows)
    expected = [dict(zip(columns + ["copies"], k + (v,))) for k, v in c.items() if v > 1]
    assert_same_rows(Q.repeated_metadata_rows(IN.read_metadata(spark, tables)), expected, columns + ["copies"])


def test_ledger_reconciliation(spark, tables):
    meta = brute.rows(f"{tables}/address_delivery_metadata.parquet")
    hist = brute.rows(f"{tables}/address_deliveries.parquet")
    m = collections.Counter((r["delivery_id"], r["address_hash"]) for r in meta)
    h = collections.Counter((r["delivery_id"], brute.fingerprint(r)) for r in hist)
    out = collections.defaultdict(lambda: [0, 0, 0, 0])
    for key in set(m) | set(h):
        o = out[key[0]]
        o[0] += m[key]
        o[1] += h[key]
        o[2] += max(0, m[key] - h[key])
        o[3] += max(0, h[key] - m[key])
    expected = [dict(delivery_id=k, metadata_rows=v[0], history_rows=v[1], metadata_only=v[2], history_only=v[3])
                for k, v in out.items()]
    assert_same_rows(Q.ledger_reconciliation(IN.read_metadata(spark, tables), IN.read_history(spark, tables)),
                     expected)


def test_delivered_now_ineligible(spark, tables):
    people = brute.rows(f"{tables}/participants.parquet")
    eligible = {str(p["Connect_ID"]) for p in people if brute.eligible(p)}
    meta = brute.rows(f"{tables}/address_delivery_metadata.parquet")
    expected = [r for r in meta if r["Connect_ID"] not in eligible]
    got = Q.delivered_now_ineligible(IN.read_metadata(spark, tables), IN.read_participants(spark, tables))
    assert_same_rows(got, expected, list(meta[0]))


def test_new_addresses_and_coverage(spark, tables):
    view_rows = brute.address_view(tables, AS_OF)
    meta = brute.rows(f"{tables}/address_delivery_metadata.parquet")
    delivered = {r["address_hash"] for r in meta}
    new = [r for r in view_rows if r["address_hash"] not in delivered]
    view = address_view(IN.read_participants(spark, tables), IN.read_questionnaire(spark, tables), AS_OF)
    new_df = D.new_addresses(view, IN.read_metadata(spark, tables), "DELIVERY_20251231", AS_OF)
    expected = [dict(r, delivery_id="DELIVERY_20251231", delivery_date=AS_OF) for r in new]
    assert_same_rows(new_df, expected)
    people = brute.rows(f"{tables}/participants.parquet")
    eligible = {str(p["Connect_ID"]) for p in people if brute.eligible(p)}
    coverage = Q.eligible_coverage(IN.read_participants(spark, tables), view, IN.read_metadata(spark, tables))
    assert coverage.collect()[0].asDict() == {
        "eligible_people": len(eligible),
        "people_with_addresses": len({r["Connect_ID"] for r in view_rows}),
        "people_delivered": len(eligible & {r["Connect_ID"] for r in meta}),
        "new_rows": len(new),
        "people_waiting": len({r["Connect_ID"] for r in new}),
    }
    without = Q.eligible_without_address(IN.read_participants(spark, tables), view)
    assert_same_rows(without, [{"Connect_ID": i} for i in eligible - {r["Connect_ID"] for r in view_rows}])
    superseded = Q.superseded_ledger_hashes(IN.read_metadata(spark, tables), view)
    view_hashes = {r["address_hash"] for r in view_rows}
    last = {}
    for r in meta:
        key = (r["Connect_ID"], r["address_nickname"], r["address_hash"])
        if r["address_hash"] not in view_hashes:
            last[key] = max(last.get(key, ""), r["delivery_id"])
    assert_same_rows(superseded, [dict(Connect_ID=k[0], address_nickname=k[1], address_hash=k[2],
                                       last_delivery_id=v) for k, v in last.items()])


def test_fingerprint_collisions_find_joined_field_clashes(spark):
    responses = golden_questionnaire()
    # Made-up slots whose street number and name join to the same text.
    responses.append(dict(responses[0]))
    responses[-1].update(slot("home_address_01", street_num="1", street_name="2Main St", backup_city="Bethesda",
                              state="MD", zip_code="20814"))
    view = address_view(participants_df(spark, golden_participants()), questionnaire_df(spark, responses), AS_OF)
    rows = Q.fingerprint_collisions(view).collect()
    assert [(r.address_hash, r.variants, r.rows) for r in rows] == [("f7f7db594df934c10a4fe49aee71544c", 2, 2)]


def test_delivery_id_check(spark, tables):
    meta = brute.rows(f"{tables}/address_delivery_metadata.parquet", ["delivery_id", "delivery_date"])
    pairs = {(r["delivery_id"], r["delivery_date"]) for r in meta}
    expected = []
    for i, d in pairs:
        derived = "DELIVERY_" + d.astimezone(dt.timezone.utc).strftime("%Y%m%d")
        expected.append(dict(delivery_id=i, delivery_date=d, derived_id=derived, folder=derived[9:],
                             matches=derived == i))
    assert_same_rows(Q.delivery_id_check(IN.read_metadata(spark, tables)), expected)


def test_unnest_history_keeps_every_element(spark, tables):
    rows = brute.rows(f"{tables}/participants.parquet")
    expected = [{"Connect_ID": None if r["Connect_ID"] is None else str(r["Connect_ID"]), "element_position": i,
                 "d_371303487": e["d_371303487"]} for r in rows for i, e in enumerate(r["d_569151507"] or [])]
    assert_same_rows(P.unnest_history(IN.read_participants(spark, tables)), expected)


def test_fingerprint_matches_hashlib(spark):
    text = "1121490150home_address_01module412Main StBethesdaMD20814"
    view = address_view(participants_df(spark, golden_participants()),
                        questionnaire_df(spark, golden_questionnaire()), AS_OF)
    hashes = {r.address_hash for r in view.collect()}
    assert hashlib.md5(text.encode()).hexdigest() in hashes


def test_address_changes(spark, tables):
    columns = ("d_207908218", "d_224392018", "d_451993790", "d_187799450", "d_449168732")
    expected = []
    for p in brute.rows(f"{tables}/participants.parquet"):
        if not brute.eligible(p):
            continue
        current = tuple(brute.clean(p[c]) for c in columns)
        elements = [tuple(brute.clean(e[c]) for c in columns) for e in (p["d_569151507"] or [])]
        history = [a for a in elements if any(v is not None for v in a)]
        every = [a for a in [current] + history if any(v is not None for v in a)]
        changes = sum(1 for a, b in zip(history, history[1:]) if a != b)
        expected.append({"Connect_ID": str(p["Connect_ID"]), "history_elements": len(p["d_569151507"] or []),
                         "distinct_addresses": len(set(every)), "changes": changes})
    assert_same_rows(Q.address_changes(IN.read_participants(spark, tables)), expected)


def test_delivery_reach(spark, tables):
    meta = brute.rows(f"{tables}/address_delivery_metadata.parquet", ["Connect_ID", "delivery_id"])
    first = {}
    for r in meta:
        first[r["Connect_ID"]] = min(first.get(r["Connect_ID"], r["delivery_id"]), r["delivery_id"])
    pairs = {(r["Connect_ID"], r["delivery_id"]) for r in meta}
    out = collections.defaultdict(lambda: [0, 0, 0])
    for person, delivery in pairs:
        o = out[delivery]
        o[0] += 1
        o[1 if first[person] == delivery else 2] += 1
    expected = [dict(delivery_id=k, people=v[0], first_time=v[1], returning=v[2]) for k, v in out.items()]
    assert_same_rows(Q.delivery_reach(IN.read_metadata(spark, tables)), expected)
