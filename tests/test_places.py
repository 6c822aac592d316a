"""Places, shared homes, misspellings, reasons and addresses at delivery, against plain Python."""

import collections
import datetime as dt
import os
import random
import re

import brute
import pytest
from compare import assert_same_rows

from waymark import schema as S
from waymark.operators import places
from waymark.operators.groups import connected_groups
from waymark.plans import jobs

AS_OF = dt.datetime(2025, 12, 31, 15, tzinfo=dt.timezone.utc)
PHYSICAL = "user_profile_physical_address"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def normal(value):
    return brute.clean(re.sub(f"[{''.join(brute.WS)}]+", " ", (value or "").upper()))


def joined(*values):
    return " ".join(v for v in values if v is not None) or None


def place(row):
    n = {f: normal(row[f]) for f in brute.FIELDS}
    return (joined(n["address_line_1"], n["street_num"], n["street_name"]), joined(n["address_line_2"], n["apartment_num"]),
            n["city"], n["state"], n["zip_code"], n["country"], n["cross_street_1"], n["cross_street_2"])


def history(tables):
    return brute.rows(f"{tables}/{S.HISTORY_TABLE}.parquet")


def test_distinct_addresses(spark, tables):
    own = collections.defaultdict(list)
    for r in history(tables):
        if any(place(r)):
            own[place(r)].append(r)
    expected = [(*p, len(rs), len({r["Connect_ID"] for r in rs}), min(r["delivery_id"] for r in rs)) for p, rs in own.items()]
    assert_same_rows(jobs.distinct_addresses(spark, tables), expected)
    links = places.places_of_fingerprints(spark.read.parquet(f"{tables}/{S.HISTORY_TABLE}.parquet"))
    assert_same_rows(links, {(brute.fingerprint(r), *place(r)) for r in history(tables) if any(place(r))})


def groups_of(links, nodes):
    leader = {n: n for n in nodes}

    def top(n):
        while leader[n] != n:
            n = leader[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        leader[b] = a
    return {n: top(n) for n in nodes}


def test_shared_home_groups(spark, tables):
    homes, people = collections.defaultdict(set), set()
    for r in history(tables):
        n = {f: normal(r[f]) for f in brute.FIELDS}
        kind = r["address_nickname"] == PHYSICAL or r["address_nickname"].startswith("home_address_")
        if kind and (n["address_line_1"] or n["street_num"] and n["street_name"]) and (n["city"] or n["zip_code"]):
            people.add(r["Connect_ID"])
            homes[(*place(r)[:4], n["zip_code"] and n["zip_code"][:5])].add(r["Connect_ID"])
    group = groups_of([(min(h), p) for h in homes.values() for p in h], people)
    size = collections.Counter(group.values())
    shared = collections.Counter(group[min(h)] for h in homes.values() if len(h) > 1)
    assert_same_rows(jobs.shared_home_groups(spark, tables), [(p, g, size[g], shared[g]) for p, g in group.items()])


def test_long_chains_and_very_common_links(spark):
    names = [f"n{k:04}" for k in range(700)]
    random.Random(4).shuffle(names)
    chain = list(zip(names[:400], names[1:400]))
    star = [(names[400], x) for x in names[401:690]]
    links = chain + star + star[:5]
    alone = [(names[695], names[695])]
    got = {r.node: r.group_id for r in connected_groups(spark.createDataFrame(links + alone, "a string, b string")).collect()}
    assert got == groups_of(links, names[:690])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def misspelled(rows):
    counts = collections.Counter()
    for r in rows:
        street, unit, city, state, zip_code = place(r)[:5]
        if street and zip_code:
            counts[zip_code[:5], joined(street, unit, city, state)] += 1
    alike = collections.defaultdict(list)
    for (zip_code, address), n in counts.items():
        alike[zip_code, tuple(w for w in address.split(" ") if re.search("[0-9]", w))].append((address, n))
    return [
        (key[0], a, b, edits(a, b), n, m)
        for key, own in alike.items() for a, n in own for b, m in own
        if a.encode() < b.encode() and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2
    ]


def test_misspelled_addresses(spark, tables):
    assert_same_rows(jobs.misspelled_addresses(spark, tables), misspelled(history(tables)))


def test_misspellings_of_made_up_addresses(spark):
    """Made-up addresses with up to three random edits each, some very short."""
    luck, rows = random.Random(6), []
    for _ in range(400):
        text = list(luck.choice(["12 ALDER STREET", "12 ÉLM RD", "A", "AB", "OAK", "7 B", "PO BOX 12 NORTH END"]))
        for _ in range(luck.randrange(4)):
            at = luck.randrange(len(text) + 1)
            text[at : at + luck.randrange(2)] = luck.choice(["", "X", "É", " ", "b"])
        rows.append({**dict.fromkeys(brute.FIELDS), "address_line_1": "".join(text), "zip_code": luck.choice(["20850", "20850-1", "1"])})
    frame = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in brute.FIELDS))
    spark.sparkContext.getCheckpointDir() or spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    assert_same_rows(places.misspelled_addresses(frame), misspelled(rows))


def test_cut_addresses_are_not_broadcast(spark, data_dir):
    """They take far more room than the files that their size is estimated from."""
    found = jobs.misspelled_addresses(spark, os.path.join(data_dir, "sf0.01"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_new_address_reasons(spark, tables):
    delivered = {r["address_hash"] for r in brute.rows(f"{tables}/{S.METADATA_TABLE}.parquet")}
    earlier = collections.defaultdict(list)
    for r in history(tables):
        earlier[r["Connect_ID"], r["address_nickname"]].append(r)
    expected = []
    for r in brute.address_view(tables, AS_OF):
        if r["address_hash"] in delivered:
            continue
        slot = earlier[r["Connect_ID"], r["address_nickname"]]
        same = [h for h in slot if all(h[f] == r[f] for f in brute.FIELDS)]
        alike = [h for h in slot if all(normal(h[f]) == normal(r[f]) for f in brute.FIELDS)]
        reason, found = next((x for x in (("unrecorded", same), ("respelled", alike), ("changed", slot)) if x[1]), ("first", []))
        last = max((h["delivery_id"] for h in found), default=None)
        expected.append((r["Connect_ID"], r["address_nickname"], r["historical_order"], r["address_hash"], reason, last))
    assert_same_rows(jobs.new_address_reasons(spark, tables), expected)
    assert {e[4] for e in expected} >= {"first", "changed"}


def test_address_at_delivery(spark, tables):
    text = lambda fields: tuple((f is not None, (f or "").encode()) for f in fields)
    updates, now, people = collections.defaultdict(list), collections.defaultdict(list), set()
    for p in brute.rows(f"{tables}/participants.parquet"):
        people |= {str(p["Connect_ID"])} if brute.eligible(p) else set()
    for r in brute.address_view(tables, AS_OF):
        if r["address_nickname"] == PHYSICAL:
            fields = tuple(r[f] for f in ("address_line_1", "address_line_2", "city", "state", "zip_code"))
            if r["historical_order"] == 0:
                now[r["Connect_ID"]].append(fields)
            elif r["ts_user_profile_updated"]:
                updates[r["Connect_ID"]].append((r["ts_user_profile_updated"], r["historical_order"], text(fields), fields))
    times = {}
    for r in history(tables):
        key = r["delivery_id"], r["Connect_ID"]
        times[key] = max(times.get(key, r["delivery_date"]), r["delivery_date"])
    expected = []
    for (delivery_id, person), at in times.items():
        if person not in people:
            continue
        found = max((u for u in updates[person] if u[0] <= at), default=None)
        if found:
            expected.append((delivery_id, person, at, found[0], found[1], *found[3]))
        elif not updates[person] and now[person]:
            expected.append((delivery_id, person, at, None, 0, *max(now[person], key=text)))
        else:
            expected.append((delivery_id, person, at, *[None] * 7))
    assert_same_rows(jobs.address_at_delivery(spark, tables), expected)
