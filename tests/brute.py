"""Plain-Python versions of the address computations, row by row, used as test oracles.

They read the same Parquet tables with pyarrow and follow the written rules
directly, with no Spark, so a disagreement points at the Spark plan.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import pyarrow.parquet as pq

from waymark import slots as SL

WS = set(
    [chr(c) for c in range(0x09, 0x0E)] + [" ", "\x85", "\xa0", " "]
    + [chr(c) for c in range(0x2000, 0x200B)] + [" ", " ", " ", " ", "　"]
)
FIELDS = ["address_line_1", "address_line_2", "street_num", "street_name", "apartment_num",
          "city", "state", "zip_code", "country", "cross_street_1", "cross_street_2"]


def rows(path, columns=None):
    return pq.read_table(path, columns=columns).to_pylist()


def clean(v):
    if v is None:
        return None
    i, j = 0, len(v)
    while i < j and v[i] in WS:
        i += 1
    while j > i and v[j - 1] in WS:
        j -= 1
    v = v[i:j]
    return v or None


def filled(v):
    return v is not None and v != ""


def fingerprint(r):
    parts = [r["Connect_ID"], r["address_src_question_cid"], r["address_nickname"], r["address_source"]]
    parts += [r[f] for f in FIELDS]
    return hashlib.md5("".join(p or "" for p in parts).encode("utf-8")).hexdigest()


def parse_time(text):
    if text is None:
        return None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?", text):
        raise ValueError(text)
    t = text.rstrip("Z").replace(" ", "T")
    return dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc)


def eligible(p):
    return (p["Connect_ID"] is not None and p["d_821247024"] == SL.VERIFIED_CODE
            and p["d_831041022"] == SL.NO_DESTRUCTION_CODE)


def complete(p):
    return eligible(p) and p["d_663265240"] == SL.QUESTIONNAIRE_COMPLETE_CODE


def raw_view(tables_dir, as_of):
    participants = rows(f"{tables_dir}/participants.parquet")
    questionnaire = rows(f"{tables_dir}/questionnaire.parquet")
    out = []
    complete_count = {}
    for p in participants:
        if complete(p):
            k = str(p["Connect_ID"])
            complete_count[k] = complete_count.get(k, 0) + 1
    for q in questionnaire:
        cid = q["Connect_ID"]
        if cid is None or cid not in complete_count:
            continue
        for s in SL.QUESTIONNAIRE_SLOTS:
            prim = [q[c] for c in s.primary_columns]
            back = [q[c] for c in s.backup_columns]
            cross = [q[c] for c in s.cross_columns]
            city, state, zc, country = [prim[3 + i] if prim[3 + i] is not None else back[i] for i in range(4)]
            vals = dict(street_num=prim[0], street_name=prim[1], apartment_num=prim[2], city=city, state=state,
                        zip_code=zc, country=country, cross_street_1=cross[0], cross_street_2=cross[1])
            if not any(filled(v) for v in vals.values()):
                continue
            r = dict(Connect_ID=cid, ts_user_profile_updated=None, ts_address_delivered=as_of,
                     address_src_question_cid=s.question, address_nickname=s.nickname, address_source="module4",
                     historical_order=None, address_line_1=None, address_line_2=None, **vals)
            out.extend([r] * complete_count[cid])
    for p in participants:
        if not eligible(p):
            continue
        cid = str(p["Connect_ID"])
        cands = [(None, 0, p)]
        for i, e in enumerate(p[SL.HISTORY_COLUMN] or []):
            cands.append((e[SL.HISTORY_TIME_FIELD], i + 1, e))
        for text, order, src in cands:
            for k in SL.PROFILE_KINDS:
                vals = [src[c] for c in k.columns]
                if not any(filled(v) for v in vals):
                    continue
                r = dict(Connect_ID=cid, ts_user_profile_updated=parse_time(text), ts_address_delivered=as_of,
                         address_src_question_cid=k.question, address_nickname=k.nickname,
                         address_source="user_profile", historical_order=order,
                         address_line_1=vals[0], address_line_2=vals[1], street_num=None, street_name=None,
                         apartment_num=None, city=vals[2], state=vals[3], zip_code=vals[4], country=None,
                         cross_street_1=None, cross_street_2=None)
                out.append(r)
    return out


def address_view(tables_dir, as_of):
    out = []
    for r in raw_view(tables_dir, as_of):
        r = dict(r)
        for f in FIELDS:
            r[f] = clean(r[f])
        if all(r[f] is None for f in FIELDS):
            continue
        r["address_hash"] = fingerprint(r)
        out.append(r)
    return out
