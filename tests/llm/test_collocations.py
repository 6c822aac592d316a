"""Phrases and their scores, against plain counting."""

import collections
import os
import random
import re
import types

import numpy as np
import pyarrow as pa
import pytest

from waymark.llm import collocations


def plain(rows, min_count=100, most=2000, contained=100):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            for k in range(1, 6):
                counts[lang].update(tuple(own[n : n + k]) for n in range(len(own) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = {
            p[n : n + k] for p, a in frequent.items() for k in range(2, len(p)) for n in range(len(p) - k + 1)
            if 100 * a >= contained * frequent[p[n : n + k]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, n, p.decode(), -a, x, y, words[lang], -s) for n, (s, a, p, x, y) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_phrases_equal_plain_counting(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, collocations.phrase_collocations(spark, folder).collect())) == plain(documents)


def test_odd_texts(spark):
    luck = random.Random(8)
    rows = [(" ".join(luck.choice(["New", "york", "is\t", "big.", "big", "É", "a'b", "|"]) for _ in range(luck.randrange(30))), luck.choice(["en", "", None])) for _ in range(300)]
    rows += [(None, "en"), ("", None), ("...", "de"), ("deep  Deep\tdeep " * 5000, "fr"), ("end", "en"), ("of text", "en")] * 2
    frame = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int")
    for contained, most in ((100, 2000), (60, 7)):
        got = collocations.collocations(frame, min_count=12, contained=contained, phrases=most).collect()
        assert sorted(map(tuple, got)) == plain(rows, 12, most, contained)
    assert collocations.collocations(frame.limit(0)).isEmpty()


def test_summaries_keep_every_frequent_item():
    """Merged in any order, with fewer counters than distinct items."""
    luck = np.random.default_rng(2)
    items = np.minimum(luck.zipf(1.3, 40_000), 5000).astype(np.uint32)
    least = 100
    for counters in (len(items) // least + 1, 3):
        summary = collocations.Summary(counters, least)
        for part in np.array_split(items, 50):
            own, counts = np.unique(part, return_counts=True)
            summary.merge(own, counts)
        counts = np.bincount(items)
        assert set(np.flatnonzero(counts >= least)) <= set(summary.frequent().tolist())
        assert summary.lowered < least
        assert counters == 3 or len(summary.items) <= counters


ALL_PASS = b"\xff" * (1 << collocations.FILTER_BITS - 3)


def test_more_parts_of_a_table_pass_on_no_more_counts(spark):
    """Every part holds the same phrases, but only a few tasks for each core add them up."""
    context = spark.sparkContext
    parts = 5 * collocations.TASKS_PER_CORE * context.defaultParallelism
    texts = spark.range(0, 3 * parts, 1, parts).selectExpr("'to be or not\n' as text", "'en' as lang")
    counts = collocations.partial_counts(texts, context.broadcast(ALL_PASS), 39 * parts).where("phrase = 'to be'").collect()
    assert sum(row.n for row in counts) == 3 * parts
    assert len(counts) <= collocations.TASKS_PER_CORE * context.defaultParallelism


@pytest.mark.parametrize("most", [5, 1 << 20])
def test_counts_stay_exact_when_rare_phrases_are_passed_on_early(most):
    luck = random.Random(3)
    rows = [(" ".join(luck.choice("abcdefgh") for _ in range(9)) + "\n", luck.choice(["en", "de"])) for _ in range(60)]
    batches = [pa.RecordBatch.from_pydict({"text": [r[0] for r in part], "lang": [r[1] for r in part]}) for part in (rows[:20], rows[20:21], rows[21:])]
    got, expected = collections.Counter(), collections.Counter()
    for batch in collocations._counted(iter(batches), types.SimpleNamespace(value=ALL_PASS), most):
        for row in batch.to_pylist():
            got[row["lang"], row["phrase"]] += row["n"]
    for text, lang in rows:
        own = text.split()
        expected[lang, None] += len(own)
        expected.update((lang, " ".join(own[n : n + k])) for k in range(1, 6) for n in range(len(own) - k + 1))
    assert got == expected
