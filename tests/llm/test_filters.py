"""Filters and searches over documents, against plain Python on small rows and on the sample tables."""

import collections
import hashlib
import os
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from waymark.llm import contamination, language, lines, mixture, near_duplicates

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_repeated_lines_equal_their_statement(spark, folder):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    with open(os.path.join(os.path.dirname(lines.__file__), "repeated_lines.sql")) as statement:
        expected = db.execute(statement.read()).fetchall()
    assert sorted(map(tuple, lines.repeated_lines(spark, folder).collect())) == sorted(expected)


def test_the_largest_document_keeps_a_repeated_line(spark):
    shared = "This Line stands in very many documents of the corpus"
    rows = [(n, f"own {n}\n {shared.upper() if n % 2 else shared}\t\n{shared}") for n in range(6)]
    kept = {r.doc_id: r.text for r in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert kept[5] == rows[5][1] and all(kept[n] == f"own {n}" for n in range(5))


def test_benchmark_passages_equal_a_plain_search(spark, folder, texts):
    phrases = collections.defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        own = words(item.text)
        for n in range(max(1, len(own) - 9) if own else 0):
            phrases[tuple(own[n : n + 10])].add(item.item_id)
    for row in contamination.benchmark_contamination(spark, folder).collect():
        own, items = words(texts[row.doc_id]), set()
        hit = [False] * len(own)
        for size in {len(p) for p in phrases}:
            for n in range(len(own) - size + 1):
                if found := phrases.get(tuple(own[n : n + size])):
                    items |= found
                    hit[n : n + size] = [True] * size
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        assert tuple(row) == (row.doc_id, len(own), sum(hit), len(items), digest, any(hit))


def test_passages_are_cut_out_across_benchmark_blocks(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 10)
    items = spark.createDataFrame([(1, "Where does the sun set"), (2, "sun set tonight"), (3, None)], "item_id bigint, text string")
    documents = spark.createDataFrame([(1, "é Ask: where does THE sun set tonight? Well."), (2, "the sun"), (3, None)], "doc_id bigint, text string")
    found = {r.doc_id: r.found for r in contamination.find_benchmark_passages(documents, items).collect()}
    assert [(s.word, s.words) for s in found[1].spans] == [(2, 6)] and list(found[1]["items"]) == [1, 2]
    clean = {r.doc_id: r.text for r in contamination.remove_benchmark_passages(documents, items).collect()}
    assert clean == {1: "é Ask:  ? Well.", 2: "the sun", 3: None}


def test_near_duplicates_equal_all_pairs(spark, folder, texts):
    sets, where, parent = {}, collections.defaultdict(list), {k: k for k in texts}

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for doc, text in texts.items():
        own = words(text)
        sets[doc] = {tuple(own[n : n + 5]) for n in range(max(1, len(own) - 4) if own else 0)}
        for other, n in collections.Counter(o for s in sets[doc] for o in where[s]).items():
            if n >= 0.8 * (len(sets[doc]) + len(sets[other]) - n):
                a, b = top(doc), top(other)
                parent[max(a, b)] = min(a, b)
        for s in sets[doc]:
            where[s].append(doc)
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(spark, folder).collect()}
    assert groups == {k: top(k) for k in texts}


def test_revisions_of_revisions_stay_one_group(spark):
    """Each made-up version changes up to six words of an earlier one, so it is at least 0.8 like that one."""
    luck = random.Random(1)
    versions = [[f"w{luck.randrange(5000)}" for _ in range(300)]]
    while len(versions) < 600:
        version = list(luck.choice(versions))
        for _ in range(luck.randint(1, 6)):
            version[luck.randrange(300)] = f"w{luck.randrange(5000)}"
        versions.append(version)
    documents = spark.createDataFrame([(k, " ".join(v)) for k, v in enumerate(versions)], "doc_id bigint, text string")
    assert {r.group_id for r in near_duplicates.near_duplicate_groups(documents).collect()} == {0}


def test_texts_that_are_nearly_near_copies_are_not_all_compared(spark, monkeypatch):
    """Made-up versions of one text, about 0.7 like each other; every tenth has a near copy."""
    luck = random.Random(3)
    text = [f"w{luck.randrange(5000)}" for _ in range(300)]
    versions = []
    for k in range(300):
        version = list(text)
        for _ in range(6):
            version[luck.randrange(300)] = f"v{luck.randrange(5000)}"
        versions.append(version)
        if k % 10 == 0:
            versions.append([*version[:-1], "end"])
    documents = spark.createDataFrame([(k, " ".join(v)) for k, v in enumerate(versions)], "doc_id bigint, text string")
    compared, compare = [], near_duplicates._compared
    monkeypatch.setattr(near_duplicates, "_compared", lambda pairs, texts: compared.append(pairs.count()) or compare(pairs, texts))
    groups = {r.id: r.group_id for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert all(groups[k] == groups[k + 1] for k in range(0, 330, 11))
    assert sum(compared) < 5 * len(versions)


def test_texts_that_repeat_the_same_two_words_are_not_all_compared(spark, monkeypatch):
    """Made-up texts, about 0.7 like each other for these words alone; every tenth has a near copy."""
    luck = random.Random(4)
    texts = []
    for k in range(200):
        text = ["deep", "blue"] * 160 + [f"w{luck.randrange(9000)}" for _ in range(13)] * 5
        texts += [text, [*text, "end"]] if k % 10 == 0 else [text]
    documents = spark.createDataFrame([(k, " ".join(v)) for k, v in enumerate(texts)], "doc_id bigint, text string")
    compared, compare = [], near_duplicates._compared
    monkeypatch.setattr(near_duplicates, "_compared", lambda pairs, texts: compared.append(pairs.count()) or compare(pairs, texts))
    groups = {r.id: r.group_id for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert groups == {k: k - 1 if k % 11 == 1 else k for k in range(len(texts))}
    assert sum(compared) < 20 * len(texts)


def test_capped_weights_bound_what_texts_do_not_share():
    luck = np.random.default_rng(6)
    text = np.repeat([0, 2, 3], [40, 1, 9])
    weight = luck.choice([1, 1, 2, 5, 300], len(text))
    for k, (cap, capped) in enumerate(near_duplicates.capped_weights(text, weight, 5).tolist()):
        own = np.sort(weight[text == k])
        assert capped == np.minimum(own, cap).sum()
        assert all(own[: len(own) - shared].sum() >= capped - cap * shared for shared in range(len(own) + 1))


def test_odd_sketches_never_tell_alike_texts_apart():
    """Random weighted sets, also with many repeats."""
    luck = np.random.default_rng(5)
    seen = 0
    for _ in range(3000):
        own = luck.integers(0, 1 << 44, luck.integers(1, 60), np.uint64)
        weights = luck.choice([1, 1, 1, 2, 9], len(own))
        other = np.where(luck.random(len(own)) < luck.choice([0, 0.05, 0.1]), luck.integers(0, 1 << 44, len(own), np.uint64), own)
        changed = np.where(luck.random(len(own)) < 0.1, luck.integers(1, 9, len(own)), weights)
        a, b = ((np.sort(x), w[np.argsort(x)]) for x, w in ((own, weights), (other, changed)))
        like = near_duplicates.likeness(a, b)
        x, y = (near_duplicates.odd_sketches(np.zeros(len(own), np.int64), *s, 1)[0] for s in (a, b))
        apart = int(np.bitwise_count((x[:-2] ^ y[:-2]).view(np.uint64)).sum())
        assert apart * like <= max(x[-2], y[-2]) * (1 - like) + 0.001
        assert apart * (1 + like) <= (2 * (x[-2] + y[-2]) - x[-1] - y[-1]) * (1 - like) + 0.001
        seen += 0.8 <= like < 1
    assert seen > 300


def test_mix_meets_its_targets(spark, folder):
    rows = mixture.source_mixture(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source"), "doc_id").collect()
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))


def test_language_of_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_odd_rows(spark, odd_documents):
    """Every filter returns a defined result and the documents' own columns."""
    documents = odd_documents
    assert language.with_known_language(documents).where("text is null or text in ('', '?! ...')").isEmpty()
    assert lines.without_repeated_lines(documents).count() == 10
    single = near_duplicates.without_near_duplicates(documents)
    assert sorted(str(r.doc_id) for r in single.collect()) == ["1", "3", "4", "5", "6", "7", "None"]
    items = spark.createDataFrame([(1, "x1 x2 x3")], "item_id bigint, text string")
    clean = contamination.remove_benchmark_passages(documents, items)
    assert clean.count() == 10
    mix = mixture.mixed(documents)
    assert mix.columns == single.columns == documents.columns
    nothing = documents.limit(0)
    assert near_duplicates.near_duplicate_groups(nothing).isEmpty() and mixture.mixed(nothing).isEmpty()
    assert lines.without_repeated_lines(nothing).isEmpty() and language.with_known_language(nothing).isEmpty()
