"""The dataset manifest, against trees built one by one in plain Python."""

import collections
import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from waymark.llm import manifest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row, text):
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root above some digests, and each one's proof."""
    proofs, places, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for proof, k in zip(proofs, range(len(places))):
            at, start = places[k], places[k] - places[k] % 3
            proof.append(("".join(level[start:at]), "".join(level[at + 1 : start + 3])))
            places[k] //= 3
        level = [digest(*level[k : k + 3]) for k in range(0, len(level), 3)]
    return level[0], proofs


def trees(rows):
    """Per source: its root, the root of all, and each leaf's proof, given (source, order, digest)."""
    own = collections.defaultdict(list)
    for source, order, value in rows:
        own[source].append((order is not None, order, value))
    sources = sorted(own, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([x[2] for x in sorted(own[s], key=lambda x: (x[0], x[1] or 0, x[2]))]) for s in sources}
    root, above = tree([built[s][0] for s in sources])
    return {s: (built[s][0], root, [p + above[k] for p in built[s][1]], sorted(own[s], key=lambda x: (x[0], x[1] or 0, x[2]))) for k, s in enumerate(sources)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_manifest_equals_plain_trees(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    documents = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    expected = set()
    for subroot, root, proofs, leaves in trees([(r.source, r.doc_id, leaf(r, r.text)) for r in documents.values()]).values():
        for (_, doc_id, own), proof in zip(leaves, proofs):
            row = documents[doc_id]
            text = row.text if row.text is None or zlib.crc32(str(doc_id).encode()) % 2 else row.text.replace("\n", "")
            folded = leaf(row, text)
            for before, after in proof:
                folded = digest(before, folded, after)
            expected.add((doc_id, own, subroot, root, digest(*[a + b for a, b in proof]), folded, folded == root))
    rows = manifest.dataset_manifest(spark, folder).collect()
    assert len(rows) == len(documents) and set(map(tuple, rows)) == expected
    assert {r.verified for r in rows} == {True, False}


@pytest.mark.parametrize("block_levels", [0, 1, 2])
def test_blocks_exchange_what_they_need(spark, block_levels):
    """Sources of 1 to 40 leaves in small blocks, with repeated rows, and null ids and sources."""
    rows = [(f"s{n}" if n else None, k // 2 or None, digest(str(k // 2)), "x") for n in (0, 1, 2, 3, 4, 9, 10, 27, 28, 40) for k in range(n or 5)]
    frame = spark.createDataFrame(rows, "source string, doc_id bigint, leaf string, root string")
    found = manifest.with_proofs(frame, block_levels=block_levels).select("own.*", F.col("root").alias("top"), "subroot", "proof").collect()
    expected = trees([r[:3] for r in rows])
    got = collections.Counter((r.source, r.leaf, r.subroot, r.top, tuple(map(tuple, r.proof))) for r in found)
    assert got == collections.Counter(
        (s, own[2], subroot, root, tuple(proof)) for s, (subroot, root, proofs, leaves) in expected.items() for own, proof in zip(leaves, proofs)
    )


def test_no_rows_and_one_row(spark):
    frame = spark.createDataFrame([("a", 1, digest("x"))], "source string, doc_id bigint, leaf string")
    only = manifest.with_proofs(frame).first()
    assert only.root == only.subroot == digest("x") and only.proof == []
    assert manifest.with_proofs(frame.limit(0)).isEmpty()
