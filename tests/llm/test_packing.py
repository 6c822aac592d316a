"""Packing into sequences, against the tokenizer library and the texts themselves."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from waymark.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_ids_are_those_of_the_tokenizer(ids_of):
    pieces = st.sampled_from(["It's", " we'll", "  ", "\n\n", "\t", "\x85", "\x1c", "　", "é", "日本", "😀", " 42", "<|endoftext|>", "--", "\r\n", " "])

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.one_of(pieces, st.text(max_size=5))).map("".join))
    def same(text):
        assert packing.token_ids(text, RANKS).tolist() == ids_of(text)

    same()


def check(documents, pieces, length, ids_of):
    """Every document is there whole, and every sequence is filled from its start without gaps."""
    sequences, own = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        own[p.doc_id].append(p)
    for placed in sequences.values():
        at = 0
        for offset, size in sorted(placed):
            assert offset == at
            at += size
        assert at <= length
    assert own.keys() == documents.keys()
    for doc_id, text in documents.items():
        ids, at = np.array(ids_of(text), "<u4"), 0
        for k, p in enumerate(sorted(own[doc_id], key=lambda p: p.piece)):
            assert (p.piece, p.start) == (k, at) and (k == 0 or p.length == length)
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start : at].tobytes())
        assert at == len(ids) and len(own[doc_id]) == -(-len(ids) // length)
    return len(sequences)


def test_sample_documents_fill_their_sequences(spark, data_dir, ids_of):
    folder = os.path.join(data_dir, "sf0.01")
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    used = check(documents, packing.packed_documents(spark, folder).collect(), 2048, ids_of)
    assert used <= 1.01 * sum(len(ids_of(t)) for t in documents.values()) / 2048 + 1


def test_odd_documents(spark, ids_of):
    luck = random.Random(3)
    documents = {k: " ".join("ab" for _ in range(luck.randrange(40))) for k in range(200)}
    documents |= {200: None, 201: "", 202: "x " * 5000, 203: "z" * 100_000, None: "no id"}
    rows = spark.createDataFrame([(*x, 1) for x in documents.items()], "doc_id bigint, text string, `size` int")
    check(documents, packing.packed_pieces(rows, RANKS, length=16).collect(), 16, ids_of)
    assert packing.packed_pieces(rows.limit(0), RANKS).isEmpty()
    repeated = packing.packed_pieces(rows.where("doc_id = 1").unionAll(rows.where("doc_id = 1")), RANKS).collect()
    assert len(repeated) == 2 and {p.offset for p in repeated} == {0, repeated[0].length}


def test_sequences_hold_the_ids(spark, ids_of):
    documents = {k: "word " * (k * 7) for k in range(20)}
    rows = spark.createDataFrame(list(documents.items()), "doc_id bigint, text string")
    sequences = packing.token_sequences(rows, RANKS, length=64).collect()
    assert all(len(s.ids) <= 64 for s in sequences)
    found = collections.Counter(i for s in sequences for i in s.ids)
    assert found == collections.Counter(i for t in documents.values() for i in ids_of(t))
    assert {d for s in sequences for d in s.doc_ids} == documents.keys()


def test_each_piece_goes_where_the_squares_add_up_to_least():
    """Against a plain version that tries every gap."""
    luck, length = random.Random(5), 12
    sizes = sorted((luck.randint(1, length) for _ in range(300)), reverse=True)
    bins, offsets = packing.places(np.array(sizes), length)
    gaps = {}
    for size, number, offset in zip(sizes, bins.tolist(), offsets.tolist()):
        def squares(gap):
            after = collections.Counter(g for g in gaps.values() if g)
            after[gap] -= 1
            after[gap - size] += gap > size
            return sum(n * n for n in after.values())

        fitting = {g for g in gaps.values() if g >= size}
        gap = gaps.get(number, length)
        assert offset == length - gap
        assert squares(gap) == min(map(squares, fitting)) if fitting else number not in gaps
        gaps[number] = gap - size
