"""Pack tokenised documents into training sequences of a fixed length, with hardly any room left.

Each document becomes its token ids and an end mark. Only a document longer than a sequence is
cut, into whole sequences from its end backwards, so that just its first piece may be shorter.
That piece and every shorter document are placed by the sum-of-squares rule: of the open
sequences with room for it, take one whose choice makes the squared counts of open sequences
per remaining gap add up to the least. This keeps many different gaps at hand, so that later
documents find one that fits. Going from long to short, nearly every sequence gets full.

Documents are dealt at random into parts of a few thousand, which tasks pack on their own. A part
ends with about one sequence that isn't full, whatever the size of the corpus.

A null text counts as empty and gives a piece that holds the end mark alone. Repeated rows are
packed as often as they occur, ids may be null or repeated, and no row gives no piece.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.storage import stored

SEQUENCE_LENGTH = 2048
END_ID = 0
#: About how many documents a task packs at once.
PART_DOCUMENTS = 8192

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts without white space side by side. It needs no look ahead, which is twice as fast.
SIMPLE_SPLIT = SPLIT.replace(r"\s+(?!\S)|", "")
_SPACES = re.compile(r"\s\s")

_PIECES = "sequence_id bigint, offset bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


@functools.lru_cache(maxsize=2)
def _encodings(ranks_file: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (SIMPLE_SPLIT, SPLIT))


def token_ids(text: str | None, ranks_file: str) -> np.ndarray:
    """The ids of a text, then the end mark. Names of special tokens in a text are ordinary text."""
    simple, full = _encodings(ranks_file)
    ids = (full if _SPACES.search(text or "") else simple).encode_to_numpy(text or "")
    return np.append(ids, END_ID).astype("<u4")


def cuts(size: int, length: int) -> np.ndarray:
    """Where the pieces of a document of ``size`` ids begin and, last, where it ends."""
    return np.concatenate([[0], np.arange((size - 1) % length + 1, size + 1, length)])


def _tokenised(batches: Iterator[pa.RecordBatch], ranks_file: str, length: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, kept = [], [], []
        for text in batch.column(0):
            ids = token_ids(text.as_py(), ranks_file)
            edges = cuts(len(ids), length)
            sizes.append(len(ids))
            sums.append([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(edges, edges[1:])])
            kept.append(ids.astype(np.int32) if keep_ids else None)
        columns = [batch.column(1), pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.int64())), pa.array(kept, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "size", "sums", "ids"])


def places(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Put pieces, given from long to short, into sequences: the sequence and offset of each.

    A piece that fits into no open sequence begins a new one.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(length)]  # by gap; full sequences aren't open
    counts = np.zeros(length, np.int64)
    used = 0
    for at, size in enumerate(sizes):
        before, after = counts[size:], counts[: max(length - size, 0)]
        # A gap that goes from n to n - 1 bins and one that goes from m to m + 1 change the sum by 2 (m - n + 1).
        change = np.where(before > 0, after - before, length * len(sizes))
        gap = int(change.argmin()) + size if before.any() else length
        if gap < length:
            bins[at] = open_bins[gap].pop()
            counts[gap] -= 1
        else:
            bins[at], used = used, used + 1
        offsets[at] = length - gap
        if gap > size:
            open_bins[gap - size].append(int(bins[at]))
            counts[gap - size] += 1
    return bins, offsets


def _placed(part: pa.Table, length: int) -> pa.Table:
    """The pieces of one part's documents, with their places."""
    part = part.sort_by([("size", "descending"), ("row", "ascending")])
    sizes, sums = part["size"].to_numpy(), part["sums"].to_pylist()
    first = (sizes - 1) % length + 1
    order = np.argsort(-first, kind="stable")
    bins, offsets = np.empty_like(order), np.empty_like(order)
    bins[order], offsets[order] = places(first[order], length)
    # All pieces but a document's first fill a sequence each.
    whole = np.array([len(x) - 1 for x in sums], np.int64)
    whole_from = bins.max(initial=-1) + 1 + np.cumsum(whole) - whole
    row = np.repeat(np.arange(len(sizes)), whole + 1)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(whole + 1) - whole - 1, whole + 1)
    is_first = piece == 0
    number = np.where(is_first, bins[row], whole_from[row] + piece - 1)
    columns = {
        "doc_id": part["doc_id"].take(pa.array(row)),
        "row": part["row"].take(pa.array(row)),
        "sequence_id": (part["part"][0].as_py() << 40) + number,
        "offset": np.where(is_first, offsets[row], 0),
        "piece": piece.astype(np.int32),
        "start": np.where(is_first, 0, first[row] + (piece - 1) * length),
        "length": np.where(is_first, first[row], length),
        "ids_crc32": np.array([x for each in sums for x in each], np.int64),
    }
    return pa.table(columns)


def _packed(documents: DataFrame, ranks_file: str, length: int, text: str, doc_id: str, keep_ids: bool) -> tuple[DataFrame, DataFrame]:
    """The pieces with their places, and the tokenised documents."""
    own = documents.select(F.col(f"`{text}`").cast("string").alias("text"), F.col(f"`{doc_id}`").alias("doc_id"))
    kind = own.schema["doc_id"].dataType.simpleString()
    tokens = own.mapInArrow(
        functools.partial(_tokenised, ranks_file=ranks_file, length=length, keep_ids=keep_ids),
        f"doc_id {kind}, size bigint, sums array<bigint>, ids array<int>",
    )
    tokens = stored(tokens.withColumn("row", F.monotonically_increasing_id()))
    parts = tokens.count() // PART_DOCUMENTS + 1
    dealt = tokens.select("doc_id", "size", "sums", "row", F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"))
    pieces = dealt.groupBy("part").applyInArrow(
        lambda part: _placed(part, length), f"doc_id {kind}, row bigint, {_PIECES}"
    )
    return pieces, tokens


def packed_pieces(
    documents: DataFrame, ranks_file: str, length: int = SEQUENCE_LENGTH, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """One row for each piece of each document, with the sequence and the offset it belongs to.

    ``ranks_file`` holds a byte-level vocabulary, one token in base 64 and its rank on each line;
    every executor finds it under that path. ``start`` counts the document's ids before the piece.
    """
    pieces, _ = _packed(documents, ranks_file, length, text, doc_id, keep_ids=False)
    return pieces.drop("row")


def token_sequences(
    documents: DataFrame, ranks_file: str, length: int = SEQUENCE_LENGTH, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """The sequences to train on: ``sequence_id``, its ``ids`` and the ``doc_ids`` of its pieces in order."""
    pieces, tokens = _packed(documents, ranks_file, length, text, doc_id, keep_ids=True)
    cut = pieces.join(tokens.select("row", "ids"), "row").select(
        "sequence_id", "offset", "doc_id", F.slice("ids", (F.col("start") + 1).cast("int"), F.col("length").cast("int")).alias("ids")
    )
    # Few pieces fit into a sequence, so a group is at most as long as that.
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("inside")
    return cut.groupBy("sequence_id").agg(inside).select(
        "sequence_id", F.flatten("inside.ids").alias("ids"), F.col("inside.doc_id").alias("doc_ids")
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document of the corpus lies in training sequences of 2048 tokens.

    Reads the vocabulary from the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return packed_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
