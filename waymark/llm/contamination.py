"""Find passages of evaluation benchmarks in a corpus, and cut them out.

Every ten consecutive words of a benchmark item form a phrase; an item of fewer words is
one phrase. Each task turns its share of the corpus into FM-indexes: suffixes of the word
sequence are sorted, their preceding words go into a wavelet matrix, and phrases are found
by backward search, one word at a time for all phrases together. Sampled suffix positions
tell where they occur. Overlapping occurrences merge into spans.

A phrase can only occur inside a run of words that the benchmark uses, so an index holds
just those runs that are as long as the shortest phrase. That changes no result.

The benchmark is handled in blocks of bounded size. Each block is sent to all tasks and
adds its finds to those of the blocks before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.columns import free_name
from waymark.llm.words import words

PHRASE_WORDS = 10
#: Characters of benchmark text that are sent to the tasks at once; a longer item forms its own block.
BLOCK_CHARS = 8_000_000
SAMPLE_EVERY = 8

SPANS = "array<struct<word:int,words:int,start:int,chars:int>>"


class Phrases(NamedTuple):
    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place plus 1
    words: np.ndarray  # a row of word numbers for each phrase, padded with 0
    lengths: np.ndarray
    item_starts: np.ndarray  # phrase p stands in items[item_starts[p]:item_starts[p + 1]]
    items: np.ndarray  # places in ids
    ids: list


class FMIndex:
    """Counts and locates phrases in a sequence of word numbers; 0 separates runs of words."""

    def __init__(self, text: np.ndarray, symbols: int):
        self.size = len(text)
        suffixes = _suffix_array(text)
        last = text[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.bits = max(1, int(symbols - 1).bit_length())
        self.zeros, self.ones = [], []
        row = last
        for level in reversed(range(self.bits)):
            bit = (row >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int64)]))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            row = np.concatenate([row[bit == 0], row[bit == 1]])
        self.last = last
        # A walk back stops at every eighth position and at the first word of a run.
        self.sampled = (suffixes % SAMPLE_EVERY == 0) | (last == 0)
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before ``end`` in the column of preceding words."""
        start = np.zeros_like(end)
        for level, zeros, ones in zip(reversed(range(self.bits)), self.zeros, self.ones):
            one = ((symbol >> level) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The phrases that occur, and the suffixes that start with each: from, to."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for step in range(phrases.shape[1]):
            going = lengths[which] > step
            symbol = phrases[which[going], lengths[which[going]] - 1 - step]
            low[going] = self.before[symbol] + self.rank(symbol, low[going])
            high[going] = self.before[symbol] + self.rank(symbol, high[going])
            found = low < high
            which, low, high = which[found], low[found], high[found]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, given by their place in sorted order."""
        position, steps = np.empty_like(rows), np.zeros_like(rows)
        open_ = np.arange(len(rows))
        rows = rows.copy()
        while len(open_):
            done = self.sampled[rows[open_]]
            at = open_[done]
            position[at] = self.samples[self.sample_at[rows[at]]] + steps[at]
            open_ = open_[~done]
            symbol = self.last[rows[open_]]
            rows[open_] = self.before[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
        return position


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by doubling the compared length; each separator differs from all others."""
    gaps = text == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, text + int(gaps.sum())).astype(np.int64)
    size, step = len(text), 1
    while True:
        follow = rank[np.minimum(np.arange(size) + step, size - 1)]
        key = rank * (int(rank.max()) + 1) + follow
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(size, np.int64)
        rank[order] = fresh
        if fresh[-1] == size - 1:
            return order
        step *= 2


def _phrases(items: list[tuple[int | None, str]]) -> Phrases | None:
    ids = list(dict.fromkeys(i for i, _ in items))
    place = {x: k for k, x in enumerate(ids)}
    rows, lengths, owners = [], [], []
    for piece in words(pa.array([t for _, t in items], pa.large_string())):
        for k in range(len(piece.text_starts) - 1):
            own = piece.hashes[piece.word_starts[k] : piece.word_starts[k + 1]]
            if len(own):
                size = min(PHRASE_WORDS, len(own))
                found = np.lib.stride_tricks.sliding_window_view(own, size)
                rows.append(np.pad(found, ((0, 0), (0, PHRASE_WORDS - size))))
                lengths.append(np.full(len(found), size))
                owners.append(np.full(len(found), place[items[piece.first_row + k][0]]))
    if not rows:
        return None
    hashes, lengths, owners = np.concatenate(rows), np.concatenate(lengths), np.concatenate(owners)
    filled = np.arange(PHRASE_WORDS) < lengths[:, None]
    vocabulary = np.unique(hashes[filled])
    numbers = np.where(filled, np.searchsorted(vocabulary, hashes) + 1, 0)
    distinct, which = np.unique(numbers, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), owners], 1), axis=0)
    starts = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
    return Phrases(vocabulary, distinct, (distinct > 0).sum(1), starts, pairs[:, 1], ids)


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from each start on, ``counts`` of them, and which start each belongs to."""
    owner = np.repeat(np.arange(len(starts)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner], owner


def _search_texts(column: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases found in a column: row, first word, number of words, phrase."""
    shortest = int(phrases.lengths.min())
    numbers, rows, places = [], [], []
    maybe = np.zeros(1 << 20, bool)
    maybe[phrases.vocabulary & np.uint64((1 << 20) - 1)] = True
    for piece in words(column):
        number = np.zeros(len(piece.hashes) + 1, np.int32)
        likely = np.flatnonzero(maybe[piece.hashes & np.uint64((1 << 20) - 1)])
        at = np.minimum(np.searchsorted(phrases.vocabulary, piece.hashes[likely]), len(phrases.vocabulary) - 1)
        number[likely] = np.where(phrases.vocabulary[at] == piece.hashes[likely], at + 1, 0)
        known = number > 0
        begins = known.copy()
        begins[1:] &= ~known[:-1]
        edges = piece.word_starts[piece.word_starts < len(piece.hashes)]
        begins[edges] = known[edges]
        ends = known.copy()
        ends[:-1] &= ~known[1:] | begins[1:]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        long_ = end - start >= shortest
        at, _ = _spread(start[long_], end[long_] - start[long_] + 1)
        _, run = _spread(start[long_], end[long_] - start[long_] + 1)
        number = np.where(at == end[long_][run], 0, number[np.minimum(at, len(number) - 1)])
        row = np.searchsorted(piece.word_starts, start[long_], "right") - 1
        numbers.append(number)
        rows.append(row[run] + piece.first_row)
        places.append(at - piece.word_starts[row[run]])
    text = np.concatenate([np.zeros(1, np.int32), *numbers]).astype(np.int64)
    if len(text) == 1:
        return (np.zeros(0, np.int64),) * 4
    index = FMIndex(text, len(phrases.vocabulary) + 1)
    which, low, high = index.search(phrases.words, phrases.lengths)
    suffixes, owner = _spread(low, high - low)
    position = index.locate(suffixes) - 1
    which = which[owner]
    return np.concatenate(rows)[position], np.concatenate(places)[position], phrases.lengths[which], which


def _find(phrases: Phrases):
    """The function that adds one block's finds to batches of texts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            row, first, length, phrase = _search_texts(column, phrases)
            earlier = batch.column(2).to_pylist()
            items: list[set] = [set(x) for x in batch.column(3).to_pylist()]
            at, owner = _spread(phrases.item_starts[phrase], np.diff(phrases.item_starts)[phrase])
            for r, i in np.unique(np.stack([row[owner], phrases.items[at]], 1), axis=0):
                items[r].add(phrases.ids[i])
            order = np.argsort(row, kind="stable")
            row, first, length = row[order], first[order], length[order]
            spans, totals = [], np.zeros(len(column), np.int64)
            for piece in words(column):
                for k in range(len(piece.text_starts) - 1):
                    r = piece.first_row + k
                    totals[r] = piece.word_starts[k + 1] - piece.word_starts[k]
                    mine = slice(*np.searchsorted(row, [r, r + 1])) if len(row) else slice(0, 0)
                    spans.append(_merged(piece, k, first[mine], length[mine], earlier[r]))
            yield pa.RecordBatch.from_arrays(
                [
                    column,
                    pa.array(totals),
                    pa.array(spans, batch.schema.field(2).type),
                    pa.array([sorted(x, key=lambda i: (i is None, i)) for x in items], batch.schema.field(3).type),
                    *batch.columns[4:],
                ],
                schema=batch.schema,
            )

    return add


def _merged(piece, k: int, first: np.ndarray, length: np.ndarray, earlier: list[dict]) -> list[dict]:
    """Join overlapping and touching finds of one text, and tell their place in characters."""
    if not len(first):
        return earlier
    base, end = piece.word_starts[k], piece.word_starts[k + 1]
    steps = np.zeros(end - base + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + length, -1)
    for x in earlier:
        steps[x["word"]] += 1
        steps[x["word"] + x["words"]] -= 1
    edges = np.diff((np.cumsum(steps) > 0).astype(np.int8), prepend=0, append=0)
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    own = piece.data[piece.text_starts[k] : piece.text_starts[k + 1]]
    chars = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
    start = chars[piece.starts[base + begins] - piece.text_starts[k]]
    stop = chars[piece.ends[base + ends - 1] - piece.text_starts[k]]
    return [
        {"word": int(a), "words": int(b - a), "start": int(c), "chars": int(d - c)}
        for a, b, c, d in zip(begins, ends, start, stop)
    ]


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for item, text in benchmark.select(id_column, text_column).toLocalIterator():
        if block and size + len(text or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, text or ""))
        size += len(text or "")
    if block:
        yield block


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "found",
) -> DataFrame:
    """Tell for each document which of its words stand in a benchmark phrase.

    Returns a struct named ``into`` beside the documents' own columns: ``n_words``; ``spans``,
    the merged finds with their place in words and in characters (both from 0); ``items``,
    the distinct ids of the items found. A null text has no words. Repeated documents are
    searched each for itself; an item id that stands on several items counts once. An empty
    benchmark finds nothing.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text])
    state = documents.select(
        F.col(f"`{text}`").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.expr(f"cast(array() as {SPANS})").alias("spans"),
        F.expr(f"cast(array() as array<{dict(benchmark.dtypes)[item_id]}>)").alias("items"),
        *([own.alias("own")] if len(documents.columns) > 1 else []),
    )
    searched = False
    for block in _blocks(benchmark, item_id, item_text):
        phrases = _phrases(block)
        if phrases is not None:
            state = state.mapInArrow(_find(phrases), state.schema)
            searched = True
    if not searched:
        nothing = Phrases(np.zeros(1, np.uint64), np.ones((1, PHRASE_WORDS), np.int64), np.array([PHRASE_WORDS]), np.zeros(2, np.int64), np.zeros(0, np.int64), [])
        state = state.mapInArrow(_find(nothing), state.schema)
    return state.select(
        *[F.col("text").alias(c) if c == text else F.col(f"own.`{c}`").alias(c) for c in documents.columns],
        F.struct("n_words", "spans", "items").alias(into),
    )


def without_spans(text: Column, spans: Column) -> Column:
    """The text with its spans cut out, each leaving one space."""
    edges = F.concat(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (s["start"] + s["chars"]).alias("end"))),
        F.array(F.struct(F.length(text).alias("start"), F.length(text).alias("end"))),
    )
    kept = F.transform(
        edges,
        lambda e, i: F.substring(
            text,
            F.when(i == 0, 0).otherwise(F.get(edges, i - 1)["end"]) + 1,
            e["start"] - F.when(i == 0, 0).otherwise(F.get(edges, i - 1)["end"]),
        ),
    )
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(kept, " "))


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut all benchmark passages out of ``text``; documents left without any word go.

    Documents that hold no passage stay as they are, also null and empty ones. ``n_chars``,
    if there is such a column, follows the new text.
    """
    into = free_name(documents.columns, "found")
    found = find_benchmark_passages(documents, benchmark, into=into)
    hit = F.aggregate(f"{into}.spans", F.lit(0), lambda n, s: n + s["words"])
    kept = found.where((hit == 0) | (hit < F.col(f"{into}.n_words")))
    clean = without_spans(F.col("text"), F.col(f"{into}.spans"))
    changed = F.size(f"{into}.spans") > 0
    return kept.select(
        *[
            clean.alias(c)
            if c == "text"
            else F.when(changed, F.length(clean)).otherwise(F.col(c)).cast(documents.schema[c].dataType).alias(c)
            if c == "n_chars"
            else F.col(f"`{c}`")
            for c in documents.columns
        ]
    )


def benchmark_contamination(spark, tables: str) -> DataFrame:
    """How much of each document repeats benchmark items, over the whole corpus.

    Models are only judged fairly if their training data holds no test questions. Per
    document: its words, those inside benchmark phrases, and a digest of the items found.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
    ids = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["words"])
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
