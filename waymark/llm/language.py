"""Tell the language of whole texts with a small convolutional network over bytes.

Texts are cut into windows of fixed length. Filters two, three and four bytes wide slide
over each window, the strongest response of each filter counts, and a softmax layer turns
those responses into a probability for each language. A text's probability is the mean of
its windows', weighted by their letters.

The network learns in numpy, from windows of a bounded number of labelled documents. As a
filter only learns at the place where it responds most, a training step touches few weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.columns import free_name
from waymark.llm.words import pieces

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
REACH = max(WIDTHS) - 1
UNKNOWN = "und"
#: About how many documents of each language the network learns from, and windows of each.
LEARN_DOCUMENTS = 500
LEARN_WINDOWS = 6
PASSES = 8
#: A corpus keeps documents with at least this probability for a language; of four, chance gives 0.25.
MIN_SCORE = 0.35

#: Bytes as 64 symbols: letters a-z without case, bytes outside ASCII folded together, all others alike.
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[0x41:0x5B] = _SYMBOL[0x61:0x7B] = np.arange(1, 27)
_SYMBOL[0x80:] = 27 + np.arange(128) % 37


class Network(NamedTuple):
    languages: list[str]
    filters: tuple[np.ndarray, ...]  # for each width: offset, symbol, filter
    bias: np.ndarray
    layer: np.ndarray
    layer_bias: np.ndarray


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(windows: np.ndarray, labels: list[str], passes: int = PASSES, seed: int = 7) -> Network:
    """Learn from windows of symbols, each with the bytes that filters reach beyond its end."""
    languages, target = np.unique(np.array(labels, object).astype(str), return_inverse=True)
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 0.3, (w, 64, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights += [np.zeros(FILTERS * len(WIDTHS), np.float32)]
    weights += [random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)]
    weights += [np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, batch = 0, 64
    total = passes * -(-len(windows) // batch)
    for _ in range(passes):
        order = random.permutation(len(windows))
        for start in range(0, len(order), batch):
            x, y = windows[order[start : start + batch]], target[order[start : start + batch]]
            peaks, pooled = [], []
            for w, table in zip(WIDTHS, weights):
                response = sum(table[k][x[:, k : k + WINDOW]] for k in range(w))
                peaks.append(response.argmax(1))
                pooled.append(np.take_along_axis(response, peaks[-1][:, None], 1)[:, 0])
            raw = np.concatenate(pooled, 1) + weights[-3]
            hidden = np.maximum(raw, 0)
            error = _softmax(hidden @ weights[-2] + weights[-1])
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ weights[-2].T) * (raw > 0)
            slopes = [np.zeros_like(w) for w in weights[:-3]] + [back.sum(0), hidden.T @ error, error.sum(0)]
            for n, (w, at) in enumerate(zip(WIDTHS, peaks)):
                own = back[:, n * FILTERS : (n + 1) * FILTERS]
                for k in range(w):
                    np.add.at(slopes[n][k], (np.take_along_axis(x, at + k, 1), np.arange(FILTERS)), own)
            step += 1
            rate = 0.01 * (1 - step / (total + 1))
            for w, m, v, g in zip(weights, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return Network([str(x) for x in languages], tuple(weights[:-3]), *weights[-3:])


def _pair_tables(network: Network) -> list[list[tuple[int, np.ndarray]]]:
    """For each width, what each pair of neighbouring symbols adds, and how far into the filter."""
    tables = []
    for table in network.filters:
        width, own = len(table), []
        for k in range(0, width, 2):
            after = table[k + 1] if k + 1 < width else np.zeros_like(table[k])
            own.append((k, (table[k][:, None] + after[None]).reshape(64 * 64, FILTERS)))
        tables.append(own)
    return tables


def _predict(network: Network, keep_text: bool):
    first_kept = 0 if keep_text else 1
    tables = _pair_tables(network)

    def probabilities(symbols: np.ndarray) -> np.ndarray:
        """Of windows that follow each other in one array, with some symbols beyond the last."""
        pairs = symbols[:-1].astype(np.int64) * 64 + symbols[1:]
        size = len(symbols) - REACH - 1
        pooled = []
        for own in tables:
            response = np.take(own[0][1], pairs[:size], axis=0, mode="clip")
            for k, table in own[1:]:
                response += np.take(table, pairs[k : k + size], axis=0, mode="clip")
            pooled.append(response.reshape(-1, WINDOW, FILTERS).max(1))
        hidden = np.maximum(np.concatenate(pooled, 1) + network.bias, 0)
        return _softmax((hidden @ network.layer + network.layer_bias).astype(np.float64))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for _, data, at in pieces(batch.column(0)):
                lengths = np.diff(at)
                windows = -(-(lengths + REACH) // WINDOW)
                starts = np.concatenate([[0], np.cumsum(windows)])
                symbols = np.zeros(starts[-1] * WINDOW + REACH + 1, np.uint8)
                symbols[np.arange(len(data)) + np.repeat(starts[:-1] * WINDOW - at[:-1], lengths)] = _SYMBOL[data]
                sums = np.zeros((len(lengths), len(network.languages)))
                owner = np.repeat(np.arange(len(lengths)), windows)
                for first in range(0, starts[-1], 256):
                    last = min(first + 256, starts[-1])
                    part = symbols[first * WINDOW : last * WINDOW + REACH + 1]
                    letters = np.count_nonzero(part[: (last - first) * WINDOW].reshape(-1, WINDOW), axis=1)
                    np.add.at(sums, owner[first:last], probabilities(part) * letters[:, None])
                total = sums.sum(1)
                best.append(np.where(total > 0, sums.argmax(1), 0))
                score.append(np.where(total > 0, sums.max(1) / np.maximum(total, 1), 0))
            best, score = np.concatenate(best or [np.zeros(0, int)]), np.concatenate(score or [np.zeros(0)])
            names = pa.array(network.languages, pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[first_kept:], names, pa.array(np.minimum(score, 1.0))],
                names=[*batch.schema.names[first_kept:], "language", "score"],
            )

    return predict


def _learnable_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some windows of each text, at places that its length and a fixed seed decide."""
    for batch in batches:
        windows, labels = [], []
        names = batch.column(1).to_pylist()
        for row, data, at in pieces(batch.column(0)):
            for k in range(len(at) - 1):
                own = _SYMBOL[data[at[k] : at[k + 1]]]
                count = -(-len(own) // WINDOW)
                for n in np.random.default_rng(count).permutation(count)[:LEARN_WINDOWS]:
                    part = own[n * WINDOW : (n + 1) * WINDOW + REACH]
                    if np.count_nonzero(part) >= 8:
                        windows.append(np.pad(part, (0, WINDOW + REACH - len(part))).tobytes())
                        labels.append(names[row + k])
        yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(labels, pa.string())], names=["window", "lang"])


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Network | None:
    """Train on about ``LEARN_DOCUMENTS`` documents of each language; None if no document has a label.

    Which documents are taken depends on a hash of their text alone.
    """
    labelled = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).where("lang is not null")
    # One number for each language, of which the network has to hold far more.
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts for x in (lang, LEARN_DOCUMENTS / n)])
    luck = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.where(luck < share[F.col("lang")])
    found = chosen.mapInArrow(_learnable_windows, "window binary, lang string").toArrow()
    if not len(found):
        return None
    windows = np.frombuffer(b"".join(found["window"].to_pylist()), np.uint8).reshape(-1, WINDOW + REACH)
    labels = found["lang"].to_pylist()
    order = sorted(range(len(labels)), key=lambda k: (labels[k], windows[k].tobytes()))
    return train(windows[order], [labels[k] for k in order])


def identify_languages(
    documents: DataFrame, network: Network | None, text: str = "text", keep_text: bool = True, into: str = "found"
) -> DataFrame:
    """The documents with ``language`` and ``score``, its probability, in a struct named ``into``.

    A null text or one without any letter gets ``und`` and 0, as does every text when
    nothing could be learned. Without ``keep_text`` the texts aren't sent back from the tasks.
    """
    own = F.struct(F.lit(1).alias("row"), *[F.col(f"`{c}`").alias(f"_{c}") for c in documents.columns if c != text])
    has_letter = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.col(f"`{text}`").alias("text"), has_letter.alias("has_letter"), own.alias("own"))
    found = rows.withColumn("language", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    if network is not None:
        found = rows.mapInArrow(_predict(network, keep_text), (found if keep_text else found.drop("text")).schema)
    return found.select(
        *[
            F.col("text").alias(c) if c == text else F.col(f"own.`_{c}`").alias(c)
            for c in documents.columns
            if keep_text or c != text
        ],
        F.struct(
            F.when(F.col("has_letter"), F.col("language")).otherwise(UNKNOWN).alias("language"),
            F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
        ).alias(into),
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def with_known_language(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language a network tells that learns from their own labels.

    Documents without any letter go, and so do those for which no language reaches
    ``min_score``. Where no document has a label, all with letters stay.
    """
    network = learn_languages(documents)
    if network is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    into = free_name(documents.columns, "found")
    found = identify_languages(documents, network, into=into)
    known = (F.col(f"{into}.language") != UNKNOWN) & (F.col(f"{into}.score") >= min_score)
    return found.where(known).select(*[F.col(f"`{c}`") for c in documents.columns])


def document_languages(spark, tables: str) -> DataFrame:
    """The language of every document as its bytes tell it, over the whole corpus.

    Labels from crawlers are often missing or wrong. The network learns from four fifths of
    the labelled documents; ``held_out`` marks the rest, on which it can be judged.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", held_out(F.col("doc_id")))
    network = learn_languages(documents.where("not held_out"))
    found = identify_languages(documents.select("doc_id", "text", "held_out"), network, keep_text=False)
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))
