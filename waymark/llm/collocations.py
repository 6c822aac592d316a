r"""Find the phrases of each language whose words belong together.

A phrase scores by how much more often it occurs than its two parts would meet by chance, at the
cut where that is least. All counts are exact, although only frequent phrases can be kept in
memory. That takes two passes over the texts.

The first gathers Misra-Gries summaries: counters for the n-grams seen so far, all lowered by the
same amount, and dropped at zero, whenever there are too many. N-grams are dealt by hash to parts,
each with a summary of its own that merges those of all tasks. It has more counters than the
number of n-grams dealt to it divided by the least frequency, so no frequent n-gram gets lost. Here an n-gram is
a few bits of its hash; if two share them, both stay.

What remains marks bits in a filter of fixed size. The second pass counts exactly the n-grams
that pass it, by their text, and drops those that are too rare after all. Nearly every task meets
nearly every frequent phrase and passes on a count of its own. So the second pass has a few tasks
for each core, however many parts the table is read in, and each adds up all that it reads.

A-Z count as a-z. Texts end, and phrases with them, at ``. , ; : ! ?`` and line ends; words are
what lies between blanks and tabs. A null text is empty, a null language ``und``; repeated rows
count as often as they occur.
"""

from __future__ import annotations

import functools
import hashlib
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.positions import numbered
from waymark.llm.storage import stored
from waymark.llm.words import _hashes, mix, text_bytes

MOST_WORDS = 5
MIN_COUNT = 100
#: A phrase goes if a longer one that holds it occurs at least so often, in hundredths.
CONTAINED = 100
PHRASES = 2000
NO_LANGUAGE = "und"

#: About how many counters a summary has, and at most how many parts there are.
COUNTERS, MOST_PARTS = 1 << 17, 1 << 12
#: The filter has 2 to this power bits, 16 MB. If it fills up, more rare n-grams are counted for nothing.
FILTER_BITS = 27
#: Texts are worked on in pieces of about so many bytes, and the numbers merged at once.
PIECE_BYTES, MERGED = 1 << 20, 1 << 20
#: A task adds up the counts of about so many phrases; if it meets more, it passes on the rarer half.
ADDED_UP = 1 << 20
#: So many tasks for each core count phrases, or more if they had to read over so many bytes of text each.
TASKS_PER_CORE, TASK_BYTES = 2, 1 << 30
#: Up to so many languages, their word counts are sent to every task.
FEW_LANGUAGES = 10_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE, _END = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[[0x20, 0x09]] = True
_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~(_SPACE | _END)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
    """Pieces of a batch of texts and languages: bytes, where texts start, each one's language and all languages."""
    data, at = text_bytes(batch.column(0))
    languages = batch.column(1).dictionary_encode()
    codes, names = languages.indices.to_numpy(zero_copy_only=False), languages.dictionary.to_pylist()
    row = 0
    while row < len(codes):
        last = max(row + 1, int(np.searchsorted(at, at[row] + PIECE_BYTES, "right")) - 1)
        yield data[at[row] : at[last]], at[row:last] - at[row], codes[row:last], names
        row = last


def _ngrams(data: np.ndarray, starts_of_texts: np.ndarray, codes: np.ndarray, names: list):
    """The words of some texts: start, end, language; and for each length the n-grams' hashes and first words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text = np.searchsorted(starts_of_texts, starts, "right") - 1
    # Texts end with a line end, so no word spans two of them.
    stretch = np.cumsum(_END[data], dtype=np.int32)[starts] if len(starts) else starts
    seeds = [int.from_bytes(hashlib.blake2b(str(x).encode(), digest_size=8).digest(), "little") for x in names]
    seeds = np.array(seeds or [0], np.uint64)
    language = codes[text]
    words, grams = _hashes(data, starts, ends), []
    first, combined = np.arange(len(starts)), seeds[language] if len(starts) else np.zeros(0, np.uint64)
    for n in range(1, MOST_WORDS + 1):
        if n > 1:
            going = first + n - 1 < len(starts)
            first, combined = first[going], combined[going]
            going = stretch[first + n - 1] == stretch[first]
            first, combined = first[going], combined[going]
        combined = combined * _STEP + words[first + n - 1]
        grams.append((first, mix(combined)))
    return starts, ends, language, grams


def packed_numbers(numbers: np.ndarray) -> bytes:
    """32-bit numbers with equal bytes side by side, which compresses well if they are small."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def unpacked_numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _summaries(batches: Iterator[pa.RecordBatch], part_bits: int) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of each piece of text by the bits that follow their part's, in order."""
    for batch in batches:
        for piece in _texts(batch):
            keys = np.sort(np.concatenate([x[1] for x in _ngrams(*piece)[3]]) >> np.uint64(32 - part_bits))
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
            counts, keys = np.diff(np.append(new, len(keys))), keys[new]
            edges = np.searchsorted(keys, np.arange((1 << part_bits) + 1, dtype=np.uint64) << np.uint64(32))
            parts = np.flatnonzero(np.diff(edges))
            grams = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(parts.astype(np.int32)),
                    pa.array([packed_numbers(np.diff(grams[edges[p] : edges[p + 1]], prepend=0)) for p in parts], pa.binary()),
                    pa.array([packed_numbers(counts[edges[p] : edges[p + 1]]) for p in parts], pa.binary()),
                ],
                names=["part", "grams", "counts"],
            )


class Summary:
    """A Misra-Gries summary. An item's true count is at most ``lowered`` above its counter."""

    def __init__(self, counters: int, min_count: int):
        self.counters, self.min_count, self.lowered = counters, min_count, 0
        self.items, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, items: np.ndarray, counts: np.ndarray) -> None:
        """Add counted items; the same one may come several times."""
        items, counts = np.concatenate([self.items, items]), np.concatenate([self.counts, counts])
        order = np.argsort(items, kind="stable")
        items = items[order]
        new = np.flatnonzero(np.append(True, items[1:] != items[:-1])) if len(items) else np.zeros(0, np.int64)
        self.items, self.counts = items[new], np.add.reduceat(counts[order], new) if len(new) else np.zeros(0, np.int64)
        while len(self.items) > self.counters:
            by = int(np.partition(self.counts, -self.counters - 1)[-self.counters - 1])
            if self.lowered + by >= self.min_count:
                self.counters *= 2  # more came than was expected; losing a frequent item is no option
                continue
            self.lowered += by
            left = self.counts > by
            self.items, self.counts = self.items[left], self.counts[left] - by

    def frequent(self) -> np.ndarray:
        """All items that may occur ``min_count`` times, and so all that do."""
        return self.items[self.counts + self.lowered >= self.min_count]


def _survivors(key: tuple, batches: Iterator[pa.RecordBatch], part_bits: int, counters: int, min_count: int) -> Iterator[pa.RecordBatch]:
    """Merge the summaries of one part and mark what may be frequent in its stretch of the filter."""
    summary, grams, counts, waiting = Summary(counters, min_count), [], [], 0
    for batch in batches:
        for packed_grams, packed_counts in zip(batch.column("grams"), batch.column("counts")):
            grams.append(np.cumsum(unpacked_numbers(packed_grams.as_py()), dtype=np.uint32))
            counts.append(unpacked_numbers(packed_counts.as_py()).astype(np.int64))
            waiting += len(grams[-1])
            if waiting >= MERGED:
                summary.merge(np.concatenate(grams), np.concatenate(counts))
                grams, counts, waiting = [], [], 0
    if grams:
        summary.merge(np.concatenate(grams), np.concatenate(counts))
    marks = np.zeros(1 << (FILTER_BITS - part_bits), bool)
    marks[summary.frequent() >> np.uint32(32 + part_bits - FILTER_BITS)] = True
    yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "marks": [zlib.compress(np.packbits(marks).tobytes(), 1)]})


def _count_rows(languages: list, phrases: list, counts: list) -> pa.RecordBatch:
    columns = [pa.array(languages, pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])


class Tally:
    """Counts of phrases, in order of the hashes that tell them apart."""

    def __init__(self):
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.languages, self.phrases = np.zeros(0, object), np.zeros(0, object)

    def add(self, keys: np.ndarray, counts: np.ndarray, spelled: Callable[[np.ndarray], tuple[list, list]]) -> None:
        """Add counts of different keys in order; ``spelled`` gives languages and phrases of those not met before."""
        at = np.searchsorted(self.keys, keys)
        met = at < len(self.keys)
        met[met] = self.keys[at[met]] == keys[met]
        self.counts[at[met]] += counts[met]
        new = np.flatnonzero(~met)
        languages, phrases = spelled(new)
        self.keys, self.counts = np.insert(self.keys, at[new], keys[new]), np.insert(self.counts, at[new], counts[new])
        self.languages = np.insert(self.languages, at[new], np.array(languages, object))
        self.phrases = np.insert(self.phrases, at[new], np.array(phrases, object))

    def take(self, which: np.ndarray) -> pa.RecordBatch:
        """Remove some phrases and return them as rows."""
        rows = _count_rows(self.languages[which].tolist(), self.phrases[which].tolist(), self.counts[which].tolist())
        self.keys, self.counts, self.languages, self.phrases = (x[~which] for x in (self.keys, self.counts, self.languages, self.phrases))
        return rows


def _counted(batches: Iterator[pa.RecordBatch], marks, most: int) -> Iterator[pa.RecordBatch]:
    """Count the n-grams that pass the filter and, with no phrase, all words."""
    passing = np.frombuffer(marks.value, np.uint8)
    words, tally = Counter(), Tally()
    for piece in (piece for batch in batches for piece in _texts(batch)):
        starts, ends, language, grams = _ngrams(*piece)
        text, names = piece[0].tobytes(), piece[3]
        for name, n in zip(names, np.bincount(language, minlength=len(names)).tolist()):
            words[name] += n
        before, found = None, []
        for first, keys in grams:
            if before is not None:  # both shorter n-grams inside a frequent one are frequent
                likely = before[first] & before[first + 1]
                first, keys = first[likely], keys[likely]
            bit = keys >> np.uint64(64 - FILTER_BITS)
            passed = (passing[bit >> np.uint64(3)] >> (np.uint8(7) - (bit & np.uint64(7)).astype(np.uint8))) & 1 == 1
            first, keys = first[passed], keys[passed]
            before = np.zeros(len(starts) + 1, bool)
            before[first] = True
            found.append((first, first + len(found), keys))
        first, last, keys = map(np.concatenate, zip(*found))
        keys, example, times = np.unique(keys, return_index=True, return_counts=True)

        def spelled(new: np.ndarray) -> tuple[list, list]:
            at = example[new]
            spans = zip(starts[first[at]].tolist(), ends[last[at]].tolist())
            return [names[x] for x in language[first[at]].tolist()], [b" ".join(text[x:y].lower().split()) for x, y in spans]

        tally.add(keys, times, spelled)
        if len(tally.keys) > most:
            yield tally.take(tally.counts <= np.median(tally.counts))
    yield tally.take(np.ones(len(tally.keys), bool))
    words = +words  # without languages that have none
    yield _count_rows(list(words), [None] * len(words), list(words.values()))


def partial_counts(texts: DataFrame, marks, size: int) -> DataFrame:
    """What each task counts of the phrases that ``marks`` lets pass, in texts of ``size`` bytes."""
    tasks = max(TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    return texts.coalesce(tasks).mapInArrow(functools.partial(_counted, marks=marks, most=ADDED_UP), "lang string, phrase string, n bigint")


def frequent_phrases(
    documents: DataFrame, min_count: int = MIN_COUNT, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """All phrases of one to five words that occur ``min_count`` times in a language, with their exact count ``n``.

    Rows without a phrase hold the number of all words of each language.
    """
    spark = documents.sparkSession
    texts = documents.select(
        # The line end keeps the last word of a text apart from the next text.
        F.concat(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), F.lit("\n")).alias("text"),
        F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
    )
    size = documents.agg(F.sum(F.octet_length(F.col(f"`{text}`").cast("string")))).first()[0] or 0
    most = size / 2 * MOST_WORDS  # there are at most half as many words as bytes
    part_bits = 0
    while (1 << part_bits) < min(most / min_count / COUNTERS, MOST_PARTS):
        part_bits += 1
    counters = max(COUNTERS, int(most / min_count / (1 << part_bits)) + 1)

    def merged(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _survivors(key, batches, part_bits, counters, min_count)

    summaries = texts.mapInArrow(functools.partial(_summaries, part_bits=part_bits), "part int, grams binary, counts binary")
    marked = summaries.groupBy("part").applyInArrow(merged, "part int, marks binary")
    marks = np.zeros((1 << part_bits, (1 << (FILTER_BITS - part_bits)) // 8), np.uint8)
    for row in marked.collect():  # never more than the filter holds
        marks[row.part] = np.frombuffer(zlib.decompress(row.marks), np.uint8)
    marks = spark.sparkContext.broadcast(marks.tobytes())
    counts = partial_counts(texts, marks, size).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(counts.where(f"phrase is null or n >= {int(min_count)}"))


def _part(words: str, start, length) -> F.Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    documents: DataFrame,
    min_count: int = MIN_COUNT,
    contained: int = CONTAINED,
    phrases: int = PHRASES,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The highest-scoring phrases of two to five words of each language.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its parts do at the cut that
    scores least (the first such), ``n`` the number of words in the language, and ``score``
    1000 a n / (l r), rounded down. A phrase inside a longer one that occurs nearly as often
    (``contained`` hundredths) is left out. Ties in score go to the more frequent phrase, then
    by bytes. A language without such phrases has no rows.
    """
    counts = frequent_phrases(documents, min_count, text, lang)
    known = counts.where("phrase is not null")
    long = known.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("own"))
    long = long.withColumn("words", F.size("own")).where("words > 1")
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part("own", F.lit(1), F.col("k")).alias("left"), _part("own", F.col("k") + 1, F.col("words")).alias("right"))
    totals = counts.where("phrase is null").select("lang", "n")
    if totals.count() <= FEW_LANGUAGES:
        totals = F.broadcast(totals)
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    cuts = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals, "lang")
        .withColumns({"above": exact("a") * 1000 * exact("n"), "below": exact("l") * exact("r")})
        .withColumn("score", F.expr("above div below"))
    )
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")

    inside = long.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inside = inside.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    inside = inside.groupBy("lang", _part("own", F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    own = scored.join(inside, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {int(contained)} * a")
    ranked = numbered(own, "lang", [F.col("score").desc(), F.col("a").desc(), F.col("phrase")])
    return ranked.where(F.col("position") < phrases).select(
        "lang", (F.col("position") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the corpus, to find set phrases and boilerplate."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
