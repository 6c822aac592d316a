"""Group documents that are near copies of each other.

Texts count as weighted sets: every five consecutive words are a shingle, which weighs as
often as it occurs. Their likeness is the probability Jaccard similarity; for texts that
repeat no shingle it is the plain Jaccard similarity.

ProbMinHash gives each text a signature. Every shingle arrives again and again, after
exponential gaps that shorten with its weight, each time at a random register. A register
keeps its earliest arrival, and arrivals later than all registers' are never drawn. Two
texts agree in a register with the probability of their likeness. Texts that agree in all
registers of a band share a bucket.

Texts are compared whole, first each with the most central text it shares a bucket with: the
one that shares buckets with most others. A bucket whose members all belong to one group by
then is done, so copies by the thousand cost about one comparison each. In the others, every
text meets all members of other groups, those that are settled among themselves included, as
a text may be like only one of them. Odd sketches of their shingles and bits of the
signatures tell first which pairs can be alike, so many texts that are nearly near copies of
each other, or repeat the same few words, cost few comparisons. Texts meet the closest member
of each other group before the rest, which joins most groups. Large buckets are dealt in parts,
so that none is gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.columns import packed
from waymark.llm.components import connected_components
from waymark.llm.storage import stored
from waymark.llm.words import Piece, mix, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts of similarity 0.8 miss each other in all bands with a probability below 0.0001.
BANDS, BAND_ROWS = 24, 5
REGISTERS = BANDS * BAND_ROWS
#: Into how many parts the texts that are compared with one text are dealt.
SALTS = 32
#: Into parts of about how many members a bucket is dealt.
PART_MEMBERS = 500

#: Two bits of each register are kept to estimate likeness with before texts are compared. Texts
#: of similarity 0.8 differ in 24 of them, give or take 5.6, and in more than this less than once in a million pairs.
MOST_DIFFERENT_BITS = 55
#: So many 64-bit numbers hold these bits, and so many the odd sketch. Between them are two of ``capped_weights``.
REGISTER_NUMBERS, ODD_NUMBERS = 4, 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle of some texts as a hash, and its text; fewer than five words are one shingle."""
    counts = np.diff(piece.word_starts)
    text = np.repeat(np.arange(len(counts)), counts)
    end = piece.word_starts[1:][text]
    at = np.arange(len(piece.hashes))
    at = at[(at + SHINGLE_WORDS <= end) | (at == piece.word_starts[text])]
    text, end = text[at], end[at]
    hashes = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        there = at + k < end
        hashes = hashes * _STEP + np.where(there, piece.hashes[np.minimum(at + k, len(piece.hashes) - 1)], 0)
    return mix(hashes), text


def weighted(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text, 44 bits of the hash, number of occurrences."""
    keys, counts = np.unique((text.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)), return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash registers of each text; a text without shingles keeps empty ones.

    A register holds the arrival time in its upper half and bits of the shingle in its
    lower half, so the least value is the earliest arrival.
    """
    registers = np.full(texts * REGISTERS, _NEVER)
    total = np.bincount(text, weight, texts)
    # By this time all registers have had an arrival in most texts; others get more time.
    limit = REGISTERS * (np.log(REGISTERS) + 1) / np.maximum(total, 1)
    seed, gap = mix(shingle), 1.0 / weight
    low = seed & np.uint64(0xFFFFFFFF)
    time, drawn = np.zeros(len(text)), 0
    waiting = np.zeros(0, np.int64)
    active = np.arange(len(text))
    while len(active):
        # Few shingles draw many arrivals at once. What they draw doesn't depend on that.
        block = 1 if drawn == 0 else int(np.clip(60_000 // len(active), 1, 64))
        turn = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64)
        draws = mix(seed[active, None] + turn * _STEP)
        wait = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) * gap[active, None]
        wait[:, 0] += time[active]
        times = np.cumsum(wait, axis=1)
        register = ((draws & np.uint64(2047)) * np.uint64(REGISTERS) >> np.uint64(11)).astype(np.int64)
        early = times < limit[text[active], None]
        value = (times[early].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | np.broadcast_to(
            low[active, None], early.shape
        )[early]
        np.minimum.at(registers, (text[active, None] * REGISTERS + register)[early], value)
        time[active] = times[:, -1]
        drawn += block
        latest = registers.reshape(texts, REGISTERS).max(1)
        full = latest != _NEVER
        latest = (latest >> np.uint64(32)).astype(np.uint32).view(np.float32).astype(np.float64)
        limit = np.where(full, np.minimum(limit, latest * (1 + 1e-6)), limit)
        going = time[active] < limit[text[active]]
        active = active[going]
        if not len(active) and not full[total > 0].all():
            # Every arrival in the time given is drawn, yet registers are empty: start over with more time.
            short = ~full & (total > 0)
            limit = np.where(short, limit * 2, 0)
            active = np.flatnonzero(short[text])
            time[active], drawn = 0, 0
    return registers.reshape(texts, REGISTERS)


def odd_sketches(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """For each text, which of 2048 bits an odd number of its distinct shingles fall on, and how many
    shingles and distinct ones it has.

    What two texts share cancels out, so their sketches never differ in more bits than there
    are distinct shingles that only one of them has.
    """
    odd = np.zeros(texts * ODD_NUMBERS, np.uint64)
    at = text * ODD_NUMBERS + (shingle >> np.uint64(6)).astype(np.int64) % ODD_NUMBERS
    np.bitwise_xor.at(odd, at, np.uint64(1) << (shingle & np.uint64(63)))
    sizes = [np.bincount(text, x, texts).astype(np.int64) for x in (weight, np.ones(len(text)))]
    return np.column_stack([odd.view(np.int64).reshape(texts, ODD_NUMBERS), *sizes])


def capped_weights(text: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """For each text, a weight that a quarter of its distinct shingles reach, and its size if none weighed more.

    If it shares at most k shingles with another text, all others weigh at least that size less k times that weight.
    """
    counts = np.bincount(text, minlength=texts)
    # One more at the end stands in for texts without shingles.
    ordered = np.append(np.sort((text << 32) | weight) & 0xFFFFFFFF, 0)
    cap = ordered[np.cumsum(counts) - counts + np.maximum(counts - 1, 0) * 3 // 4]
    return np.column_stack([cap, np.bincount(text, np.minimum(weight, cap[text]), texts).astype(np.int64)])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text: 128 bits that only equal weighted sets share, its bucket in each band, and its sketches."""
    for batch in batches:
        column, nodes, bands, sketches = batch.column(0), [], [], []
        for piece in words(column):
            texts = len(piece.text_starts) - 1
            hashes, text = shingles(piece)
            own_shingles = weighted(hashes, text)
            registers = signatures(*own_shingles, texts) & np.uint64(0xFFFFFFFF)
            keys = np.zeros((texts, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_ROWS):
                keys = mix(keys * _STEP + registers[:, k::BAND_ROWS])
            sums = np.zeros((2, len(hashes) + 1), np.uint64)
            np.cumsum(mix(hashes + _STEP), out=sums[0, 1:])
            np.cumsum(mix(hashes ^ _STEP), out=sums[1, 1:])
            edges = np.searchsorted(text, np.arange(texts + 1))
            bits = np.unpackbits((registers & np.uint64(3)).astype(np.uint8)[:, :, None], axis=2)[:, :, 6:]
            bits = np.packbits(np.pad(bits.reshape(texts, -1), ((0, 0), (0, 64 * REGISTER_NUMBERS - 2 * REGISTERS))), axis=1).view(np.int64)
            bits = np.hstack([bits, capped_weights(own_shingles[0], own_shingles[2], texts), odd_sketches(*own_shingles, texts)])
            both = np.ascontiguousarray(np.diff(sums[:, edges], axis=1).T)
            empty = np.diff(edges) == 0
            for k in range(texts):
                own = piece.data[piece.text_starts[k] : piece.text_starts[k + 1]].tobytes().strip() if empty[k] else b""
                nodes.append((hashlib.md5(own).digest() if own else None) if empty[k] else both[k].tobytes())
                bands.append(None if empty[k] else keys[k].view(np.int64))
                sketches.append(bits[k])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(1),
                batch.column(2),
                pa.array(nodes, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(sketches, pa.list_(pa.int64())),
            ],
            names=["id", "version", "node", "bands", "sketch"],
        )


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted sets (sorted elements, weights)."""
    every = np.union1d(a[0], b[0])
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[np.searchsorted(every, a[0])], y[np.searchsorted(every, b[0])] = a[1], b[1]
    kinds, counts = np.unique(x + 1j * y, return_counts=True)
    x, y = kinds.real, kinds.imag
    total = 0.0
    for k in np.flatnonzero((x > 0) & (y > 0)):
        total += counts[k] / np.sum(counts * np.maximum(x / x[k], y / y[k]))
    return total


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare texts with their leader's, which comes before them."""
    leader, own = None, None
    for batch in batches:
        leaders, members = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        found: list[tuple] = []
        for piece in words(batch.column(0)):
            text, shingle, weight = weighted(*shingles(piece))
            edges = np.searchsorted(text, np.arange(len(piece.text_starts)))
            for k in range(len(edges) - 1):
                row, part = piece.first_row + k, slice(edges[k], edges[k + 1])
                if members[row] is None:
                    leader, own = leaders[row], (shingle[part].copy(), weight[part].copy())
                else:
                    assert leader == leaders[row]
                    found.append((members[row], leader, likeness(own, (shingle[part], weight[part]))))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.binary(), pa.binary(), pa.float64()))],
            names=["node", "leader", "likeness"],
        )


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The likeness of each pair (node, leader). A leader with many pairs is dealt to several tasks."""
    pairs = pairs.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int"))
    members = pairs.join(texts, "node").select("text", "leader", "node", "salt")
    leaders = pairs.select("leader", "salt").distinct().join(texts.withColumnRenamed("node", "leader"), "leader")
    together = members.unionByName(
        leaders.select("text", "leader", F.lit(None).cast("binary").alias("node"), "salt")
    )
    return (
        together.repartition("leader", "salt")
        .sortWithinPartitions("leader", "salt", F.col("node").asc_nulls_first())
        .mapInArrow(_compare, "node binary, leader binary, likeness double")
    )


def _bits_apart(one: str, other: str, numbers: range) -> F.Column:
    return sum(F.bit_count(F.get(one, F.lit(k)).bitwiseXOR(F.get(other, F.lit(k)))) for k in numbers)


def _can_be_alike(one: str, other: str, similarity: float) -> F.Column:
    """Whether two sketches leave it open that their texts are alike."""
    odd = REGISTER_NUMBERS + 2
    cap, capped, size, distinct = (
        [F.get(c, F.lit(k)) for c in (one, other)] for k in (REGISTER_NUMBERS, REGISTER_NUMBERS + 1, odd + ODD_NUMBERS, odd + ODD_NUMBERS + 1)
    )
    # What only one of two alike texts has is a part of each; both parts add up to this at most.
    most = 2 * (1 - similarity) / (1 + similarity)
    least_shared = (capped[0] / size[0] + capped[1] / size[1] - most) / (cap[0] / size[0] + cap[1] / size[1])
    return (_bits_apart(one, other, range(REGISTER_NUMBERS)) <= MOST_DIFFERENT_BITS) & (
        _bits_apart(one, other, range(odd, odd + ODD_NUMBERS)) <= distinct[0] + distinct[1] - 2 * least_shared + 0.001  # more than rounding takes
    )


def _may_be_alike(posts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts in one bucket but different groups whose sketches are close enough, each pair once.

    The largest group stays dealt in parts, and all others visit every part. So the work grows
    with the members outside the largest group, not with the square of its size.
    """
    sizes = posts.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    buckets = sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        F.ceil(F.sum("n") / PART_MEMBERS).cast("int").alias("parts"),
    )
    posts = posts.join(buckets, "bucket").withColumn("in_largest", F.col("component") == F.col("largest"))
    staying = posts.select(
        "bucket", F.pmod(F.xxhash64("member"), "parts").cast("int").alias("part"), "member", "component", "sketch", "bands", "in_largest"
    )
    visiting = posts.where("not in_largest").select(
        "bucket",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.col("member").alias("other"),
        F.col("component").alias("other_component"),
        F.col("sketch").alias("other_sketch"),
        F.col("bands").alias("other_bands"),
    )
    before = F.array_position("bands", F.col("bucket")).cast("int") - 1
    met_before = F.arrays_overlap(F.slice("bands", F.lit(1), before), F.slice("other_bands", F.lit(1), before))
    return (
        staying.join(visiting, ["bucket", "part"])
        .where((F.col("component") != F.col("other_component")) & (F.col("in_largest") | (F.col("member") < F.col("other"))))
        .where(_can_be_alike("sketch", "other_sketch", similarity))
        .where(~met_before)
        .select("member", "component", "other", _bits_apart("sketch", "other_sketch", range(REGISTER_NUMBERS)).alias("different"))
    )


def near_duplicate_groups(
    documents: DataFrame, similarity: float = SIMILARITY, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """One row for each document: ``id``, ``version`` (a hash of its text), ``group_id``,
    ``is_first`` (whether it stands for its group) and ``has_no_text``.

    ``group_id`` is the smallest id in the group: documents that are linked, directly or
    through others, by a similarity of at least ``similarity``. Texts with the same weighted
    shingles are always linked. A text without words is linked to texts of the same
    characters only; a null or blank one to none, and so it has its own id as group, also
    where that is null. Repeated rows get repeated results.
    """
    documents = documents.select(
        F.col(f"`{text}`").alias("text"), F.col(f"`{doc_id}`").alias("id"), F.xxhash64(f"`{text}`").alias("version")
    )
    id_type = documents.schema["id"].dataType.simpleString()
    rows = stored(documents.mapInArrow(_sketch, f"id {id_type}, version bigint, node binary, bands array<bigint>, sketch array<bigint>"))

    nodes = stored(
        rows.where("node is not null").groupBy("node").agg(
            F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "version")).alias("source"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        )
    )
    posts = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = posts.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    posts = stored(posts.join(shared, "bucket"))
    # Edited copies of a text are more like it than like each other, and it shares buckets with most.
    liked = posts.groupBy("node").agg((-F.sum("n")).alias("order"))
    posts = stored(posts.join(liked, "node").select("bucket", F.struct("order", "node").alias("member")))
    sources = nodes.join(posts.select("member.node").distinct(), "node", "left_semi").select(
        "node", F.col("source.id").alias("in_id"), F.col("source.version").alias("in_version")
    )
    texts = stored(
        documents.join(
            sources, F.col("id").eqNullSafe(F.col("in_id")) & (F.col("version") == F.col("in_version"))
        )
        .dropDuplicates(["node"])
        .select("node", "text")
    )

    def alike(pairs: DataFrame) -> DataFrame:
        return stored(_compared(pairs, texts).where(F.col("likeness") >= similarity).select("node", "leader"))

    def grouped_by(links: DataFrame) -> DataFrame:
        return connected_components(links.select(F.col("node").alias("a"), F.col("leader").alias("b")))

    def labelled(posts: DataFrame, groups: DataFrame) -> DataFrame:
        return posts.join(groups, F.col("member.node") == F.col("node"), "left").select(
            "bucket", "member", F.coalesce("component", "member.node").alias("component")
        )

    # First each text meets the first of all members of its buckets. That settles most copies.
    least = posts.groupBy("bucket").agg(F.min("member").alias("leader"))
    pairs = posts.join(least, "bucket").groupBy("member").agg(F.min("leader").alias("leader")).where("member <> leader")
    met = stored(pairs.select("member.node", F.col("leader.node").alias("leader")))
    links = alike(met)
    groups = grouped_by(links)
    posts = labelled(posts, groups)
    # Then it meets the closest member of each other group in its buckets, and at last all of them.
    for closest_only in (True, False):
        several = posts.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"))
        posts = stored(posts.join(several.where("a <> b").select("bucket"), "bucket"))
        if posts.isEmpty():
            break
        # The hint keeps the sketches of all texts from being broadcast where their size is guessed too low.
        sketches = nodes.select("node", "bands", "sketch").hint("merge")
        close = _may_be_alike(posts.join(sketches, F.col("member.node") == F.col("node")), similarity)
        if closest_only:
            closest = F.min(F.struct("different", "member")).alias("closest")
            close = close.groupBy("other", "component").agg(closest).select("other", "closest.member")
        pairs = close.select(F.greatest("member", "other").alias("node"), F.least("member", "other").alias("leader"))
        pairs = stored(pairs.select("node.node", F.col("leader.node").alias("leader")).distinct().join(met, ["node", "leader"], "left_anti"))
        if not pairs.isEmpty() and not (more := alike(pairs)).isEmpty():
            links = links.unionByName(more)
            groups = grouped_by(links)
            posts = labelled(posts.drop("component"), groups)
        met = met.unionByName(pairs)

    members = nodes.select("node", "source").join(groups, "node", "left")
    members = stored(members.withColumn("component", F.coalesce("component", "node")))
    first = members.groupBy("component").agg(F.min("source").alias("first"))
    grouped = members.join(first, "component").select("node", "first")
    alone = F.col("node").isNull()
    is_first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    return rows.join(grouped, "node", "left").select(
        "id",
        "version",
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("group_id"),
        (alone | is_first).alias("is_first"),
        alone.alias("has_no_text"),
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one of each group of near copies: the one with the smallest id.

    Of rows that repeat an id and its text one stays; of different texts under one id that
    are near copies, one stays too. Documents without an id come last in their group.
    Null and blank texts stay, repeated or not.
    """
    marks = stored(
        near_duplicate_groups(documents)
        .where("not has_no_text")
        .groupBy(F.col("id").alias("in_id"), F.col("version").alias("in_version"))
        .agg(F.first("is_first").alias("is_first"), F.count("*").alias("rows"))
        .where("not is_first or rows > 1")
    )
    rows = packed(documents, id=F.col("doc_id"), version=F.xxhash64("text"))
    same = F.col("id").eqNullSafe(F.col("in_id")) & (F.col("version") == F.col("in_version"))
    single = rows.join(marks, same, "left_anti").select("own.*")
    repeated = rows.join(marks.where("is_first"), same).dropDuplicates(["in_id", "in_version"]).select("own.*")
    return single.unionByName(repeated)


def near_duplicates(spark, tables: str) -> DataFrame:
    """The group of near copies each document belongs to, over the whole corpus.

    Copies make a model learn texts by heart and waste training time. Per document: the
    smallest id of its group, which is its own where it has no near copy.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return near_duplicate_groups(documents).select(F.col("id").alias("doc_id"), "group_id")
