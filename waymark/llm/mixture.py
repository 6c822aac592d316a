"""Mix sources to target shares by entropy balancing.

Each document gets a rate, the number of copies the mix should hold of it on average, from
0 to 2. Among all rates that give every source its target number of words, entropy
balancing takes those closest, in relative entropy, to equal rates. They have the form
2 / (1 + exp(-(base + tilt * size))), with one tilt for each source: the exponential tilt of
the odds to take a copy. The tilts solve a convex dual problem, by Newton steps: each step
sums the words taken and their slope by source over all documents.

Rates then become whole copies. A document takes the whole part of its rate, and one copy
more if a hash of it is small against the rest; the bar for that is set by source so that
the words taken meet the target to within about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.columns import packed
from waymark.llm.storage import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the corpus.
TOTAL = 1.5
MOST_COPIES = 2
#: A source counts as solved when its rates meet the target this closely.
TOLERANCE = 1e-6
#: Each search step for a source's bar divides the range left by this.
BINS = 1024

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """The words each source should give, from its ``source`` and ``source_size``.

    Sources in the order of their code points, null last, have the weights in turn. A
    target stops at ``MOST_COPIES`` times the source's size, and the others share what that
    leaves by weight. Sorted by size per weight, the sources that stop come first. The share
    per weight that would hold from each source on rises up to the first that doesn't stop
    and falls after it, so the greatest is the right one.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place)
    sizes = sizes.withColumn("weight", weight).withColumn("most", F.lit(float(MOST_COPIES)) * F.col("source_size"))
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.lit(total) * F.sum("source_size").over(everything) - before) / rest
    shared = F.max("level").over(everything)
    return (
        sizes.withColumn("level", level)
        .withColumn("shared", shared)
        .select("source", "source_size", F.least("most", F.col("shared") * F.col("weight")).alias("target"))
    )


def _rate(tilt: Column) -> Column:
    """Copies of a document: the odds to take each of two rise with the source's tilt and the size."""
    # Sizes count in units of the source's mean, so tilts are of order one. No tilt means the mix's mean rate.
    base = F.lit(TOTAL / (MOST_COPIES - TOTAL))
    return F.lit(float(MOST_COPIES)) * base / (base + F.exp(-tilt * F.col("size") / F.col("mean")))


def _balanced(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The tilt of each source; null where every document gives all it can, or there is nothing to take.

    ``sizes`` has one row for each source and size, with the number of documents. A Newton
    step that leaves the range known to hold the solution is replaced by halving it.
    """
    open_ = (F.col("target") < MOST_COPIES * F.col("source_size") * (1 - TOLERANCE)) & (F.col("target") > 0)
    state = stored(
        targets.select(
            F.col("source").alias("in_source"), "source_size", "target", "mean", F.when(open_, F.lit(0.0)).alias("tilt"),
            F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), (~open_).alias("solved"),
        )
    )
    while not state.where("not solved").isEmpty():
        rate = _rate(F.col("tilt"))
        words = F.col("documents") * F.col("size")
        slope = words * F.col("size") / F.col("mean") * rate * (1 - rate / MOST_COPIES)
        sums = (
            sizes.join(state.where("not solved"), F.col("source").eqNullSafe(F.col("in_source")))
            .groupBy(F.col("source").alias("summed"))
            .agg(F.sum(words * rate).alias("taken"), F.sum(slope).alias("slope"))
        )
        gap = F.col("taken") - F.col("target")
        step = F.col("tilt") - gap / F.col("slope")
        low, high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")), F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        close = F.abs(gap) <= F.greatest(TOLERANCE * F.col("target"), F.lit(1e-6))
        narrow = high - low <= 1e-12 * F.greatest(F.abs(low), F.lit(1.0))
        inside = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        state = stored(
            state.join(sums, F.col("in_source").eqNullSafe(F.col("summed")), "left").select(
                "in_source", "source_size", "target", "mean",
                F.when(F.col("solved") | close, F.col("tilt")).otherwise(inside).alias("tilt"),
                F.when(F.col("solved"), F.col("low")).otherwise(low).alias("low"),
                F.when(F.col("solved"), F.col("high")).otherwise(high).alias("high"),
                (F.col("solved") | close | narrow).alias("solved"),
            )
        )
    return state


def mix_sources(
    documents: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id"
) -> DataFrame:
    """How many copies the mix takes of each document.

    Returns ``id``, ``version`` (a hash of the text), ``source``, ``size`` (words, none for a
    null text), ``source_size``, ``target`` (the source's words in the mix), ``rate`` and
    ``copies`` (0, 1 or 2). Documents without words are taken once. Repeated rows get equal
    results, and so do reruns.
    """
    rows = stored(
        documents.select(
            F.col(f"`{doc_id}`").alias("id"),
            F.xxhash64(f"`{text}`").alias("version"),
            F.col(f"`{source}`").alias("source"),
            F.coalesce(F.regexp_count(f"`{text}`", F.lit(_WORD)), F.lit(0)).cast("bigint").alias("size"),
        )
    )
    sizes = stored(rows.groupBy("source", "size").agg(F.count("*").alias("documents")))
    by_source = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size"),
        F.greatest(F.sum(F.col("size") * F.col("documents")) / F.sum("documents"), F.lit(1.0)).alias("mean"),
    )
    targets = source_targets(by_source.select("source", "source_size"))
    means = by_source.select(F.col("source").alias("in_source"), "mean")
    tilts = _balanced(sizes, targets.join(means, F.col("source").eqNullSafe(F.col("in_source"))).drop("in_source"))

    # A number from 0 to 1 that depends on the document alone.
    luck = F.pmod(F.xxhash64("id", "version"), F.lit(1 << 40)) / float(1 << 40)
    own = tilts.select("in_source", "source_size", "target", "mean", "tilt")
    rated = rows.join(own, F.col("source").eqNullSafe(F.col("in_source"))).select(
        "id", "version", "source", "size", "source_size", "target",
        F.when(F.col("size") == 0, 1.0)
        .when(F.col("target") == 0, 0.0)
        .otherwise(F.coalesce(_rate(F.col("tilt")), F.lit(float(MOST_COPIES))))
        .alias("rate"),
        luck.alias("luck"),
    )
    whole = F.floor("rate")
    # A document takes one more copy if this, from 0 to 1, stays under its source's bar.
    rated = stored(rated.withColumn("whole", whole).withColumn("draw", (F.col("luck") - (F.col("rate") - whole) + 1) / 2))
    bars = _bars(rated)
    more = (F.col("whole") < MOST_COPIES) & (F.col("size") > 0) & (F.col("draw") < F.coalesce("bar", F.lit(0.0)))
    return rated.join(bars, F.col("source").eqNullSafe(F.col("in_source")), "left").select(
        "id", "version", "source", "size", "source_size", "target", "rate",
        (F.col("whole") + more.cast("int")).cast("int").alias("copies"),
    )


def _bars(rated: DataFrame) -> DataFrame:
    """By source, the bar under which documents take one more copy, so that words meet the target.

    Words are summed by source in 1024 bins of the range that holds the bar; the bin in
    which they pass the target is the next range.
    """
    need = rated.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("need")
    )
    ranges = stored(need.select(F.col("source").alias("in_source"), "need", F.lit(0.0).alias("low"), F.lit(1.0).alias("width")))
    able = rated.where((F.col("whole") < MOST_COPIES) & (F.col("size") > 0)).select("source", "size", "draw")
    for _ in range(4):
        bin_ = F.floor((F.col("draw") - F.col("low")) / F.col("width") * BINS).cast("int")
        filled = (
            able.join(ranges, F.col("source").eqNullSafe(F.col("in_source")))
            .where((F.col("draw") >= F.col("low")) & (F.col("draw") < F.col("low") + F.col("width")))
            .groupBy("in_source", "need", "low", "width", bin_.alias("bin"))
            .agg(F.sum("size").alias("words"))
        )
        upto = Window.partitionBy("in_source").orderBy("bin")
        passed = F.sum("words").over(upto)
        last = F.max_by(F.struct("bin", "passed", "words"), "bin")
        hit = F.min_by(F.struct("bin", "passed", "words"), F.when(F.col("passed") >= F.col("need"), F.col("bin")))
        found = (
            filled.withColumn("passed", passed)
            .groupBy("in_source", "need", "low", "width")
            .agg(F.coalesce(hit, last).alias("at"))
        )
        # The range's first bin edge, and the words still needed from there on.
        ranges = stored(
            found.select(
                "in_source",
                (F.col("need") - F.col("at.passed") + F.col("at.words")).alias("need"),
                (F.col("low") + F.col("at.bin") * F.col("width") / BINS).alias("low"),
                (F.col("width") / BINS).alias("width"),
                F.col("at.words").alias("words"),
            )
        )
    # What is left in the last range, in practice one document, is taken if that comes nearer.
    return ranges.select(
        "in_source", F.when(2 * F.col("need") >= F.col("words"), F.col("low") + F.col("width")).otherwise(F.col("low")).alias("bar")
    )


def mixed(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is taken, in its own columns."""
    taken = (
        mix_sources(documents)
        .groupBy(F.col("id").alias("in_id"), F.col("version").alias("in_version"), F.col("source").alias("in_source"))
        .agg(F.first("copies").alias("copies"))
        .where("copies > 0")
    )
    rows = packed(documents, id=F.col("doc_id"), version=F.xxhash64("text"), source=F.col("source"))
    same = (
        F.col("id").eqNullSafe(F.col("in_id"))
        & (F.col("version") == F.col("in_version"))
        & F.col("source").eqNullSafe(F.col("in_source"))
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return rows.join(taken, same).select("own", copies).select("own.*")


def source_mixture(spark, tables: str) -> DataFrame:
    """What a mix with set shares for the sources takes of each document, over the whole corpus.

    Left alone, the largest source decides what a model learns. Per document: its words, its
    source's words and target, and the words the mix takes of it, repeats counted.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(documents).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
