"""Find nearest neighbours among vectors with a permutation index.

A few vectors serve as pivots. Each vector is known by the order in which it sees the
pivots, from the nearest on, and is posted in the inverted files of the pivots it sees
first. A query looks into the files of its own first pivots. There it ranks vectors by the
footrule distance, the sum of the differences in the pivots' places, and compares the
vectors of the best part itself.

Files are dealt in blocks of bounded size, and each block of vectors meets each block of
queries in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.storage import stored

NEIGHBOURS = 20
PIVOTS = 128
#: From how many vectors, taken by a hash of their values, the pivots are chosen.
PIVOT_SAMPLE = 1024
#: In how many files a vector stands, and into how many a query looks.
POSTED, PROBED = 8, 20
#: The part of a block, by footrule distance, whose vectors are compared with the query.
COMPARED = 0.1
#: Vectors nearer than this part of the squared number of pivots are all compared, however many
#: they are: orders cannot tell near copies apart. Unrelated vectors are about a third away.
ALIKE = 0.125
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024


def _order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The pivots as each vector sees them, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")


def _lifted(vectors: np.ndarray, longest: float, is_query: bool) -> np.ndarray:
    """Vectors with one more component, so that the largest inner product is the smallest angle."""
    if is_query:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.pad(unit, ((0, 0), (0, 1)))
    unit = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (unit * unit).sum(1)))
    return np.concatenate([unit, rest[:, None]], 1)


def _spread(sample: np.ndarray) -> np.ndarray:
    """Pivots from a sample, near copies of earlier ones last: they would all see vectors alike."""
    unlike, alike = [], []
    for row in range(len(sample)):
        close = len(unlike) and np.max(sample[unlike] @ sample[row]) > 0.7
        (alike if close else unlike).append(row)
    return sample[(unlike + alike)[:PIVOTS]]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(len(column), -1)


def _post(pivots: np.ndarray, longest: float, files: int, is_query: bool):
    """Add to each vector the pivots in whose files it stands, or into whose it looks."""

    def post(batches):
        for batch in batches:
            if len(batch):
                order = _order(_lifted(_matrix(batch.column(1)), longest, is_query), pivots)[:, :files]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(order.tolist(), pa.list_(pa.int32()))], names=["ids", "vector", "pivots"])

    return post


def _search(pivots: np.ndarray, longest: float, k: int):
    """Compare the queries of a group with its vectors."""

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks = np.array(group["is_query"])
        vectors, ids = _matrix(group["vector"].combine_chunks()), group["ids"].to_pylist()
        queries, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        found: list[tuple[int, int, float]] = []
        if len(queries) and len(others):

            def places(rows: np.ndarray, is_query: bool) -> np.ndarray:
                return np.argsort(_order(_lifted(vectors[rows], longest, is_query), pivots), axis=1).astype(np.uint8)

            own, theirs = places(queries, True), np.ascontiguousarray(places(others, False).T)
            count = min(len(others), max(4 * k, int(COMPARED * len(others))))
            alike = ALIKE * len(pivots) ** 2
            for row, place in zip(queries, own):
                place = place[:, None]
                footrule = (np.maximum(theirs, place) - np.minimum(theirs, place)).sum(0, dtype=np.uint16)
                near = others[footrule <= max(np.partition(footrule, count - 1)[count - 1], alike)]
                scores = (vectors[near] * vectors[row]).sum(1)
                # One more than asked for, as the query itself may be among them.
                best = np.argsort(-scores, kind="stable")[: k + 1]
                found += [(ids[row][0], i, s) for n, s in zip(near[best], scores[best].tolist()) for i in ids[n]]
        columns = [pa.array([x[n] for x in found], kind) for n, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))]
        return pa.Table.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return search


def _blocks(posts: DataFrame, size: int) -> dict[int, int]:
    """How many blocks each pivot's file needs."""
    return {pivot: -(-n // size) for pivot, n in posts.groupBy("pivot").count().collect()}


def _number(counts: dict[int, int]) -> Column:
    return F.coalesce(F.get(F.array(*[F.lit(counts.get(p, 0)) for p in range(PIVOTS)]), F.col("pivot")), F.lit(0))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in
    double precision; equal scores go by the smaller id. About one in twenty true
    neighbours is missed where vectors have no structure, fewer where they have. Vectors that
    are null or zero, or hold a null or a value that is not finite, take no part, nor do
    those without an id or of another length than most. Rows that repeat an id and its vector count once,
    and a query never finds its own id.
    """
    values = F.col(f"`{vector}`")
    usable = (
        F.col(f"`{vec_id}`").isNotNull()
        & values.isNotNull()
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(values, lambda x: x != 0)
    )
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(f"`{vec_id}`").cast("bigint").alias("id"), values.cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    shape = rows.groupBy(F.size("vector").alias("n")).agg(
        F.count("*").alias("rows"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).alias("longest")
    )
    shape = shape.orderBy(F.desc("rows"), "n").first()
    empty = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if shape is None:
        return empty
    longest = shape["longest"]
    rows = rows.where(F.size("vector") == shape["n"])

    # Equal vectors are one entry, with as many ids as a query can need.
    in_order = Window.partitionBy("vector").orderBy("id")
    entries = stored(
        rows.select("id", "vector").distinct()
        .withColumn("place", F.row_number().over(in_order))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .select("ids", "vector")
    )
    sample = entries.orderBy(F.xxhash64("vector"), F.col("ids")[0]).limit(PIVOT_SAMPLE).select("vector").collect()
    pivots = _spread(_lifted(np.array([x[0] for x in sample]), longest, False))

    schema = "ids array<bigint>, vector array<double>, pivots array<int>"
    queries = rows.where("is_query").select(F.array("id").alias("ids"), "vector").distinct()
    posts = entries.mapInArrow(_post(pivots, longest, POSTED, False), schema).select("ids", "vector", F.explode("pivots").alias("pivot"))
    asks = queries.mapInArrow(_post(pivots, longest, PROBED, True), schema).select("ids", "vector", F.explode("pivots").alias("pivot"))
    vector_blocks, query_blocks = _number(_blocks(posts, BLOCK_VECTORS)), _number(_blocks(asks, BLOCK_QUERIES))

    def dealt(side: DataFrame, own: Column, other: Column, names: tuple[str, str], asking: bool) -> DataFrame:
        """Put each row into one block of its own kind, and there before every block of the other."""
        return side.where((own > 0) & (other > 0)).select(
            "ids", "vector", "pivot", F.lit(asking).alias("is_query"),
            F.pmod(F.xxhash64("ids"), own).cast("int").alias(names[0]),
            F.explode(F.sequence(F.lit(0), other - 1)).alias(names[1]),
        )

    together = dealt(posts, vector_blocks, query_blocks, ("v", "q"), False).unionByName(
        dealt(asks, query_blocks, vector_blocks, ("q", "v"), True)
    )
    found = together.groupBy("pivot", "v", "q").applyInArrow(
        _search(pivots, longest, k), "query_id bigint, vec_id bigint, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.where("query_id <> vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark, tables: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all of them.

    They show what a corpus holds more than once in other words, and how dense its topics are.
    """
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
