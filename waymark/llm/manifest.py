"""A manifest that proves which records a dataset holds: hash trees with a proof for each record.

Every record has a digest. The digests of one source, in order, are the leaves of its tree: each
run of three neighbours is hashed into a node of the next level, until one node is left. Those
last nodes, ordered by source, are the leaves of one more tree, whose root stands for the whole
dataset. A record's proof holds the digests beside it on the way up. Who has the root can check
a record with its proof alone.

A tree is cut into aligned blocks of leaves, which tasks hash on their own. Above them the blocks
exchange digests as in a butterfly: in each round every block meets those that hold the other
nodes of its run, one of each, and all of them work out the node above. So each block ends up
with the root and its own way there, and nothing has to be sent down again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.llm.positions import numbered
from waymark.llm.storage import stored

FANOUT = 3
#: A block has this many levels, so up to 2187 leaves.
BLOCK_LEVELS = 7

_PROOF = "array<struct<before:string,after:string>>"


def record_digest(*values: Column) -> Column:
    """The SHA-256 of some values: each one's length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(digests) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def tree_levels(leaves: list[str], levels: int, fanout: int) -> list[list[str]]:
    """The digests of ``levels`` levels above some leaves, and the leaves before them."""
    tree = [leaves]
    for _ in range(levels):
        tree.append([_joined(tree[-1][k : k + fanout]) for k in range(0, len(tree[-1]), fanout)])
    return tree


def _block_tree(block: pa.Table, fanout: int, block_levels: int) -> tuple[pa.Table, list[list[str]]]:
    """A block's rows in order and its part of the tree, which a small tree ends early."""
    block, size = block.sort_by("position"), block["size"][0].as_py()
    levels = next((k for k in range(block_levels) if fanout**k >= size), block_levels)
    return block, tree_levels(block["digest"].to_pylist(), levels, fanout)


def _exchanged(nodes: DataFrame, fanout: int) -> DataFrame:
    """Let the nodes of each tree (``tree``, ``position``, ``size``, ``digest``) find its ``root`` and their ``proof``."""
    nodes = nodes.withColumn("proof", F.array().cast(_PROOF))
    most = nodes.agg(F.max("size")).first()[0] or 0
    step = 1
    while step < most:
        # Nodes that share the node of this level which stands for ``step`` of them. The last one may have fewer,
        # so some of those stand in for the missing ones.
        group = F.floor(F.col("position") / step)
        members = F.least(F.lit(step), F.col("size") - group * step)
        place = F.col("position") % step
        going = F.col("size") > step
        places = F.when(going, F.sequence(place, F.lit(step - 1).cast("bigint"), members)).otherwise(F.array(place))
        sent = nodes.withColumns({"group": group, "own_place": place, "going": going}).withColumn("place", F.explode(places))
        run = Window.partitionBy("tree", F.floor(F.col("group") / fanout), "place")
        met = sent.withColumn("run", F.array_sort(F.collect_list(F.struct("group", "digest")).over(run)))
        met = met.where(F.col("place") == F.col("own_place"))
        joined = lambda nodes: F.array_join(F.transform(nodes, lambda x: x["digest"]), "")
        before = joined(F.filter("run", lambda x: x["group"] < F.col("group"))).alias("before")
        after = joined(F.filter("run", lambda x: x["group"] > F.col("group"))).alias("after")
        nodes = stored(
            met.select(
                "tree",
                "position",
                "size",
                F.when(F.col("going"), F.sha2(joined("run"), 256)).otherwise(F.col("digest")).alias("digest"),
                F.when(F.col("going"), F.concat("proof", F.array(F.struct(before, after)))).otherwise(F.col("proof")).alias("proof"),
            )
        )
        step *= fanout
    return nodes.withColumnRenamed("digest", "root")


def _block_proofs(leaves: pa.Table, above: pa.Table, fanout: int, block_levels: int) -> pa.Table:
    leaves, tree = _block_tree(leaves, fanout, block_levels)
    upper, proofs = above["proof"][0].as_py(), []
    for at in range(len(leaves)):
        proof = []
        for level in tree[:-1]:
            start = at - at % fanout
            proof.append({"before": "".join(level[start:at]), "after": "".join(level[at + 1 : start + fanout])})
            at //= fanout
        proofs.append(proof + upper)
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return pa.table({
        "own": leaves["own"],
        "subroot": pa.array([above["subroot"][0].as_py()] * len(leaves), pa.string()),
        "root": pa.array([above["root"][0].as_py()] * len(leaves), pa.string()),
        "proof": pa.array(proofs, kind),
    })


def with_proofs(
    rows: DataFrame,
    digest: str = "leaf",
    source: str = "source",
    order: str = "doc_id",
    fanout: int = FANOUT,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Each row with ``subroot``, the root of its source's tree, ``root`` and its ``proof``.

    A proof has a struct for each level, from the leaves up: the joined digests ``before`` and
    ``after`` the row's own node in its run. Leaves are ordered by ``order``, null first, then by
    digest; sources by their UTF-8 bytes, null first. All columns of the rows stay in the struct
    ``own``. Repeated rows are leaves of their own; digests must not be null. No row gives no row.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("own")
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit("")).alias("tree")
    leaves = numbered(
        rows.select(tree, F.col(f"`{order}`").alias("key"), F.col(f"`{digest}`").alias("digest"), own),
        "tree", [F.col("key").asc_nulls_first(), F.col("digest")],
    ).drop("key")
    block_size = fanout**block_levels
    leaves = leaves.withColumn("block", F.floor(F.col("position") / block_size))

    blocks = leaves.drop("own").groupBy("tree", "block").applyInArrow(
        lambda key, block: pa.table({
            "tree": [key[0].as_py()],
            "position": [key[1].as_py()],
            "size": [-(-block["size"][0].as_py() // block_size)],
            "digest": [_block_tree(block, fanout, block_levels)[1][-1][0]],
        }),
        "tree string, position bigint, size bigint, digest string",
    )
    blocks = _exchanged(stored(blocks), fanout)
    tops = blocks.where("position = 0").select(F.lit(0).alias("all"), F.col("tree").alias("top"), F.col("root").alias("digest"))
    tops = numbered(tops, "all", [F.col("top")]).withColumnRenamed("all", "tree")
    names = tops.select("position", "top", F.col("digest").alias("subroot"))
    tops = _exchanged(tops.drop("top"), fanout).join(names, "position")
    above = blocks.select("tree", F.col("position").alias("block"), F.col("proof").alias("lower")).join(
        tops.select(F.col("top").alias("tree"), "subroot", "root", "proof"), "tree"
    )
    above = above.select("tree", "block", "subroot", "root", F.concat("lower", "proof").alias("proof"))
    own_type = leaves.schema["own"].dataType.simpleString()
    return leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        lambda own, upper: _block_proofs(own, upper, fanout, block_levels), f"own {own_type}, subroot string, root string, proof {_PROOF}"
    )


def proof_digest(proof: str) -> Column:
    """One digest of all digests of a proof, from the leaves up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["before"], x["after"])), ""), 256)


def folded_root(digest: str, proof: str) -> Column:
    """The root that a record's digest leads to with a proof. It is the dataset's only if the record is unchanged."""
    return F.aggregate(proof, F.col(digest), lambda x, run: F.sha2(F.concat(run["before"], x, run["after"]), 256))


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of the corpus, tried out: every other document is checked after its line ends are gone.

    ``verified`` tells whether the record that was checked leads to the root. Documents without
    line ends are the same without them, and so pass.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = documents.select(
        "doc_id", "source", record_digest(*before, F.col("text")).alias("leaf"), record_digest(*before, changed).alias("offered")
    )
    proved = with_proofs(rows).withColumn("offered", F.col("own.offered"))
    return proved.select(
        "own.doc_id", "own.leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"), folded_root("offered", "proof").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
