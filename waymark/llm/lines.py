"""Drop lines that many documents share, such as menus, notices and licence notes.

Only built-in DataFrame functions are used. Lines are exploded once to count, by hash, the
documents that hold each, and once more to look up those over the threshold. Only hashes
and positions are shuffled for that; texts move once, when they meet the positions to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.columns import free_name

MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: Into how many parts the documents that hold one line are dealt when they look it up.
SALTS = 16

_BLANKS = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: no blanks at either end, A-Z as a-z."""
    line = F.btrim(line, F.lit(_BLANKS))
    ascii_only = F.length(line) == F.octet_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _UPPER.lower()))


def drop_repeated_lines(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    text: str = "text",
    doc_id: str = "doc_id",
    into: str = "lines",
) -> DataFrame:
    r"""Drop every line of at least ``min_chars`` characters that ``min_documents`` documents hold.

    The document with the largest id that holds such a line keeps it, each time it stands
    there. Texts split at ``\n``; a null or empty text is one empty line. Rows with the same id
    count as one document, rows without an id together as one that comes before all others.
    All columns stay; ``text`` has the remaining lines (null stays null) and a struct named ``into`` tells
    ``n_lines``, before dropping, and ``n_dropped``.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("own")
    rows = documents.select(
        F.col(f"`{doc_id}`").alias("id"), F.xxhash64(f"`{text}`").alias("version"), F.col(f"`{text}`").alias("text"), own
    )
    long_lines = (
        rows.where(F.length("text") >= min_chars)
        .select("id", "version", F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .where(F.length("line") >= min_chars)
        .select("id", "version", "position", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select(
            "id",
            "version",
            "position",
            F.xxhash64("key").alias("hash"),
            F.xxhash64(F.lit(1), "key").alias("check"),
        )
    )
    repeated = (
        long_lines.groupBy("hash", "check", "id")
        .agg(F.lit(1).alias("one"))
        .groupBy("hash", "check")
        .agg(F.count("one").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("hash", "check", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    dropped = (
        long_lines.withColumn("salt", F.pmod(F.xxhash64("id", "version"), F.lit(SALTS)).cast("int"))
        .join(repeated, ["hash", "check", "salt"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("in_id"), F.col("version").alias("in_version"))
        # A set, since equal rows of a document give the same positions.
        .agg(F.collect_set("position").alias("positions"))
    )
    found = rows.join(
        dropped, rows["id"].eqNullSafe(dropped["in_id"]) & (rows["version"] == dropped["in_version"]), "left"
    )
    # A column of its own, so that the text is split once and not once for each line.
    found = found.withColumn("parts", _lines(F.col("text")))
    lines = F.col("parts")
    staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("positions"))
    kept = F.when(F.col("positions").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(staying, lambda i: F.get(lines, i)), "\n")
    )
    return found.select(
        *[kept.alias(c) if c == text else F.col(f"own.`{c}`").alias(c) for c in documents.columns],
        F.struct(
            F.size(lines).cast("bigint").alias("n_lines"),
            F.coalesce(F.size("positions"), F.lit(0)).cast("bigint").alias("n_dropped"),
        ).alias(into),
    )


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without their repeated lines, in their own columns.

    ``n_chars`` follows the new text. A document that held nothing but repeated lines goes.
    """
    into = free_name(documents.columns, "lines")
    found = drop_repeated_lines(documents, into=into)
    changed = F.col(f"{into}.n_dropped") > 0
    emptied = changed & (F.btrim("text", F.lit(_BLANKS)) == "")
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars")) if "n_chars" in documents.columns else None
    return found.where(~F.coalesce(emptied, F.lit(False))).select(
        *[
            n_chars.cast(documents.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`")
            for c in documents.columns
        ]
    )


def repeated_lines(spark, tables: str) -> DataFrame:
    """What dropping repeated lines leaves of each document, over the whole corpus.

    Lines that many pages share teach a model to recite boilerplate. Per document: its
    lines, those dropped, and a digest of the text that stays.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents).select(
        "doc_id",
        F.col("lines.n_lines").alias("n_lines"),
        F.col("lines.n_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
