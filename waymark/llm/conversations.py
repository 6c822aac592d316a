"""Turn logged conversations into training texts, each once and in its longest form.

Chat services log a conversation anew after every turn, so the log holds all of its
beginnings. A running hash over its turns names every beginning of a conversation. One
whose whole hash names the beginning of another is left out, and of equal ones the one
with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_START, _END = "<|im_start|>", "<|im_end|>"


def _rendered(turns: Column) -> Column:
    """One text of all turns. Markers that stand inside a turn are broken up by a space."""

    def plain(x: Column) -> Column:
        return F.replace(x, F.lit("<|im_"), F.lit("<| im_"))

    return F.array_join(
        F.transform(
            turns,
            lambda t: F.concat(F.lit(_START), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(_END), F.lit("\n")),
        ),
        "",
    )


def longest_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation that no other continues: ``conv_id``, ``n_turns``, ``text``.

    Turns follow their number, then role and text. A row that repeats another counts once; a
    turn without a number comes first, one without a role is the user's, one without text is
    empty. Rows without a conversation id belong to none and are left out. Other columns
    are not used.
    """
    whole = (
        turns.where(F.col(f"`{conv_id}`").isNotNull())
        .groupBy(F.col(f"`{conv_id}`").alias("conv_id"))
        .agg(
            F.array_sort(
                F.collect_set(
                    F.struct(
                        F.col(f"`{turn}`").isNotNull().alias("numbered"),
                        F.coalesce(F.col(f"`{turn}`"), F.lit(0)).alias("turn"),
                        F.coalesce(F.col(f"`{role}`"), F.lit("user")).alias("role"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                    )
                )
            ).alias("turns")
        )
    )
    # Two hashes of each turn and its place. Their running exclusive or names a beginning.
    hashes = F.transform(
        "turns",
        lambda t, i: F.struct(
            F.xxhash64(i, t["role"], t["text"]).alias("a"), F.xxhash64(F.lit("check"), i, t["role"], t["text"]).alias("b")
        ),
    )
    so_far = Window.partitionBy("conv_id").orderBy("place")
    beginnings = whole.select("conv_id", F.size("turns").alias("n_turns"), F.posexplode(hashes).alias("place", "hash")).select(
        "conv_id",
        (F.col("place") == F.col("n_turns") - 1).alias("is_whole"),
        F.bit_xor("hash.a").over(so_far).alias("a"),
        F.bit_xor("hash.b").over(so_far).alias("b"),
    )
    continued = beginnings.where("not is_whole").select("a", "b").distinct()
    kept = (
        beginnings.where("is_whole").groupBy("a", "b").agg(F.min("conv_id").alias("conv_id")).join(continued, ["a", "b"], "left_anti")
    )
    return whole.join(kept.select("conv_id"), "conv_id", "left_semi").select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), _rendered(F.col("turns")).alias("text")
    )


def chat_texts(spark, tables: str) -> DataFrame:
    """Training texts of all logged conversations, without those that a longer log contains."""
    return longest_conversations(spark.read.parquet(f"{tables}/conversations.parquet"))
