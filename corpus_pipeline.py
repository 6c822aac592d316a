"""Turn raw documents into a training corpus, stage by stage.

Each stage takes the documents that the one before kept and returns the documents it keeps,
in the same columns; the last one repeats documents as the mix asks for. ``run`` writes
every stage's result as Parquet and reads it again, so a lost executor or a later failure
never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from waymark.llm.contamination import remove_benchmark_passages
from waymark.llm.language import with_known_language
from waymark.llm.lines import without_repeated_lines
from waymark.llm.mixture import mixed
from waymark.llm.near_duplicates import without_near_duplicates
from waymark.llm.storage import shared_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told from their text."""
    return with_known_language(docs)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return without_repeated_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of the benchmark table beside them."""
    return remove_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as many times as their source's share of the mix asks for."""
    return mixed(docs)


STAGES = [
    ("known_language", known_language),
    ("own_lines", own_lines),
    ("one_of_each", one_of_each),
    ("no_benchmarks", no_benchmarks),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus made of the ``documents`` table in a folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
