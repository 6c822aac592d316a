"""Reading the raw inputs and the stored ledgers from a folder of Parquet tables.

A tables folder holds one Parquet file or dataset per table, named
``<table>.parquet``. Only the columns a job uses are read; Spark prunes the rest
at the scan and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from waymark import schema as S


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, S.PARTICIPANTS)


def read_questionnaire(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, S.QUESTIONNAIRE)


def read_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, S.METADATA_TABLE)


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, S.HISTORY_TABLE)


def read_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, S.CURRENT_TABLE)
