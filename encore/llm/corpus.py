"""Shared access to the corpus tables and to the words of a text."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import ensure_workers_can_import, new_run_dir

#: A word is a run of anything but blanks, tabs and line breaks.
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder; Python workers are made ready for its jobs."""
    ensure_workers_can_import(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with a missing text as the empty one."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the
    steps before.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
