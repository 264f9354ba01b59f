"""Exact deduplication of texts, safe against huge groups of copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.corpus import ids_and_texts, read

SALTS = 8


def copy_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``text_sha256, keep_id, group_size``.

    Copies are merged inside each input partition first (the partial step of
    the aggregation), then within salted digest groups, then over the salts.
    Every step groups by the text itself next to its digest, so two texts are
    only ever merged when they are identical. ``keep_id`` is the largest id.
    """
    keyed = ids_and_texts(docs).select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
    )
    salted = keyed.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    merged = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    return merged.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")


def find_copies(docs: DataFrame) -> DataFrame:
    """Every document with the copy that stays for it.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. A missing text
    equals the empty one. Rows that repeat the kept id are all marked as kept;
    a group without any id keeps its rows, with a null ``keep_id``. An empty
    table gives an empty result, and other columns are ignored.
    """
    hashed = ids_and_texts(docs).select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return hashed.join(copy_groups(docs), "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without the copies, in their own columns."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents of a data folder."""
    return find_copies(read(spark, data_dir, "documents"))
