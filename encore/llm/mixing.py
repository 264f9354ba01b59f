"""Mixing the sources of a corpus to target weights by Poisson replication."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.corpus import read, stored

#: Without given weights a source weighs its size to this power, which lifts small sources.
TEMPERATURE = 0.7
SEED = 17


def poisson_steps(mean: float) -> list[float]:
    """Cumulative Poisson probabilities of 0, 1, 2, ... until they reach 1."""
    if not mean > 0:
        return []
    top = int(mean + 12 * math.sqrt(mean) + 24)
    k = np.arange(top + 1)
    log_p = k * math.log(mean) - mean - np.array([math.lgamma(i + 1) for i in k])
    return np.cumsum(np.exp(log_p)).tolist()


def _with_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        b["steps"] = [poisson_steps(r) for r in b["rate"]]
        yield b


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = TEMPERATURE) -> DataFrame:
    """Mean repetitions per source: ``mix_source, rate, steps``.

    Sizes are characters over all documents. ``weights`` (``source, weight``,
    one row per source) need not sum to one; a source missing there gets none.
    """
    sizes = docs.groupBy(F.col("source").alias("mix_source")).agg(
        F.sum(F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1))).cast("double").alias("chars")
    )
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("chars", F.lit(temperature)))
    else:
        given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))
        weighed = sizes.join(given, F.col("mix_source").eqNullSafe(F.col("_source")), "left").drop("_source")
    weighed = weighed.fillna(0.0, ["weight"])
    total = weighed.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    rates = weighed.join(F.broadcast(total)).select(  # one row
        "mix_source", F.expr("try_divide(weight * all_chars, all_weight * chars)").alias("rate")
    )
    return rates.mapInPandas(_with_steps, "mix_source string, rate double, steps array<double>")


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, temperature: float = TEMPERATURE, seed: int = SEED
) -> DataFrame:
    """Repeat each document so that sources reach their target weights.

    The number of copies inverts the Poisson distribution of the source's mean
    rate at a point hashed from the seed and ``doc_id``, so it is the same in
    every run. Copies are spread over all partitions in hashed order. Returns
    the columns of ``docs``; a missing source is a source of its own, repeated
    rows draw alike, and the expected corpus size stays as it was.
    """
    # Written first, the rates have a known size: Spark broadcasts a few sources and never shuffles the texts by them.
    rates = stored(source_rates(docs, weights, temperature), "mixing").select(F.col("mix_source").alias("_mix_source"), F.col("steps").alias("_mix_steps"))
    # 53 hashed bits make a double in [0, 1).
    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / F.lit(float(2**53))
    drawn = docs.join(rates, F.col("source").eqNullSafe(F.col("_mix_source"))).withColumn("_mix_point", point)
    copies = F.expr("size(filter(_mix_steps, s -> s <= _mix_point))")
    repeated = (
        drawn.withColumn("_mix_n", copies)
        .where("_mix_n > 0")
        .select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.sequence(F.lit(1), "_mix_n")).alias("_mix_copy"))
        .withColumn("_mix_order", F.xxhash64(F.lit(seed + 1), "doc_id", "_mix_copy"))
    )
    return repeated.repartition("_mix_order").sortWithinPartitions("_mix_order").drop("_mix_order", "_mix_copy")


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder, mixed with the standard weights."""
    return mix_sources(read(spark, data_dir, "documents"))
