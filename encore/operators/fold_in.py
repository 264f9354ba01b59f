"""Factors of users the model was not trained on, and reasons for recommendations.

With the item factors fixed, a user's factor in implicit ALS solves a small
system of equations built from the user's plays alone. The sums behind it are
plain aggregates, so even a user with very many plays needs no task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.factors import dot
from encore.operators.als import DEFAULT_ALPHA, DEFAULT_REG
from encore.operators.evaluation import factor_rank


def _gram(item_factors: DataFrame, rank: int) -> np.ndarray:
    """The sum of y y' over all item factors: rank x rank numbers."""
    y = [F.col("features")[i].cast("double") for i in range(rank)]
    row = item_factors.agg(*[F.sum(y[i] * y[j]) for i in range(rank) for j in range(rank)]).first()
    return np.array([x or 0.0 for x in row]).reshape(rank, rank)


def _equations(plays: DataFrame, item_factors: DataFrame, rank: int, alpha: float) -> DataFrame:
    """Per user: the play part of the matrix (lower half), the right side and the number of liked rows."""
    y = [F.col("features")[i].cast("double") for i in range(rank)]
    known = plays.join(item_factors.select(F.col("id").alias("artist_id"), "features"), "artist_id")
    liked = F.col("play_count") > 0
    extra = alpha * F.abs(F.col("play_count"))
    left = [F.sum(extra * y[i] * y[j]) for i in range(rank) for j in range(i + 1)]
    right = [F.sum(F.when(liked, (1 + extra) * y[i]).otherwise(0.0)) for i in range(rank)]
    sums = known.groupBy("user_id").agg(F.array(*left).alias("left"), F.array(*right).alias("right"), F.count(F.when(liked, 1)).alias("n_artists"))
    return sums.where("n_artists > 0")


def _matrices(left: pd.Series, n: pd.Series, gram: np.ndarray, reg: float) -> np.ndarray:
    rank = len(gram)
    whole = np.zeros((len(left), rank, rank))
    rows, columns = np.tril_indices(rank)
    whole[:, rows, columns] = np.stack(left.to_numpy())
    whole[:, columns, rows] = whole[:, rows, columns]
    return whole + gram + reg * n.to_numpy(dtype=np.float64)[:, None, None] * np.eye(rank)


def fold_in(plays: DataFrame, item_factors: DataFrame, reg: float = DEFAULT_REG, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Factors of the users of ``plays`` against fixed item factors.

    ``plays`` holds ``user_id, artist_id, play_count``; each row is an
    observation of its own, as in training. A user's factor x minimizes the
    sum over all items of (1 + alpha * count) * (p - x.y)^2, with p = 1 where
    count > 0, plus reg * n_artists * |x|^2. Users without a played artist that
    has a factor are left out. Returns ``id, features, n_artists``.
    """
    rank = factor_rank(item_factors)
    if rank is None:
        return plays.sparkSession.createDataFrame([], "id long, features array<double>, n_artists long")
    gram = _gram(item_factors, rank)

    @F.pandas_udf("array<double>")
    def solved(left: pd.Series, right: pd.Series, n: pd.Series) -> pd.Series:
        found = np.linalg.solve(_matrices(left, n, gram, reg), np.stack(right.to_numpy())[:, :, None])
        return pd.Series(list(found[:, :, 0]))

    sums = _equations(plays, item_factors, rank, alpha)
    return sums.select(F.col("user_id").alias("id"), solved("left", "right", "n_artists").alias("features"), "n_artists")


def explain(
    recs: DataFrame, plays: DataFrame, item_factors: DataFrame, n: int = 3, reg: float = DEFAULT_REG, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """The ``n`` played artists that contribute most to each recommendation.

    ``recs`` holds ``user_id, position, artist_id, score``; ``plays`` are the
    plays behind the users' factors. An artist's contribution is the score if it
    were the only liked one while everything else stays, so the contributions of
    all liked artists add up to the score. Ties go to the lower id. Adds
    ``reason`` (from 0), ``reason_id`` and ``contribution``.
    """
    rank = factor_rank(item_factors)
    gram = _gram(item_factors, rank)

    @F.pandas_udf("array<double>")
    def weighed(left: pd.Series, n: pd.Series, target: pd.Series) -> pd.Series:
        target = np.stack(target.to_numpy()).astype(np.float64)
        return pd.Series(list(np.linalg.solve(_matrices(left, n, gram, reg), target[:, :, None])[:, :, 0]))

    target = item_factors.select(F.col("id").alias("artist_id"), F.col("features").alias("target"))
    sums = _equations(plays, item_factors, rank, alpha).select("user_id", "left", "n_artists")
    asked = recs.join(target, "artist_id").join(sums, "user_id")
    asked = asked.select("user_id", "position", "artist_id", "score", weighed("left", "n_artists", "target").alias("weights"))

    liked = plays.where("play_count > 0").groupBy("user_id", F.col("artist_id").alias("id")).agg(F.sum(1 + alpha * F.col("play_count")).alias("trust"))
    liked = liked.join(item_factors, "id").select("user_id", F.col("id").alias("reason_id"), "trust", "features")
    contribution = F.col("trust") * dot(F.col("weights"), F.col("features"), rank)
    found = asked.join(liked, "user_id").select(*recs.columns, "reason_id", contribution.alias("contribution"))
    best_first = Window.partitionBy("user_id", "position").orderBy(F.desc("contribution"), "reason_id")
    found = found.withColumn("reason", F.row_number().over(best_first)).where(F.col("reason") <= n)
    return found.select(*recs.columns, (F.col("reason") - 1).cast("int").alias("reason"), "reason_id", "contribution")
