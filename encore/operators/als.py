"""Implicit-feedback ALS training and factor tables.

The model is Spark ML's ALS with implicit preferences: play counts are the
confidence 1 + alpha * count of the Hu-Koren-Volinsky objective, and the
count-weighted regularization of Zhou et al. is Spark's. The defaults are
the recommender's settings: 5 iterations, lambda 0.01, alpha 0.01, seed
345. ``pyspark.ml`` defaults differ (10, 0.1, 1.0), so they are always
set explicitly. Repeated (user, artist) rows are not merged: each is its own
observation.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.ints import to_int_id
from encore.session import ensure_checkpoint_dir

DEFAULT_RANK = 10
DEFAULT_SEED = 345
DEFAULT_MAX_ITER = 5
DEFAULT_REG = 0.01
DEFAULT_ALPHA = 0.01
# Blocks per side. The count changes the factors of a seeded fit, so it does not
# follow the cluster; pass a larger ``blocks`` for larger data.
DEFAULT_BLOCKS = 10


def als_input(train: DataFrame) -> DataFrame:
    """(user, item, rating) with ids narrowed to INT, failing on larger ids."""
    return train.select(
        to_int_id(F.col("user_id"), "user_id").alias("user"),
        to_int_id(F.col("artist_id"), "artist_id").alias("item"),
        F.col("play_count").cast("float").alias("rating"),
    )


def train_als(
    train: DataFrame,
    rank: int = DEFAULT_RANK,
    seed: int = DEFAULT_SEED,
    max_iter: int = DEFAULT_MAX_ITER,
    reg: float = DEFAULT_REG,
    alpha: float = DEFAULT_ALPHA,
    blocks: int = DEFAULT_BLOCKS,
) -> ALSModel:
    """Fit implicit ALS on training plays (user_id, artist_id, play_count)."""
    ensure_checkpoint_dir(train.sparkSession)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        alpha=alpha,
        implicitPrefs=True,
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        nonnegative=False,
        coldStartStrategy="drop",
        intermediateStorageLevel="MEMORY_AND_DISK",
        finalStorageLevel="MEMORY_AND_DISK",
    )
    data = als_input(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return als.fit(data)
    finally:
        data.unpersist()


def user_factors(model: ALSModel) -> DataFrame:
    """(id BIGINT, features ARRAY<FLOAT>) of the model's users."""
    return model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features")


def item_factors(model: ALSModel) -> DataFrame:
    """(id BIGINT, features ARRAY<FLOAT>) of the model's items."""
    return model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")


def factor_table(model: ALSModel) -> DataFrame:
    """Both sides in one table: (side 'user' | 'artist', id, features)."""
    return user_factors(model).select(F.lit("user").alias("side"), "id", "features").unionByName(
        item_factors(model).select(F.lit("artist").alias("side"), "id", "features")
    )
