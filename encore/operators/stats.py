"""Profiling operators over play rows: users, artists, repeats and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_play_stats(plays: DataFrame) -> DataFrame:
    """Per user: total plays, counted rows and the integer (floor) mean.

    Rows with a NULL count are ignored and repeats count each time. One hash
    aggregation with a map-side partial step, so a very busy user costs one
    partial row per map task before the shuffle.
    """
    return (
        plays.where(F.col("play_count").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("play_count").cast("bigint").alias("total_plays"), F.count(F.lit(1)).alias("n_rows"))
        .select("user_id", "total_plays", "n_rows", floor_div("total_plays", "n_rows").alias("mean_plays"))
    )


def floor_div(num: str, den: str):
    """Integer division rounded down (Spark's ``div`` truncates toward zero)."""
    q = F.expr(f"{num} div {den}")
    fix = (F.col(num) % F.col(den) != 0) & ((F.col(num) < 0) != (F.col(den) < 0))
    return F.when(fix, q - 1).otherwise(q).cast("bigint")


def top_listeners(plays: DataFrame, n: int = 3) -> DataFrame:
    """The n users with the largest totals, ties to the lower id; rank 1..n.

    ``orderBy(...).limit(n)`` plans as a map-side top-n (TakeOrderedAndProject),
    so only n rows per task reach the final merge.
    """
    top = user_play_stats(plays).orderBy(F.desc("total_plays"), F.asc("user_id")).limit(n)
    w = Window.orderBy(F.desc("total_plays"), F.asc("user_id"))
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "total_plays", "n_rows", "mean_plays")


def heaviest_listener(plays: DataFrame) -> DataFrame:
    """One row (user_id) for the user with the largest total, ties to lower id."""
    return (
        plays.where(F.col("play_count").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("play_count").alias("total_plays"))
        .orderBy(F.desc("total_plays"), F.asc("user_id"))
        .limit(1)
        .select("user_id")
    )


def merge_repeated_pairs(canon_plays: DataFrame) -> DataFrame:
    """One row per (user, canonical artist) with summed counts and rows merged."""
    return canon_plays.groupBy("user_id", "artist_id").agg(
        F.sum("play_count").cast("bigint").alias("play_count"), F.count(F.lit(1)).alias("n_rows")
    )


def duplicate_play_rows(plays: DataFrame) -> DataFrame:
    """Raw rows occurring more than once verbatim (NULL equal to NULL)."""
    return (
        plays.groupBy("user_id", "artist_id", "play_count")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def artist_popularity(canon_plays: DataFrame, names: DataFrame) -> DataFrame:
    """Per canonical artist: distinct listeners, total plays, rows and name.

    The distinct count plans as a two-level aggregation: (artist, user) pairs
    first, then per artist, so a hot artist is pre-aggregated before the
    shuffle on the artist id.
    """
    per_artist = canon_plays.groupBy("artist_id").agg(
        F.countDistinct("user_id").alias("listeners"),
        F.sum("play_count").cast("bigint").alias("total_plays"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return per_artist.join(names, "artist_id", "left").select(
        "artist_id", "artist_name", "listeners", "total_plays", "n_rows"
    )


def top_artists_named(canon_plays: DataFrame, names: DataFrame, n: int = 10) -> DataFrame:
    """The n artists with most listeners, then most plays, then lower id."""
    order = [F.desc("listeners"), F.desc("total_plays"), F.asc("artist_id")]
    per_artist = canon_plays.groupBy("artist_id").agg(
        F.countDistinct("user_id").alias("listeners"), F.sum("play_count").cast("bigint").alias("total_plays")
    )
    top = per_artist.orderBy(*order).limit(n).join(names, "artist_id", "left")
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "artist_id",
        "artist_name",
        "listeners",
        "total_plays",
    )


def power_of_two_band(col):
    """b with 2^b <= value < 2^(b+1), for a positive integer column."""
    return (F.length(F.bin(col)) - 1).cast("int")


def user_activity_bands(canon_plays: DataFrame) -> DataFrame:
    """Histogram of users by distinct canonical artists, in power-of-two bands."""
    per_user = canon_plays.groupBy("user_id").agg(F.countDistinct("artist_id").alias("d"))
    return (
        per_user.groupBy(power_of_two_band(F.col("d")).alias("band"))
        .agg(F.count(F.lit(1)).alias("users"))
        .select("band", F.expr("shiftleft(CAST(1 AS BIGINT), band)").alias("min_artists"), "users")
    )


def user_top_artists(canon_plays: DataFrame, names: DataFrame, n: int = 3) -> DataFrame:
    """Each user's n most played canonical artists (ties to lower id), named.

    The per-user limit is a literal, so Spark inserts a partial group limit
    before the shuffle and a busy user ships at most n rows per task.
    """
    pairs = canon_plays.groupBy("user_id", "artist_id").agg(F.sum("play_count").cast("bigint").alias("plays"))
    w = Window.partitionBy("user_id").orderBy(F.desc("plays"), F.asc("artist_id"))
    top = pairs.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return top.join(names, "artist_id", "left").select("user_id", "position", "artist_id", "plays", "artist_name")
