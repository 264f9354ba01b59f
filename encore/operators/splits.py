"""Train / validation / test splits and the per-split summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.hashing import (
    DEFAULT_SEED,
    DEFAULT_WEIGHTS,
    SPLIT_NAMES,
    pair_bucket,
    pair_hash,
    split_label,
    unit_uniform,
)

DAY_MICROS = 86_400_000_000


def assign_split(plays: DataFrame, weights=DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Label each play with its split by a hash of (seed, user, artist).

    Reproducible whatever the partitioning or row order, and all rows of one
    (user, artist) pair share a split. Output: split, user_id, artist_id,
    play_count. A narrow projection: no shuffle.
    """
    bucket = pair_bucket(seed, F.col("user_id"), F.col("artist_id"))
    # As a column of its own, the hash is computed once for all comparisons of the label.
    return plays.withColumn("bucket", bucket).select(split_label(F.col("bucket"), weights).alias("split"), "user_id", "artist_id", "play_count")


def assign_split_random(plays: DataFrame, weights=DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Label each play row independently at random, driven by the seed.

    The draw hashes the seed with the row's stable ``row_key`` (its position
    in the stored files), so repeats of a pair may land apart but the same
    input and seed always give the same assignment.
    """
    u = unit_uniform(seed, F.col("row_key"))
    total = float(sum(weights))
    label = F.lit(SPLIT_NAMES[-1])
    acc = 0.0
    bounds = []
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    for name, bound in reversed(list(zip(SPLIT_NAMES[:-1], bounds))):
        label = F.when(u < bound, F.lit(name)).otherwise(label)
    return plays.select(label.alias("split"), "user_id", "artist_id", "play_count")


def assign_split_stratified(
    plays: DataFrame, weights=DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED, bucket_rows: int = 100_000
) -> DataFrame:
    """Split each user's distinct artists by weight, so that trained users also have held-out plays.

    A user's m artists are numbered 1 to m in the order of their pair hash; artist
    r goes to the first split whose part of m exceeds r - 1/2. All rows of a pair
    share a split. Users with one artist are in validation only at 40/40/20, with
    two in train and validation, with more in all three.

    Users with more than ``bucket_rows`` rows are cut into ranges of the hash.
    Each range is numbered by itself and shifted by what lies below it, so no task
    holds all plays of a busy user. Output: split, user_id, artist_id, play_count.
    """
    h = pair_hash(seed, F.col("user_id"), F.col("artist_id"))
    rows = plays.select("user_id", "artist_id", "play_count", h.alias("h"))
    # At most (rows / bucket_rows) users, with as many ranges again.
    busy = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > bucket_rows)
    busy = busy.select("user_id", F.ceil(F.col("n") / bucket_rows).alias("ranges"))
    part = F.floor(F.col("h") * F.coalesce("ranges", F.lit(1)) / 2**32)
    rows = rows.join(F.broadcast(busy), "user_id", "left").withColumn("part", part).drop("ranges")

    cut = rows.join(F.broadcast(busy.select("user_id")), "user_id", "left_semi")
    below = Window.partitionBy("user_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = cut.select("user_id", "part", "artist_id").distinct().groupBy("user_id", "part").agg(F.count(F.lit(1)).alias("n"))
    ranges = ranges.select(
        "user_id", "part", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("user_id")).alias("all")
    )

    in_order = Window.partitionBy("user_id", "part").orderBy("h", "artist_id")
    numbered = rows.withColumn("r", F.dense_rank().over(in_order))
    numbered = numbered.withColumn("m", F.max("r").over(Window.partitionBy("user_id", "part")))
    numbered = numbered.join(F.broadcast(ranges), ["user_id", "part"], "left")
    r, m = F.col("r") + F.coalesce("before", F.lit(0)), F.coalesce("all", "m")
    label, reached, total = F.lit(SPLIT_NAMES[-1]), sum(weights), sum(weights)
    for name, weight in reversed(list(zip(SPLIT_NAMES, weights))[1:]):
        reached -= weight
        earlier = SPLIT_NAMES[SPLIT_NAMES.index(name) - 1]
        label = F.when((2 * r - 1) * total < 2 * reached * m, F.lit(earlier)).otherwise(label)
    return numbered.select(label.alias("split"), "user_id", "artist_id", "play_count")


def assign_split_by_time(submissions: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Split submitted plays by UTC day: train on earlier plays, hold out later ones.

    ``submissions`` holds one row per play with ``user_id, artist_id, played_at``.
    A split ends with the first day by whose end its part of all plays, and the
    parts before it, were played. The days come from the plays per day, so the
    plays themselves are never sorted. Output per split and pair: split, user_id,
    artist_id, play_count, last_played_at.
    """
    day = F.floor(F.unix_micros("played_at") / DAY_MICROS)
    days = submissions.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.orderBy("day"))
    # One row per day of the log.
    days = days.select("day", so_far.alias("so_far"), F.sum("n").over(Window.partitionBy()).alias("all"))
    reached, ends = 0, []
    for weight in weights[:-1]:
        reached += weight
        ends.append(F.min(F.when(F.col("so_far") * sum(weights) >= F.col("all") * reached, F.col("day"))))
    ends = days.agg(*ends).first()
    label = F.lit(SPLIT_NAMES[-1])
    for name, end in reversed(list(zip(SPLIT_NAMES, ends))):
        label = F.when(day <= F.lit(end), F.lit(name)).otherwise(label)
    return submissions.groupBy(label.alias("split"), "user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("play_count"), F.max("played_at").alias("last_played_at")
    )


def split_sizes(split_df: DataFrame) -> DataFrame:
    """Rows per split (only splits holding plays)."""
    return split_df.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))


def split_preview(split_df: DataFrame, n: int = 3) -> DataFrame:
    """The first n rows of each split in (user, artist, count) order.

    A literal per-group limit, so each task keeps n rows per split before the
    shuffle.
    """
    w = Window.partitionBy("split").orderBy("user_id", "artist_id", "play_count")
    return (
        split_df.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("split", "position", "user_id", "artist_id", "play_count")
    )


def user_histories(split_df: DataFrame) -> DataFrame:
    """Per (split, user): row count and the sorted artist ids, repeats kept."""
    return split_df.groupBy("split", "user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list("artist_id")).alias("artist_ids")
    )


def split_cold_start(split_df: DataFrame, heldout=("validation", "test")) -> DataFrame:
    """Per held-out split: users and artists without training plays.

    Distinct (split, user) and (split, artist) pairs are formed once each and
    counted with plain aggregates, instead of one aggregate with several
    distinct counts, which would copy every row once per distinct column.
    """
    train = split_df.where(F.col("split") == "train")
    train_users = train.select("user_id").distinct().withColumn("__warm", F.lit(True))
    train_artists = train.select("artist_id").distinct().withColumn("__warm", F.lit(True))
    held = split_df.where(F.col("split").isin(*heldout))
    users = (
        held.select("split", "user_id")
        .distinct()
        .join(train_users, "user_id", "left")
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("n_users"), F.count(F.when(F.col("__warm").isNull(), 1)).alias("cold_users"))
    )
    artist_rows = (
        held.groupBy("split", "artist_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(train_artists, "artist_id", "left")
    )
    artists = artist_rows.groupBy("split").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_artists"),
        F.count(F.when(F.col("__warm").isNull(), 1)).alias("cold_artists"),
        F.coalesce(F.sum(F.when(F.col("__warm").isNull(), F.col("rows"))), F.lit(0)).alias("cold_artist_rows"),
    )
    return artists.join(users, "split").select(
        "split",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_users").cast("bigint").alias("n_users"),
        F.col("cold_users").cast("bigint").alias("cold_users"),
        F.col("n_artists").cast("bigint").alias("n_artists"),
        F.col("cold_artists").cast("bigint").alias("cold_artists"),
        F.col("cold_artist_rows").cast("bigint").alias("cold_artist_rows"),
    )


def split_part(split_df: DataFrame, name: str) -> DataFrame:
    """The rows of one split, without the label."""
    return split_df.where(F.col("split") == name).drop("split")
