"""Candidate sets, pair scoring, per-user top-X and the overlap metric.

The metric is R-precision averaged over users. For a held-out split H and a
user u with H plays and training plays:

    x(u)       = number of H rows of u (repeats counted)
    C(u)       = scorable catalog items minus u's training items
    overlap(u) = |top x(u) of C(u) by score  ∩  distinct H items of u| / x(u)
    score      = mean of overlap(u) over users

Scores come from factor tables (id, features): the factors of a fitted ALS
model, exact integer stand-in factors, or a one-dimensional popularity score.
No step collects all users or items on the driver; the ranking is the exact
retrieval of ``encore.operators.retrieval``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir
from encore.functions.factors import dot
from encore.operators.retrieval import top_k_items

#: Blocks of users and candidates that one task pairs up on large tables, about 4 million pairs each.
CELLS_PER_TASK = 16


def pairs_of(plays: DataFrame) -> DataFrame:
    """Distinct (user_id, artist_id) pairs of play rows."""
    return plays.select("user_id", "artist_id").distinct()


def scorable_catalog_items(catalog: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Distinct catalog ids that have a factor: (item_id, features)."""
    ids = catalog.select(F.col("artist_id").alias("id")).distinct()
    return item_factors.join(ids, "id", "left_semi").select(F.col("id").alias("item_id"), "features")


def heldout_cutoffs(heldout: DataFrame) -> DataFrame:
    """(user_id, x): held-out rows per user, repeats counted."""
    return heldout.groupBy("user_id").agg(F.count(F.lit(1)).alias("x"))


def evaluated_users(train: DataFrame, heldout: DataFrame) -> DataFrame:
    """(user_id, x) for users with held-out and training plays."""
    train_users = train.select("user_id").distinct()
    return heldout_cutoffs(heldout).join(train_users, "user_id", "left_semi")


def unseen_candidates(users: DataFrame, candidate_ids: DataFrame, train: DataFrame, items_per_block: int = 8192, users_per_block: int = 512) -> DataFrame:
    """Every (user, candidate) pair with the user's training items removed.

    users: (user_id); candidate_ids: (artist_id). The output is by definition
    users x candidates in size, so the pairs are only formed at the very end:
    each user meets each block of candidates as one list, next to what it
    trained on in that block, and no pair is shuffled. The inputs are tiny beside
    the output, so the number of tasks follows the blocks and not their bytes.
    """
    n_users = users.count()
    n_items = candidate_ids.count()
    spark = users.sparkSession
    if n_users == 0 or n_items == 0:
        return spark.createDataFrame([], "user_id bigint, artist_id bigint")
    n_ib = max(1, math.ceil(n_items / items_per_block))
    n_ub = max(1, math.ceil(n_users / users_per_block))
    n_tasks = max(4 * spark.sparkContext.defaultParallelism, n_ib * n_ub // CELLS_PER_TASK)
    ib = F.pmod(F.xxhash64("artist_id"), F.lit(n_ib)).cast("int").alias("ib")
    seen = pairs_of(train).groupBy("user_id", ib).agg(F.collect_list("artist_id").alias("seen"))
    u = users.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(n_ib - 1))).alias("ib")).join(seen, ["user_id", "ib"], "left")
    u = u.withColumn("ub", F.pmod(F.xxhash64("user_id"), F.lit(n_ub)).cast("int"))
    blocks = candidate_ids.groupBy(ib).agg(F.collect_set("artist_id").alias("ids"))
    blocks = blocks.withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(n_ub - 1))))
    u, blocks = (side.repartition(n_tasks, "ub", "ib") for side in (u, blocks))
    pairs = u.join(blocks, ["ub", "ib"]).select("user_id", "seen", F.explode("ids").alias("artist_id"))
    # Most users trained on nothing or little of a block, so looking through that list is cheap.
    return pairs.where(F.col("seen").isNull() | ~F.array_contains("seen", F.col("artist_id"))).select("user_id", "artist_id")


def candidate_counts(train: DataFrame, heldout: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per evaluated user: candidates, cutoff x and distinct training artists.

    n_candidates = |scorable catalog| - |user's training artists in it|,
    computed with joins and counts rather than by listing the pairs.
    """
    users = evaluated_users(train, heldout)
    train_artist_ids = train.select(F.col("artist_id").alias("id")).distinct()
    candidates = catalog.select(F.col("artist_id").alias("id")).distinct().join(train_artist_ids, "id", "left_semi")
    n_candidates = candidates.count()
    tpairs = pairs_of(train)
    in_catalog = tpairs.join(candidates.withColumnRenamed("id", "artist_id"), "artist_id", "left_semi")
    per_user_train = tpairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_train_artists"))
    per_user_cat = in_catalog.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_seen"))
    return (
        users.join(per_user_train, "user_id", "left")
        .join(per_user_cat, "user_id", "left")
        .select(
            "user_id",
            (F.lit(n_candidates) - F.coalesce(F.col("n_seen"), F.lit(0))).cast("bigint").alias("n_candidates"),
            F.col("x").cast("bigint").alias("x"),
            F.coalesce(F.col("n_train_artists"), F.lit(0)).cast("bigint").alias("n_train_artists"),
        )
    )


def factor_rank(factors: DataFrame) -> int | None:
    """The common length of a factor table's vectors (one scalar action)."""
    row = factors.select(F.size("features").alias("r")).first()
    return None if row is None else int(row["r"])


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Dot-product score of (user_id, artist_id) pairs; pairs lacking a factor drop.

    Two equi-joins bring the factors to the pairs; the product is unrolled to
    the factor length so that it runs in generated code.
    """
    uf = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("__uf"))
    itf = item_factors.select(F.col("id").alias("artist_id"), F.col("features").alias("__if"))
    rank = factor_rank(item_factors)
    return (
        pairs.join(uf, "user_id", "inner")
        .join(itf, "artist_id", "inner")
        .select("user_id", "artist_id", dot(F.col("__uf"), F.col("__if"), rank).alias("score"))
    )


def top_x(
    cutoffs: DataFrame,
    train: DataFrame,
    catalog: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
) -> DataFrame:
    """Each user's k best unseen scorable catalog items.

    cutoffs: (user_id, k). Returns (user_id, position, artist_id, score).
    """
    users = cutoffs.join(user_factors.select(F.col("id").alias("user_id"), "features"), "user_id", "inner")
    items = scorable_catalog_items(catalog, item_factors)
    exclude = pairs_of(train).select("user_id", F.col("artist_id").alias("item_id"))
    top = top_k_items(users, items, exclude)
    return top.select("user_id", "position", F.col("item_id").alias("artist_id"), "score")


def overlap_from_top(top: DataFrame, users_x: DataFrame, heldout: DataFrame) -> DataFrame:
    """(user_id, x, hits, overlap): distinct held-out items in the top x, over x.

    ``top`` may hold more than x rows per user; only positions below x count.
    Users of ``users_x`` without hits get 0.
    """
    within = top.join(users_x.select("user_id", "x"), "user_id", "inner").where(F.col("position") < F.col("x"))
    hits = (
        within.select("user_id", "artist_id")
        .join(pairs_of(heldout), ["user_id", "artist_id"], "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return users_x.join(hits, "user_id", "left").select(
        "user_id",
        F.col("x").cast("bigint").alias("x"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
        (F.coalesce(F.col("hits"), F.lit(0)) / F.col("x")).cast("double").alias("overlap"),
    )


def user_overlap(train, heldout, catalog, user_factors, item_factors) -> DataFrame:
    """Per evaluated user: x, hits and overlap."""
    users_x = evaluated_users(train, heldout)
    top = top_x(users_x.withColumnRenamed("x", "k"), train, catalog, user_factors, item_factors)
    return overlap_from_top(top, users_x, heldout)


def evaluate_many(
    train: DataFrame,
    heldouts: dict,
    catalog: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    cold_users: str = "drop",
) -> DataFrame:
    """Score one model on several held-out splits with a single retrieval.

    All held-out splits rank the same candidates (catalog minus training
    items), so each user's list is retrieved once, to the largest cutoff
    over the splits, and every split reads its own prefix.

    cold_users: 'drop' leaves out held-out users without training plays;
    'zero' counts them with overlap 0. Returns (heldout, n_users, score),
    with a NULL score when a split has no users.
    """
    if cold_users not in ("drop", "zero"):
        raise ValueError("cold_users must be 'drop' or 'zero'")
    spark = train.sparkSession
    per_split = {name: evaluated_users(train, df) for name, df in heldouts.items()}
    needs = None
    for users_x in per_split.values():
        part = users_x.select("user_id", F.col("x").alias("k"))
        needs = part if needs is None else needs.unionByName(part)
    needs = needs.groupBy("user_id").agg(F.max("k").alias("k"))
    top = top_x(needs, train, catalog, user_factors, item_factors)
    if len(heldouts) > 1:
        # Every split reads the same ranking; without this each would rank anew.
        ensure_checkpoint_dir(spark)
        top = top.checkpoint()
    results = []
    for name, df in heldouts.items():
        overlaps = overlap_from_top(top, per_split[name], df).select("overlap")
        if cold_users == "zero":
            cold = heldout_cutoffs(df).join(train.select("user_id").distinct(), "user_id", "left_anti")
            overlaps = overlaps.unionByName(cold.select(F.lit(0.0).alias("overlap")))
        results.append(
            overlaps.agg(F.count(F.lit(1)).alias("n_users"), F.avg("overlap").alias("score")).select(
                F.lit(name).alias("heldout"), "n_users", "score"
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out if out is not None else spark.createDataFrame([], "heldout string, n_users bigint, score double")


def evaluate(train, heldout, catalog, user_factors, item_factors, cold_users: str = "drop") -> DataFrame:
    """(n_users, score) of one model on one held-out split."""
    return evaluate_many(train, {"heldout": heldout}, catalog, user_factors, item_factors, cold_users).select(
        "n_users", "score"
    )


def popularity_factors(train: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One-dimensional factors of the popularity model.

    Every user gets [1.0] and every trained artist [its total training plays],
    so a user's scores are the artists' popularity and the ranking machinery
    of factor models applies unchanged.
    """
    item_factors = train.groupBy(F.col("artist_id").alias("id")).agg(
        F.array(F.sum("play_count").cast("double")).alias("features")
    )
    user_factors = users.select(F.col("user_id").alias("id")).distinct().select("id", F.array(F.lit(1.0)).alias("features"))
    return user_factors, item_factors


def overlap_by_activity_band(train: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Mean overlap per power-of-two band of the user's training rows."""
    from encore.operators.stats import power_of_two_band

    t = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("t"))
    return (
        overlaps.join(t, "user_id", "inner")
        .groupBy(power_of_two_band(F.col("t")).alias("band"))
        .agg(F.count(F.lit(1)).alias("n_users"), F.avg("overlap").alias("score"))
    )


def global_rank(df: DataFrame, order: list, n_parts: int | None = None) -> DataFrame:
    """Add ``rank`` (1-based) in a total order, without a single-task sort.

    Rows are range-partitioned on the order and sorted within partitions, so
    a row's monotonically increasing id is (partition << 33) + its position
    in the partition. Per-partition counts (one row per partition, a bounded
    table) give each partition's offset. ``order`` must be a total order.
    """
    spark = df.sparkSession
    n = n_parts or max(2, spark.sparkContext.defaultParallelism)
    from pyspark.sql import Window

    parts = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        "__mid", F.monotonically_increasing_id()
    )
    parts = parts.withColumn("__pid", F.shiftright(F.col("__mid"), 33)).withColumn(
        "__local", F.col("__mid") - F.shiftleft(F.col("__pid"), 33) + 1
    )
    # Both uses below must see the same partitions, so they are made only once.
    ensure_checkpoint_dir(spark)
    parts = parts.checkpoint()
    counts = parts.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    return parts.join(F.broadcast(offsets), "__pid").select(
        *df.columns, (F.col("__off") + F.col("__local")).cast("bigint").alias("rank")
    )


def popularity_overlaps(train: DataFrame, heldouts: dict, catalog: DataFrame, bucket: int = 4096) -> DataFrame:
    """Per-user overlap of the popularity model on several held-out splits.

    Every user ranks the same list (catalog artists with training plays, by
    total training plays, ties to the lower id) minus its own training
    artists. With r(a) the global rank of artist a, a held-out artist h that
    the user did not train on sits at position r(h) - #{t in T(u): r(t) <
    r(h)} of the user's list, and is a hit when that is at most x(u).

    The count of training artists ranked above h is a running count per
    user, split into rank buckets of ``bucket`` ranks: per-(user, bucket)
    totals (prefix-summed per user) plus a running count inside the bucket.
    No group holds more than ``bucket`` rows or one row per bucket, so even a
    user with a third of all plays is spread over many tasks. All splits go
    through one pass, and the work grows with the play rows, not with users
    x artists. Returns (heldout, user_id, x, hits, overlap).
    """
    from pyspark.sql import Window

    ids = catalog.select("artist_id").distinct()
    pop = train.groupBy("artist_id").agg(F.sum("play_count").alias("s")).join(ids, "artist_id", "left_semi")
    ranks = global_rank(pop, [F.desc("s"), F.asc("artist_id")]).select("artist_id", "rank")
    tpairs = pairs_of(train)
    users_x = None
    h_rows = None
    for name, df in heldouts.items():
        ux = evaluated_users(train, df).select(F.lit(name).alias("heldout"), "user_id", "x")
        users_x = ux if users_x is None else users_x.unionByName(ux)
        h = pairs_of(df).select(F.lit(name).alias("heldout"), "user_id", "artist_id")
        h_rows = h if h_rows is None else h_rows.unionByName(h)
    t_rows = tpairs.join(ranks, "artist_id").select(
        F.lit(None).cast("string").alias("heldout"), "user_id", "rank", F.lit(1).alias("is_train")
    )
    h_rows = (
        h_rows.join(users_x.select("heldout", "user_id"), ["heldout", "user_id"], "left_semi")
        .join(tpairs, ["user_id", "artist_id"], "left_anti")
        .join(ranks, "artist_id")
        .select("heldout", "user_id", "rank", F.lit(0).alias("is_train"))
    )
    rows = t_rows.unionByName(h_rows).withColumn("b", F.floor((F.col("rank") - 1) / bucket))
    per_bucket = rows.groupBy("user_id", "b").agg(F.sum("is_train").alias("nb"))
    before = Window.partitionBy("user_id").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("user_id", "b", F.coalesce(F.sum("nb").over(before), F.lit(0)).alias("pre"))
    inside = Window.partitionBy("user_id", "b").orderBy("rank", F.desc("is_train")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    held = (
        rows.withColumn("within", F.coalesce(F.sum("is_train").over(inside), F.lit(0)))
        .where(F.col("is_train") == 0)
        .join(prefix, ["user_id", "b"])
        .select("heldout", "user_id", (F.col("rank") - F.col("pre") - F.col("within")).alias("position"))
    )
    hits = (
        held.join(users_x, ["heldout", "user_id"])
        .where(F.col("position") <= F.col("x"))
        .groupBy("heldout", "user_id")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return users_x.join(hits, ["heldout", "user_id"], "left").select(
        "heldout",
        "user_id",
        F.col("x").cast("bigint").alias("x"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
        (F.coalesce(F.col("hits"), F.lit(0)) / F.col("x")).cast("double").alias("overlap"),
    )


def popularity_overlap(train: DataFrame, heldout: DataFrame, catalog: DataFrame, bucket: int = 4096) -> DataFrame:
    """(user_id, x, hits, overlap) of the popularity model on one split."""
    return popularity_overlaps(train, {"heldout": heldout}, catalog, bucket).drop("heldout")


def popularity_evaluate(train: DataFrame, heldouts: dict, catalog: DataFrame) -> DataFrame:
    """(heldout, n_users, score) of the popularity model on each split.

    The work of ``popularity_overlaps`` is linear in the play rows.
    """
    per_user = popularity_overlaps(train, heldouts, catalog)
    scores = per_user.groupBy("heldout").agg(F.count(F.lit(1)).alias("n_users"), F.avg("overlap").alias("score"))
    # Splits without users still get a row, with a NULL score.
    names = train.sparkSession.createDataFrame([(n,) for n in heldouts], "heldout string")
    return names.join(scores, "heldout", "left").select(
        "heldout", F.coalesce(F.col("n_users"), F.lit(0)).cast("bigint").alias("n_users"), "score"
    )
