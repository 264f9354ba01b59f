"""Approximate aggregates for cheap counts at scale, with exact fallbacks.

Each operator states its error bound and is built so that the bound holds:
sketches where they are accurate enough, exact counting for the small part
of the answer where a sketch could miss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.aliases import canonicalize
from encore.operators.submissions import distinct_submissions


def approx_listeners(canon_plays: DataFrame, rsd: float = 0.01, exact_below: int = 200, sketch_from: int = 10_000) -> DataFrame:
    """Estimated distinct listeners per artist, exact for all but very popular ones.

    Only artists with ``sketch_from`` play rows or more get a HyperLogLog++ sketch
    (relative error ``rsd``), since a sketch costs more than counting few rows.
    All others, and those whose estimate is below ``exact_below``, are counted.
    """
    # At most (play rows / sketch_from) artists.
    large = canon_plays.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= sketch_from).select("artist_id")
    sketched = canon_plays.join(F.broadcast(large), "artist_id", "left_semi").groupBy("artist_id")
    sketched = sketched.agg(F.approx_count_distinct("user_id", rsd).alias("listeners")).where(F.col("listeners") >= exact_below)
    counted = canon_plays.join(F.broadcast(sketched.select("artist_id")), "artist_id", "left_anti")
    return counted.groupBy("artist_id").agg(F.countDistinct("user_id").alias("listeners")).unionByName(sketched)


def approx_total_quantiles(plays: DataFrame, probs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 100_000) -> DataFrame:
    """Approximate percentiles of per-user total plays.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    accuracy A the rank error is at most 1/A of the users, and every value
    returned is the total of some user.
    """
    totals = (
        plays.where(F.col("play_count").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("play_count").cast("bigint").alias("total"))
    )
    q = totals.agg(F.percentile_approx("total", list(probs), accuracy).alias("q"))
    probs_col = F.array(*[F.lit(float(p)) for p in probs]).alias("p")
    return q.select(F.explode(F.arrays_zip(probs_col, F.col("q").alias("value"))).alias("z")).select(
        F.col("z.p").cast("double").alias("p"), F.col("z.value").cast("bigint").alias("value")
    )


def heavy_artists(subs: DataFrame, aliases: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Canonical artists with at least ``threshold`` of distinct submissions.

    Submissions are deduplicated once and counted per artist. Their total is
    the sum of those counts, so the shares are exact.
    """
    base = subs.where(F.col("artist_id").isNotNull()).select("submission_id", "artist_id")
    once = canonicalize(distinct_submissions(base), aliases)
    counts = once.groupBy("artist_id").agg(F.count("submission_id").alias("n"))
    total = counts.agg(F.sum("n").cast("double").alias("total"))  # one row
    return (
        counts.join(F.broadcast(total))
        .select("artist_id", F.expr("try_divide(n, total)").alias("est_share"))
        .where(F.col("est_share") >= threshold)
    )
