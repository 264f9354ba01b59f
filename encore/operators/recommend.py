"""Top-n recommendation from factor tables, naming and report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.aliases import alias_targets
from encore.operators.catalog import artist_names
from encore.operators.retrieval import top_k_items


def recommend(
    user_factors: DataFrame, item_factors: DataFrame, n: int = 5, exclude: DataFrame | None = None
) -> DataFrame:
    """The n best-scored items with a factor for every user with a factor.

    exclude: optional (user_id, artist_id) pairs never to recommend, such as
    everything a user has played. Ties go to the lower id; a user gets fewer
    rows when fewer items remain. Returns (user_id, position from 0,
    artist_id, score).
    """
    users = user_factors.select(F.col("id").alias("user_id"), "features", F.lit(n).cast("bigint").alias("k"))
    items = item_factors.select(F.col("id").alias("item_id"), "features")
    ex = None
    if exclude is not None:
        ex = exclude.select("user_id", F.col("artist_id").alias("item_id"))
    top = top_k_items(users, items, ex)
    return top.select("user_id", "position", F.col("item_id").alias("artist_id"), "score")


def with_names(recs: DataFrame, aliases: DataFrame, catalog: DataFrame, *kept: str) -> DataFrame:
    """Map each recommended id once through the aliases and attach its name.

    ``kept`` names further columns of ``recs`` to keep, such as the score.

    name_id is the largest alias target of the id, or the id itself; the
    name is the largest non-NULL catalog name of name_id, NULL if none.
    """
    targets = alias_targets(aliases).withColumnRenamed("bad_id", "artist_id")
    names = artist_names(catalog).withColumnRenamed("artist_id", "name_id")
    return (
        recs.join(targets, "artist_id", "left")
        .withColumn("name_id", F.coalesce(F.col("good_id"), F.col("artist_id")))
        .join(names, "name_id", "left")
        .select("user_id", "position", "artist_id", *kept, "name_id", "artist_name")
    )


def report_lines(named: DataFrame) -> DataFrame:
    """'Artist <position>: <name>' per recommendation; a missing name is empty."""
    return named.select(
        "position",
        F.format_string("Artist %d: %s", F.col("position"), F.coalesce(F.col("artist_name"), F.lit(""))).alias(
            "line"
        ),
    )


def recommend_for_users(model, users: DataFrame | None = None, n: int = 5, exclude: DataFrame | None = None) -> DataFrame:
    """Top-n recommendations from a fitted ALS model for a set of users.

    users: optional (user_id) table to restrict to (like Spark's
    ``recommendForUserSubset``); all trained users when omitted. exclude:
    optional (user_id, artist_id) pairs never to recommend. Unknown users get
    no rows. Returns (user_id, position, artist_id, score).
    """
    from encore.operators.als import item_factors, user_factors

    uf = user_factors(model)
    if users is not None:
        uf = uf.join(users.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    return recommend(uf, item_factors(model), n=n, exclude=exclude)
