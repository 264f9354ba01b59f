"""Artist catalog operators: display names, conflicts, variants, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.names import normalized_name
from encore.session import ensure_workers_can_import


def display_names(catalog: DataFrame) -> DataFrame:
    """One name per catalog id: (artist_id, artist_name, n_rows).

    The name is the largest non-NULL name by code point (Spark compares
    strings by UTF-8 bytes, which is code-point order), kept exactly.
    """
    return catalog.groupBy("artist_id").agg(
        F.max("artist_name").alias("artist_name"), F.count(F.lit(1)).alias("n_rows")
    )


def artist_names(catalog: DataFrame) -> DataFrame:
    """(artist_id, artist_name) lookup with one row per catalog id."""
    return catalog.groupBy("artist_id").agg(F.max("artist_name").alias("artist_name"))


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Ids listed two or more times, with their distinct exact names."""
    return (
        catalog.groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("artist_name")).alias("names"),
            F.bool_or(F.col("artist_name").isNull()).alias("has_null"),
        )
        .where(F.col("n_rows") >= 2)
        .select("artist_id", "n_rows", F.size("names").cast("bigint").alias("n_names"), "names", "has_null")
    )


def name_variant_groups(catalog: DataFrame) -> DataFrame:
    """Normalized names held by two or more ids, as alias candidates.

    Names are normalized once per distinct (id, name) pair, then grouped by
    the normalized form.
    """
    ensure_workers_can_import(catalog.sparkSession)
    pairs = catalog.where(F.col("artist_name").isNotNull()).select("artist_id", "artist_name").distinct()
    normed = pairs.select("artist_id", normalized_name(F.col("artist_name"), move_article=True).alias("norm_name"))
    return (
        normed.where(F.col("norm_name") != "")
        .groupBy("norm_name")
        .agg(F.array_sort(F.collect_set("artist_id")).alias("artist_ids"))
        .select("norm_name", "artist_ids", F.size("artist_ids").cast("bigint").alias("n_ids"))
        .where(F.col("n_ids") >= 2)
    )


def uncatalogued_artists(canon_plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played canonical ids with no catalog row, with listeners and plays.

    Plays are summed per artist before the catalog is looked up, so a popular
    artist is one row in that join.
    """
    ids = catalog.select("artist_id").distinct()
    per_artist = canon_plays.groupBy("artist_id").agg(
        F.countDistinct("user_id").alias("listeners"),
        F.sum("play_count").cast("bigint").alias("total_plays"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return per_artist.join(ids, "artist_id", "left_anti")


def catalog_coverage(canon_plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row: how many plays, by rows and by count, have a named artist.

    Joins one row per played artist to the catalog.
    """
    per_artist = canon_plays.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("play_count").alias("plays")
    )
    named = F.col("artist_name").isNotNull() & (F.col("artist_name") != "")
    total = per_artist.join(artist_names(catalog), "artist_id", "left").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(named, F.col("rows"))), F.lit(0)).alias("n_named"),
        F.sum("plays").cast("bigint").alias("total_plays"),
        F.sum(F.when(named, F.col("plays"))).cast("bigint").alias("named_plays"),
    )
    some = F.col("n_rows") > 0
    return total.select(
        "n_rows",
        "n_named",
        "total_plays",
        F.coalesce("named_plays", F.when(some, F.lit(0).cast("bigint"))).alias("named_plays"),
        F.when(some, F.col("n_named") / F.col("n_rows")).alias("named_share"),
    )
