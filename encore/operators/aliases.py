"""Misspelt-id handling: alias resolution, canonicalization, audits, closure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alias_targets(aliases: DataFrame) -> DataFrame:
    """One target per misspelt id: (bad_id, good_id), the largest good_id.

    Repeated keys with different targets resolve to the largest target, so a
    join with this table never multiplies rows.
    """
    return aliases.groupBy("bad_id").agg(F.max("good_id").alias("good_id"))


def canonicalize(df: DataFrame, aliases: DataFrame, id_col: str = "artist_id") -> DataFrame:
    """Replace ``id_col`` by its alias target, one hop; every row is kept.

    A target that is itself misspelt is not mapped again, and a self-map
    leaves the id unchanged. The alias side is aggregated to one row per key
    first, so the left join cannot duplicate rows; Spark broadcasts it when
    its measured size allows, otherwise it is a shuffle join that adaptive
    execution splits on hot keys.
    """
    targets = alias_targets(aliases).withColumnRenamed("bad_id", "__bad").withColumnRenamed("good_id", "__good")
    cols = [F.coalesce(F.col("__good"), F.col(id_col)).alias(id_col) if c == id_col else F.col(c) for c in df.columns]
    return df.join(targets, F.col(id_col) == F.col("__bad"), "left").select(*cols)


def canonical_plays(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Play rows with a non-NULL count and canonical artist ids, repeats kept."""
    return canonicalize(plays.where(F.col("play_count").isNotNull()), aliases)


def alias_audit(aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per misspelt id: repeats, conflicting targets, self-maps, chains, catalog hits."""
    per_key = aliases.groupBy("bad_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("good_id").alias("n_targets"),
        F.max("good_id").alias("good_id"),
    )
    keys = aliases.select(F.col("bad_id").alias("__key")).distinct()
    in_catalog = catalog.select(F.col("artist_id").alias("__cat")).distinct()
    return (
        per_key.join(keys, F.col("good_id") == F.col("__key"), "left")
        .join(in_catalog, F.col("good_id") == F.col("__cat"), "left")
        .select(
            "bad_id",
            "n_rows",
            "n_targets",
            "good_id",
            (F.col("good_id") == F.col("bad_id")).alias("is_self_map"),
            ((F.col("good_id") != F.col("bad_id")) & F.col("__key").isNotNull()).alias("is_chain"),
            F.col("__cat").isNotNull().alias("target_in_catalog"),
        )
    )


def alias_merge_impact(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per target id: the variant ids, rows, plays and users folded into it."""
    moved = (
        alias_targets(aliases)
        .where(F.col("good_id") != F.col("bad_id"))
        .withColumnRenamed("bad_id", "artist_id")
    )
    remapped = plays.join(moved, "artist_id", "inner")
    return remapped.groupBy(F.col("good_id").alias("artist_id")).agg(
        F.countDistinct("artist_id").alias("n_variants"),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("play_count"), F.lit(0)).cast("bigint").alias("plays"),
        F.countDistinct("user_id").alias("users"),
    )


def alias_closure(aliases: DataFrame) -> DataFrame:
    """Resolve alias chains to a fixed point by pointer jumping.

    Each misspelt id x has one target t(x) (its largest good_id). The walk
    from x applies t while the current id is a misspelt id with a different
    target. Pointer jumping doubles the resolved walk length per round, so a
    chain of length L needs about log2(L) rounds of one join each; each round
    ends with a checkpoint, which cuts the lineage, and one scalar count.
    A round that resolves no new id proves that every id still open lies on
    or leads into a cycle: any longer chain would have had a node exactly at
    the new distance.

    Output: (bad_id, final_id, hops, in_cycle); final_id and hops are NULL on
    cycles, a self-map has hops 0.
    """
    targets = alias_targets(aliases)
    moving = targets.where(F.col("good_id") != F.col("bad_id"))
    # state: x -> ptr, dist, done. done means ptr is a terminal id.
    state = moving.select(
        F.col("bad_id").alias("x"), F.col("good_id").alias("ptr"), F.lit(1).alias("dist")
    )
    movers = moving.select(F.col("bad_id").alias("__m"))
    state = state.join(movers, F.col("ptr") == F.col("__m"), "left").select(
        "x", "ptr", "dist", F.col("__m").isNull().alias("done")
    )
    spark = aliases.sparkSession
    from encore.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    state = state.checkpoint()
    open_count = state.where(~F.col("done")).count()
    while open_count > 0:
        nxt = state.select(
            F.col("x").alias("__y"),
            F.col("ptr").alias("__ptr"),
            F.col("dist").alias("__dist"),
            F.col("done").alias("__done"),
        )
        stepped = state.join(nxt, (~F.col("done")) & (F.col("ptr") == F.col("__y")), "left")
        state = stepped.select(
            "x",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("__ptr")).alias("ptr"),
            F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("__dist")).alias("dist"),
            F.when(F.col("done"), F.lit(True)).otherwise(F.col("__done")).alias("done"),
        )
        state = state.checkpoint()
        new_open = state.where(~F.col("done")).count()
        if new_open == open_count:
            break
        open_count = new_open
    resolved = state.select(
        F.col("x").alias("bad_id"),
        F.when(F.col("done"), F.col("ptr")).alias("final_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("hops"),
        (~F.col("done")).alias("in_cycle"),
    )
    selfs = targets.where(F.col("good_id") == F.col("bad_id")).select(
        "bad_id", F.col("bad_id").alias("final_id"), F.lit(0).cast("int").alias("hops"), F.lit(False).alias("in_cycle")
    )
    return resolved.unionByName(selfs)
