"""Find names that are equal or one edit apart, without comparing all pairs.

One edit inserts, deletes or replaces a character or swaps two neighbours. Each
name gets a few hashes such that names one edit apart share one:

* ``TWIN``: the name without its character at a place, with that place. Names
  that share it differ in that one character.
* ``TWIN``: the name with two neighbours in order, with their place. Names that
  share it differ in the order of these two.
* ``LONG`` and ``SHORT``: the name without one character, and the name itself.

All names that share a ``TWIN`` hash are near each other, and a ``SHORT`` name is
near all that share its hash as ``LONG`` ones. So it is enough to know the best
name per hash, and no pairs are formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.names import normalized_name
from encore.operators.aliases import alias_targets, canonical_plays, canonicalize
from encore.operators.catalog import artist_names
from encore.operators.evaluation import pairs_of
from encore.operators.submissions import distinct_submissions
from encore.session import ensure_checkpoint_dir, ensure_workers_can_import

TWIN, LONG, SHORT = 0, 1, 2
#: Two odd multipliers of polynomial hashes modulo 2^64; together they make 128 bits.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def neighbour_hashes(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Roles, places and hashes (two columns) of one name, in time linear in its length."""
    codes = np.frombuffer(name.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    n = len(codes)
    swaps = np.flatnonzero(codes[1:] != codes[:-1])
    low, high = np.minimum(codes[swaps], codes[swaps + 1]), np.maximum(codes[swaps], codes[swaps + 1])
    hashes = []
    for base in BASES:
        powers = np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)
        before = np.r_[np.uint64(0), np.cumsum(codes * powers[:n], dtype=np.uint64)]
        whole = before[n]
        without = before[:n] + (whole - before[1:]) * np.uint64(pow(base, -1, 2**64))
        ordered = whole + (low - codes[swaps]) * powers[swaps] + (high - codes[swaps + 1]) * powers[swaps + 1]
        hashes.append(np.concatenate([without, ordered, without, [whole]]))
    roles = np.repeat([TWIN, TWIN, LONG, SHORT], [n, len(swaps), n, 1])
    # Swaps are told from replacements by a negative place.
    places = np.concatenate([np.arange(n), -1 - swaps, np.zeros(n + 1, np.int64)])
    return roles, places, np.stack(hashes, axis=1).view(np.int64)


def _hash_rows(batches):
    for batch in batches:
        ids, counts = batch.column("artist_id").to_numpy(), batch.column("listeners").to_numpy()
        for at, name in enumerate(batch.column("name").to_pylist()):
            roles, places, hashes = neighbour_hashes(name)
            # A character repeated in a row gives the same LONG hash several times.
            rows = np.unique(np.column_stack([roles, places, hashes]), axis=0)
            own = [np.full(len(rows), x[at]) for x in (ids, counts)]
            yield pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in (*own, *rows.T)], ["artist_id", "listeners", "role", "place", "h1", "h2"])


def _best_near(hashes: DataFrame, counts: str = "true") -> DataFrame:
    """Per name the highest order (listeners, -id) among the near names where ``counts`` holds."""
    hashes = hashes.withColumn("order", F.struct("listeners", (-F.col("artist_id")).alias("minus_id")))
    # SHORT and LONG rows meet each other but not their own kind.
    same = Window.partitionBy(F.col("role") == TWIN, "place", "h1", "h2")
    best = {role: F.max(F.when(F.expr(counts) & (F.col("role") == role), F.col("order"))).over(same) for role in (TWIN, LONG, SHORT)}
    seen = F.when(F.col("role") == TWIN, best[TWIN]).when(F.col("role") == LONG, best[SHORT]).otherwise(best[LONG])
    return hashes.withColumn("seen", seen).groupBy("artist_id", "listeners").agg(F.max("seen").alias("near"))


def propose_aliases(catalog: DataFrame, aliases: DataFrame, plays: DataFrame) -> DataFrame:
    """New alias rows for artists named like a more popular one.

    Artists are the catalog ids that no alias maps to another id; those without
    a name are left out. Names are compared after normalization. More listeners
    rank higher, ties go to the lower id. A leader is an artist that no near name
    outranks. Every other artist near a leader gives one row: ``bad_id, good_id``
    (the highest such leader) and ``edits``, 0 for equal names and 1 for one edit.
    """
    ensure_checkpoint_dir(catalog.sparkSession)
    ensure_workers_can_import(catalog.sparkSession)
    moved = alias_targets(aliases).where("good_id <> bad_id").select(F.col("bad_id").alias("artist_id"))
    named = artist_names(catalog).join(moved, "artist_id", "left_anti")
    named = named.select("artist_id", normalized_name(F.col("artist_name"), move_article=True).alias("name")).where("name <> ''")
    listeners = pairs_of(canonical_plays(plays, aliases)).groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners"))
    named = named.join(listeners, "artist_id", "left").fillna(0, ["listeners"]).checkpoint()

    # Of the artists with equal names only the best can lead or be led to.
    order = F.struct("listeners", (-F.col("artist_id")).alias("minus_id"))
    heads = named.groupBy("name").agg(F.max(order).alias("head"))
    heads = heads.select("name", (-F.col("head.minus_id")).alias("artist_id"), F.col("head.listeners").alias("listeners"))
    hashes = heads.mapInArrow(_hash_rows, "artist_id long, listeners long, role long, place long, h1 long, h2 long").checkpoint()
    outranked = F.coalesce(F.col("near") > order, F.lit(False))
    leads = _best_near(hashes).select("artist_id", (~outranked).alias("leads"))
    led = _best_near(hashes.join(leads, "artist_id"), "leads").select("artist_id", (-F.col("near.minus_id")).alias("leader"))

    heads = heads.join(leads, "artist_id").join(led, "artist_id").select("name", F.col("artist_id").alias("head"), "leads", "leader")
    good = F.when(F.col("leads"), F.col("head")).otherwise(F.col("leader"))
    found = named.join(heads, "name").withColumn("good_id", good).where("good_id is not null and good_id <> artist_id")
    return found.select(F.col("artist_id").alias("bad_id"), "good_id", F.when(F.col("leads"), 0).otherwise(1).alias("edits"))


def match_by_name(subs: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """The artist of each submission without an artist id, by the name that was sent.

    A name leads to the canonical ids of all catalog rows with the same
    normalized name; ``n_matches`` counts them. Among several, the artist with
    the most submissions that did name an id is taken, ties to the lower id.
    Every distinct name is normalized once. One row per ``submission_id``.
    """
    ensure_checkpoint_dir(subs.sparkSession)
    ensure_workers_can_import(subs.sparkSession)
    nameless = distinct_submissions(subs.where("artist_id is null").select("submission_id", "user_id", "artist_name"))
    known = distinct_submissions(subs.where("artist_id is not null").select("submission_id", "artist_id"))
    plays = canonicalize(known.select("artist_id"), aliases).groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))

    listed = canonicalize(catalog.where("artist_name is not null"), aliases).select("artist_name", "artist_id").distinct()
    spellings = listed.select("artist_name").unionByName(nameless.select("artist_name").where("artist_name is not null")).distinct()
    spellings = spellings.withColumn("name", normalized_name(F.col("artist_name"), move_article=True)).where("name <> ''").checkpoint()

    choices = listed.join(spellings, "artist_name").select("name", "artist_id").distinct().join(plays, "artist_id", "left").fillna(0, ["n"])
    best = F.max_by("artist_id", F.struct("n", (-F.col("artist_id")).alias("minus_id")))
    index = choices.groupBy("name").agg(F.count(F.lit(1)).alias("n_matches"), best.alias("artist_id"))
    matches = spellings.join(index, "name").select("artist_name", "n_matches", "artist_id")
    found = nameless.join(matches, "artist_name", "left")
    return found.select("submission_id", "user_id", "artist_name", F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"), "artist_id")
