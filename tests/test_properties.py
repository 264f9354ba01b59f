"""Name matching, approximate answers, the random split and alias laws."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from encore.functions.names import normalize_name_text
from encore.operators import aliases as al
from encore.plans import evaluation, profiling, submissions


def norm(s, article):
    t = " ".join(unicodedata.normalize("NFKC", s).casefold().split())
    if article and t.endswith(", the"):
        t = "the " + t[: -len(", the")]
    return t


def test_normalize_examples():
    for s in ["The Velvet Moths", "velvet moths, The", "  the  VELVET moths "]:
        assert normalize_name_text(s, True) == "the velvet moths"
    assert normalize_name_text("STRASSE", False) == normalize_name_text("Straße", False)
    assert normalize_name_text("ﬁve", False) == "five"


def test_name_variant_groups_brute_force(spark, any_dir):
    cat = pd.read_parquet(os.path.join(any_dir, "artist_catalog.parquet"))
    groups = defaultdict(set)
    for aid, name in zip(cat.artist_id, cat.artist_name):
        if name is None:
            continue
        n = norm(name, True)
        if n:
            groups[n].add(int(aid))
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r["norm_name"]: r["artist_ids"] for r in profiling.name_variant_groups(spark, any_dir).collect()}
    assert got == want


def test_name_mismatches_brute_force(spark, any_dir):
    subs = pd.read_parquet(os.path.join(any_dir, "submissions.parquet")).drop_duplicates("submission_id")
    cat = pd.read_parquet(os.path.join(any_dir, "artist_catalog.parquet"))
    names = defaultdict(set)
    ids = set(int(x) for x in cat.artist_id)
    for aid, name in zip(cat.artist_id, cat.artist_name):
        if name is not None:
            names[int(aid)].add(norm(name, False))
    want = set()
    for sid, aid, name in zip(subs.submission_id, subs.artist_id, subs.artist_name):
        if pd.isna(aid) or name is None:
            continue
        if norm(name, False) not in names.get(int(aid), set()):
            want.add((int(sid), int(aid), name, int(aid) in ids))
    got = {tuple(r) for r in submissions.submission_name_mismatches(spark, any_dir).collect()}
    assert got == want


def test_approx_listeners_bounds(spark, any_dir):
    from encore.sources.tables import ListeningData

    d = ListeningData(spark, any_dir)
    exact = {
        r["artist_id"]: r["n"]
        for r in al.canonical_plays(d.plays, d.aliases).groupBy("artist_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    got = {r["artist_id"]: r["listeners"] for r in submissions.approx_artist_listeners(spark, any_dir).collect()}
    assert set(got) == set(exact)
    for a, n in exact.items():
        if n < 100:
            assert got[a] == n
        else:
            assert abs(got[a] - n) <= 0.05 * n


def test_approx_quantiles_bracket(spark, any_dir):
    plays = pd.read_parquet(os.path.join(any_dir, "artist_plays.parquet")).dropna(subset=["play_count"])
    totals = plays.groupby("user_id").play_count.sum().to_numpy()
    n = len(totals)
    for r in submissions.approx_user_total_quantiles(spark, any_dir).collect():
        at_most = (totals <= r["value"]).sum() / n
        below = (totals < r["value"]).sum() / n
        assert below - 0.001 <= r["p"] <= at_most + 0.001
        assert r["value"] in set(totals.tolist())


def test_heavy_artists_bounds(spark, any_dir):
    subs = pd.read_parquet(os.path.join(any_dir, "submissions.parquet")).dropna(subset=["artist_id"]).drop_duplicates("submission_id")
    aliases = pd.read_parquet(os.path.join(any_dir, "artist_aliases.parquet")).groupby("bad_id").good_id.max()
    canon = subs.artist_id.map(lambda a: int(aliases.get(a, a)))
    share = canon.value_counts() / len(canon)
    got = {r["artist_id"]: r["est_share"] for r in submissions.approx_heavy_artists(spark, any_dir).collect()}
    assert set(share[share >= 0.01].index) <= set(got)
    for a, s in got.items():
        assert share[a] >= 0.009 and abs(s - share[a]) <= 0.001


def test_random_split_laws(spark, any_dir):
    df = evaluation.split_plays_random(spark, any_dir)
    n = df.count()
    sizes = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    assert sum(sizes.values()) == n
    for name, p in (("train", 0.4), ("validation", 0.4), ("test", 0.2)):
        assert abs(sizes[name] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    again = evaluation.split_plays_random(spark, any_dir)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, again.repartition(3).collect()))


def test_hash_split_ignores_partitioning(spark, any_dir):
    a = evaluation.split_plays(spark, any_dir)
    b = evaluation.prepare(spark, any_dir).split
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.repartition(5).collect()))
    pairs = a.groupBy("user_id", "artist_id").agg(F.countDistinct("split").alias("n"))
    assert pairs.where("n > 1").count() == 0


def test_canonicalize_keeps_rows_and_totals(spark, any_dir):
    from encore.sources.tables import ListeningData

    d = ListeningData(spark, any_dir)
    out = al.canonicalize(d.plays, d.aliases)
    assert out.count() == d.plays.count()

    def per_user(df):
        return {tuple(r) for r in df.groupBy("user_id").agg(F.count(F.lit(1)), F.sum("play_count")).collect()}

    assert per_user(out) == per_user(d.plays)


def test_alias_closure_chains_and_cycles(spark):
    aliases = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 4), (4, 4), (10, 11), (11, 10), (12, 10), (20, 20), (30, 31), (30, 32)],
        "bad_id bigint, good_id bigint",
    )
    got = {r["bad_id"]: (r["final_id"], r["hops"], r["in_cycle"]) for r in al.alias_closure(aliases).collect()}
    assert got == {
        1: (4, 3, False),
        2: (4, 2, False),
        3: (4, 1, False),
        4: (4, 0, False),
        10: (None, None, True),
        11: (None, None, True),
        12: (None, None, True),
        20: (20, 0, False),
        30: (32, 1, False),
    }
