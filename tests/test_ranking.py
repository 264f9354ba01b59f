"""Exact ranking and the overlap metric on hand-made factors and brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
import pytest

from encore.operators import evaluation as ev
from encore.operators import retrieval
from encore.operators.recommend import recommend
from encore.operators.retrieval import top_k_items


@pytest.mark.parametrize("items_per_block", [16, 1000])
def test_top_k_matches_brute_force(spark, items_per_block):
    rng = np.random.default_rng(7)
    n_users, n_items = 37, 101
    U = rng.integers(-3, 4, size=(n_users, 3)).astype(float)
    V = rng.integers(-3, 4, size=(n_items, 3)).astype(float)  # small integers: many ties
    ks = rng.integers(0, 15, size=n_users)
    ex = {(u, i) for u in range(n_users) for i in range(n_items) if rng.random() < 0.2}
    users = spark.createDataFrame([(u, U[u].tolist(), int(ks[u])) for u in range(n_users)], "user_id bigint, features array<double>, k bigint")
    items = spark.createDataFrame([(i, V[i].tolist()) for i in range(n_items)], "item_id bigint, features array<double>")
    exclude = spark.createDataFrame(sorted(ex), "user_id bigint, item_id bigint")
    got = {}
    for r in top_k_items(users, items, exclude, users_per_block=8, items_per_block=items_per_block).collect():
        got.setdefault(r["user_id"], []).append((r["position"], r["item_id"], r["score"]))
    for u in range(n_users):
        cands = [(-(U[u] @ V[i]), i) for i in range(n_items) if (u, i) not in ex]
        want = [(p, i, -s) for p, (s, i) in enumerate(sorted(cands)[: ks[u]])]
        assert sorted(got.get(u, [])) == want


def test_search_skips_blocks_that_cannot_reach_a_list(spark, monkeypatch):
    """Few popular items have long factors; the blocks of the others are left out."""
    rng = np.random.default_rng(5)
    V = rng.normal(size=(4000, 6)) / np.arange(1, 4001)[:, None]
    V[3000:3100] = V[2999]  # equal rows cannot be cut
    U = rng.normal(size=(60, 6))
    U[7] = 0  # every item ties
    ks = np.where(np.arange(60) == 9, 500, 5)  # more than a block holds
    users = spark.createDataFrame([(u, U[u].tolist(), int(ks[u])) for u in range(60)], "user_id bigint, features array<double>, k bigint")
    items = spark.createDataFrame([(i, V[i].tolist()) for i in range(4000)], "item_id bigint, features array<double>")
    exclude = spark.createDataFrame([(u, i) for u in range(60) for i in range(u % 3, 90, 3)], "user_id bigint, item_id bigint")
    visits, leaders = [], retrieval._leaders

    def counted(asked, *rest):
        visits.extend((r["user_id"], r["n"]) for r in asked.select("user_id", F.size("blocks").alias("n")).collect())
        return leaders(asked, *rest)

    monkeypatch.setattr(retrieval, "_leaders", counted)
    got = {}
    for r in top_k_items(users, items, exclude, items_per_block=50).orderBy("user_id", "position").collect():
        got.setdefault(r["user_id"], []).append(r["item_id"])
    for u in range(60):
        scores = V @ U[u]
        left = [i for i in range(4000) if i >= 90 or i % 3 != u % 3]
        assert got[u] == sorted(left, key=lambda i: (-scores[i], i))[: ks[u]]
    # Of about 80 blocks; the users 7 and 9 need them all.
    assert sum(n for u, n in visits if u not in (7, 9)) < 58 * 20


def test_blocks_stay_small_when_items_grow(spark):
    """Twice the items make twice the blocks, so that a user's search does not grow with them."""
    items = spark.range(6000).select(F.col("id").alias("item_id"), F.array(F.rand(3), F.rand(4)).alias("features"))
    sizes = [r["count"] for r in retrieval._in_blocks(items, 6000, 4).groupBy("block").count().collect()]
    assert max(sizes) <= 4


def test_bounds_of_many_blocks_are_made_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(2)
    U, V = rng.normal(size=(50, 3)), rng.normal(size=(300, 3))
    users = spark.createDataFrame([(u, U[u].tolist(), 4) for u in range(50)], "user_id bigint, features array<double>, k bigint")
    items = spark.createDataFrame([(i, V[i].tolist()) for i in range(300)], "item_id bigint, features array<double>")
    bounds = retrieval._Bounds(retrieval._in_blocks(items, 300, 10))
    monkeypatch.setattr(retrieval, "CHUNK_SCORES", 7 * len(bounds.blocks))
    features = users.toPandas()["features"]
    parts = [part for (part,) in bounds.parts(features)]
    assert [len(part) for part in parts] == [7] * 7 + [1]
    assert np.allclose(np.concatenate([bounds(part) for part in parts]), bounds(features))


# Rank-1 factors: every user [1]; item 6 has no factor; item 10 is not in the catalog.
ITEM_FACTOR = {10: 11, 9: 10, 1: 9, 2: 8, 4: 7, 8: 6, 3: 5, 5: 4, 7: 4}
TRAIN = {1: [9], 2: [9], 3: [1, 9], 4: [1, 2, 3, 4, 8, 9], 5: [1, 2, 3, 4, 5, 8, 9]}
HELD = {1: [1, 3, 7, 8], 2: [1, 1], 3: [1, 6], 4: [5], 5: [2, 6, 7], 6: [1]}


@pytest.fixture(scope="module")
def hand(spark):
    def plays(d):
        return spark.createDataFrame([(u, a, 1) for u, xs in d.items() for a in xs], "user_id bigint, artist_id bigint, play_count bigint")

    catalog = spark.createDataFrame([(i, f"artist {i}") for i in range(1, 10)], "artist_id bigint, artist_name string")
    uf = spark.createDataFrame([(u, [1.0]) for u in range(1, 6)], "id bigint, features array<double>")
    itf = spark.createDataFrame([(i, [float(f)]) for i, f in ITEM_FACTOR.items()], "id bigint, features array<double>")
    return plays(TRAIN), plays(HELD), catalog, uf, itf


def test_overlap_by_hand(hand):
    train, held, catalog, uf, itf = hand
    rows = {r["user_id"]: (r["x"], r["hits"], r["overlap"]) for r in ev.user_overlap(train, held, catalog, uf, itf).collect()}
    assert rows == {1: (4, 2, 0.5), 2: (2, 1, 0.5), 3: (2, 0, 0.0), 4: (1, 1, 1.0), 5: (3, 1, 1 / 3)}


def test_score_drop_and_zero(hand):
    train, held, catalog, uf, itf = hand
    drop = ev.evaluate(train, held, catalog, uf, itf, "drop").first()
    zero = ev.evaluate(train, held, catalog, uf, itf, "zero").first()
    assert drop["n_users"] == 5 and abs(drop["score"] - 0.466667) < 1e-6
    assert zero["n_users"] == 6 and abs(zero["score"] - 0.388889) < 1e-6


def test_empty_heldout_gives_null_score(hand, spark):
    train, _, catalog, uf, itf = hand
    empty = spark.createDataFrame([], "user_id bigint, artist_id bigint, play_count bigint")
    row = ev.evaluate(train, empty, catalog, uf, itf).first()
    assert row["n_users"] == 0 and row["score"] is None


def test_top_five_without_exclusion(hand):
    _, _, _, uf, itf = hand
    recs = recommend(uf.where("id = 1"), itf, n=5).orderBy("position").collect()
    assert [r["artist_id"] for r in recs] == [10, 9, 1, 2, 4]


def test_unseen_candidates_exclude_training_pairs(hand, spark):
    train, held, catalog, _, _ = hand
    users = ev.evaluated_users(train, held).select("user_id")
    cands = spark.createDataFrame([(i,) for i in range(1, 10)], "artist_id bigint")
    got = {(r["user_id"], r["artist_id"]) for r in ev.unseen_candidates(users, cands, train, items_per_block=2, users_per_block=2).collect()}
    want = {(u, i) for u in TRAIN for i in range(1, 10) if i not in TRAIN[u]}
    assert got == want


def test_unseen_candidates_are_listed_by_many_tasks(spark):
    # Small tables come in one part.
    users = spark.range(40).coalesce(1).withColumnRenamed("id", "user_id")
    cands = spark.range(30).union(spark.range(5)).coalesce(1).withColumnRenamed("id", "artist_id")
    train = users.select("user_id", (F.col("user_id") % 30).alias("artist_id"))
    pairs = ev.unseen_candidates(users, cands, train, items_per_block=5, users_per_block=5)
    rows = pairs.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["user_id"], r["artist_id"]) for r in rows) == [(u, a) for u in range(40) for a in range(30) if a != u % 30]
    # 48 small blocks of pairs; tasks planned by the bytes of the input would be one.
    assert len({r["task"] for r in rows}) > 1


def test_popularity_shortcut_equals_full_ranking(spark, sf_dir):
    from encore.plans.evaluation import prepare

    p = prepare(spark, sf_dir, persist=True)
    users = p.train.select("user_id").distinct()
    uf, itf = ev.popularity_factors(p.train, users)
    full = {tuple(r) for r in ev.user_overlap(p.train, p.test, p.data.catalog, uf, itf).collect()}
    fast = ev.popularity_overlap(p.train, p.test, p.data.catalog, bucket=64)
    assert {tuple(r) for r in fast.collect()} == full


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(500)], "id bigint, s bigint")
    ranked = ev.global_rank(df, [F.desc("s"), F.asc("id")], n_parts=7).collect()
    want = sorted(range(500), key=lambda i: (-((i * 37) % 101), i))
    assert [r["id"] for r in sorted(ranked, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in ranked) == list(range(1, 501))


def test_popularity_plans_agree(spark, sf_dir):
    from encore.plans.evaluation import prepare

    p = prepare(spark, sf_dir, persist=True)
    held = {"validation": p.validation, "test": p.test}
    users, items = ev.popularity_factors(p.train, p.train.select("user_id").distinct())
    grid = {tuple(r) for r in ev.evaluate_many(p.train, held, p.data.catalog, users, items).collect()}
    ranked = {tuple(r) for r in ev.popularity_evaluate(p.train, held, p.data.catalog).collect()}
    assert {(h, n, round(s, 9)) for h, n, s in grid} == {(h, n, round(s, 9)) for h, n, s in ranked}


def test_hot_user_popularity_and_topk(spark):
    """A user holding a third of all rows ranks exactly on both plans."""
    import random

    rnd = random.Random(3)
    rows = [(0, a, rnd.randint(1, 9)) for a in range(0, 300, 1)]  # the hot user
    rows += [(u, rnd.randrange(300), rnd.randint(1, 9)) for u in range(1, 60) for _ in range(10)]
    plays = spark.createDataFrame(rows, "user_id bigint, artist_id bigint, play_count bigint")
    train = plays.where(F.pmod(F.col("artist_id") + F.col("user_id"), F.lit(3)) != 0)
    held = plays.where(F.pmod(F.col("artist_id") + F.col("user_id"), F.lit(3)) == 0)
    catalog = spark.createDataFrame([(a, "n") for a in range(300)], "artist_id bigint, artist_name string")
    users = train.select("user_id").distinct()
    uf, itf = ev.popularity_factors(train, users)
    full = {tuple(r) for r in ev.user_overlap(train, held, catalog, uf, itf).collect()}
    bucketed = {tuple(r) for r in ev.popularity_overlap(train, held, catalog, bucket=8).collect()}
    assert bucketed == full
    assert any(r[0] == 0 and r[1] == 100 for r in full)


def test_job_count_does_not_grow_with_users(spark):
    """Evaluation runs a fixed number of Spark jobs, however many users."""

    def jobs_for(n_users):
        rows = [(u, a, 1 + (u * a) % 5) for u in range(n_users) for a in range(12) if (u + a) % 3]
        plays = spark.createDataFrame(rows, "user_id bigint, artist_id bigint, play_count bigint")
        train = plays.where("artist_id % 2 = 0")
        held = plays.where("artist_id % 2 = 1")
        catalog = spark.createDataFrame([(a, "n") for a in range(12)], "artist_id bigint, artist_name string")
        uf = spark.createDataFrame([(u, [float(u % 3), 1.0]) for u in range(n_users)], "id bigint, features array<double>")
        itf = spark.createDataFrame([(a, [1.0, float(a)]) for a in range(12)], "id bigint, features array<double>")
        sc = spark.sparkContext
        group = f"count-{n_users}"
        sc.setJobGroup(group, group)
        try:
            ev.evaluate(train, held, catalog, uf, itf).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(group))

    counts = [jobs_for(n) for n in (6, 60, 300)]
    # Adaptive execution may add or drop a broadcast job; a per-user loop
    # would add hundreds.
    assert max(counts) - min(counts) <= 2, counts
