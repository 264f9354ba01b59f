"""Fitted-model jobs: shapes and laws, folding in, explanations, comparisons and resuming."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators import als as A
from encore.operators import bootstrap
from encore.operators import evaluation as ev
from encore.operators.fold_in import explain, fold_in
from encore.operators.recommend import recommend
from encore.plans import loading, modeling, streams
from encore.plans.evaluation import prepare
from tests.fixtures import write_folder


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Made-up plays in four groups; user 500 plays everything, 900 and 901 only submitted."""
    when = datetime(2026, 12, 3, tzinfo=timezone.utc)
    plays = [(u, a, 1 + (u + a) % 9) for u in range(60) for a in range(80) if u % 4 == a % 4]
    plays += [(500, a, 2) for a in range(80)] + [(0, 0, 5), (0, 4, None), (1, 1, 0), (600, 999, 1)]
    subs = [(k, u, a, None, None, when, when, None) for k, (u, a) in enumerate([(900, 1), (900, 5), (900, 5), (901, 12345), (2, 6), (None, 3)])]
    tables = {
        "artist_plays": plays,
        "artist_catalog": [(a, f"artist {a}") for a in range(0, 80)],
        "artist_aliases": [(200, 4)],
        "submissions": subs * 2,
        "recommendation_requests": [(3,), (3,), (500,), (77777,), (8,)],
    }
    return write_folder(str(tmp_path_factory.mktemp("planted")), tables)


@pytest.fixture(scope="module")
def fitted(spark, planted):
    p = prepare(spark, planted)
    model = A.train_als(p.train)
    factors = {r.id: np.array(r.features, np.float64) for r in A.item_factors(model).collect()}
    return p, model, factors


def positions(rows):
    """Positions run from 0 without gaps and scores never rise."""
    lists = {}
    for r in rows:
        lists.setdefault(r.user_id, []).append((r.position, r.score))
    for found in lists.values():
        found.sort()
        assert [p for p, _ in found] == list(range(len(found)))
        assert all(a >= b for (_, a), (_, b) in zip(found, found[1:]))
    return lists


def test_training_returns_a_factor_per_trained_id(spark, planted, fitted):
    rows = modeling.train_implicit_als(spark, planted).collect()
    train = fitted[0].train.collect()
    assert Counter(r.side for r in rows) == {"user": len({r.user_id for r in train}), "artist": len({r.artist_id for r in train})}
    assert {(r.side, r.id) for r in rows} == {("user", r.user_id) for r in train} | {("artist", r.artist_id) for r in train}
    assert all(len(r.features) == 10 and all(map(math.isfinite, r.features)) for r in rows)


def test_scored_pairs_are_the_warm_validation_pairs(spark, planted, fitted):
    train, validation = fitted[0].train.collect(), fitted[0].validation.collect()
    users, artists = {r.user_id for r in train}, {r.artist_id for r in train}
    rows = modeling.als_score_pairs(spark, planted).collect()
    want = {(r.user_id, r.artist_id) for r in validation if r.user_id in users and r.artist_id in artists}
    assert sorted((r.user_id, r.artist_id) for r in rows) == sorted(want)
    assert all(math.isfinite(r.score) for r in rows)


def test_batch_and_requested_recommendations_are_new_to_the_user(spark, planted, fitted):
    p, _, factors = fitted
    played = {(r.user_id, r.artist_id) for r in p.plays.collect()}
    trained = {r.user_id for r in p.train.collect()}
    rows = modeling.batch_recommendations(spark, planted).collect()
    left = {u: sum((u, a) not in played for a in factors) for u in trained}
    assert {u: len(x) for u, x in positions(rows).items()} == {u: min(5, n) for u, n in left.items() if n}
    assert not played & {(r.user_id, r.artist_id) for r in rows}
    asked = modeling.recommend_for_users(spark, planted)
    assert asked.columns == ["user_id", "position", "artist_id", "score", "name_id", "artist_name"]
    asked = asked.collect()
    assert set(positions(asked)) == {u for u in (3, 8, 500) if left[u]}
    assert all(r.artist_name == (f"artist {r.artist_id}" if r.artist_id < 80 else None) for r in asked)


def solve(plays, factors, reg=0.01, alpha=0.01):
    """The factor of one user, from its definition."""
    y = np.stack(list(factors.values()))
    left, right, n = y.T @ y, np.zeros(y.shape[1]), 0
    for artist, count in plays:
        if artist in factors:
            left += alpha * count * np.outer(factors[artist], factors[artist])
            if count > 0:
                right, n = right + (1 + alpha * count) * factors[artist], n + 1
    return np.linalg.solve(left + reg * n * np.eye(len(right)), right)


def test_folding_in_gives_trained_users_their_factors(fitted):
    p, model, factors = fitted
    plays = {}
    for r in p.train.collect():
        plays.setdefault(r.user_id, []).append((r.artist_id, r.play_count))
    trained = {r.id: r.features for r in A.user_factors(model).collect()}
    folded = {r.id: r.features for r in fold_in(p.train, A.item_factors(model)).collect()}
    for user, x in folded.items():
        assert x == pytest.approx(solve(plays[user], factors), abs=1e-9)
        assert x == pytest.approx(trained[user], abs=1e-3)


def test_recommendations_from_submissions(spark, planted, fitted):
    factors = fitted[2]
    rows = modeling.recommend_from_submissions(spark, planted).collect()
    assert set(positions(rows)) == {900, 2}
    x = solve([(1, 1), (5, 2)], factors)
    want = sorted((-float(x @ y), a) for a, y in factors.items() if a not in (1, 5))[:5]
    got = sorted((r.position, r.artist_id, r.score, r.n_artists) for r in rows if r.user_id == 900)
    assert [r[1] for r in got] == [a for _, a in want] and {r[3] for r in got} == {2}
    assert [r[2] for r in got] == pytest.approx([-s for s, _ in want], abs=1e-6)


def test_reasons_add_up_to_the_score(spark, planted, fitted):
    p, model, _ = fitted
    items = A.item_factors(model)
    recs = recommend(A.user_factors(model), items, n=5, exclude=ev.pairs_of(p.plays)).checkpoint()
    totals = explain(recs, p.train, items, n=10**6).groupBy("user_id", "position", "score").agg(F.sum("contribution").alias("total")).collect()
    assert len(totals) == recs.count()
    assert all(abs(r.total - r.score) < 1e-3 for r in totals)
    rows = modeling.explain_recommendations(spark, planted).collect()
    assert Counter(r.reason for r in rows).keys() == {0, 1, 2}
    assert {(r.user_id, r.reason_id) for r in rows} <= {(r.user_id, r.artist_id) for r in p.train.collect()}


def test_bootstrap_interval_covers_a_planted_difference(spark):
    rng = np.random.default_rng(3)
    noise = rng.normal(0, 0.2, 3000)
    rows = [(k, u, float(noise[u] - noise.mean() + shift)) for k, shift in ((0, 0.0), (1, 0.02)) for u in range(3000)]
    df = spark.createDataFrame(rows, "pair int, user_id long, difference double")
    got = bootstrap.mean_differences(df.repartition(3), ["pair"]).collect()
    assert sorted(got) == sorted(bootstrap.mean_differences(df.repartition(8), ["pair"]).collect())
    by_pair = {r.pair: r for r in got}
    spread = 1.96 * noise.std() / 3000**0.5
    for k, shift in ((0, 0.0), (1, 0.02)):
        r = by_pair[k]
        assert r.n_users == 3000 and r.difference == pytest.approx(shift, abs=1e-8)
        assert (r.low, r.high) == pytest.approx((shift - spread, shift + spread), abs=0.15 * spread)
    assert not by_pair[0].significant and by_pair[1].significant


def test_compared_ranks(spark, planted):
    rows = modeling.compare_ranks(spark, planted).collect()
    assert sorted((r.rank_a, r.rank_b) for r in rows) == [(2, 10), (2, 20), (10, 20)]
    assert all(r.low <= r.difference <= r.high for r in rows)


def test_jobs_resume_while_their_input_stays(spark, tmp_path):
    lines = [("plays-1.txt", 1, "1 2 3")]
    folder = write_folder(str(tmp_path), {"artist_plays": [(1, 2, 1), (5, 6, 7)], "play_dump_lines": lines})
    first = loading.refresh_play_counts(spark, folder)
    again = loading.refresh_play_counts(spark, folder)
    assert first.inputFiles() == again.inputFiles()
    assert sorted(map(tuple, again.collect())) == [(1, 2, 3), (5, 6, 7)]
    assert streams.user_stats_stream(spark, folder).count() == streams.user_stats_stream(spark, folder).count() == 2
    write_folder(str(tmp_path), {"artist_plays": [(1, 2, 1)], "play_dump_lines": lines})
    assert sorted(map(tuple, loading.refresh_play_counts(spark, folder).collect())) == [(1, 2, 3)]
    assert [tuple(r)[:2] for r in streams.user_stats_stream(spark, folder).collect()] == [(1, 1)]
