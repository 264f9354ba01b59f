"""ALS on planted clusters, the resumable selection job and model shapes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from encore.operators import als as A
from encore.operators import evaluation as ev
from encore.plans import modeling
from encore.plans.evaluation import prepare
from tests.fixtures import write_folder


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Users 0-199 and artists 0-199; a user plays the artists of its residue mod 4."""
    plays = [
        (u, a, 1 + (u + a) % 20) for u in range(200) for a in range(200) if u % 4 == a % 4
    ]
    catalog = [(a, f"artist {a}") for a in range(200)]
    return write_folder(str(tmp_path_factory.mktemp("planted")), {"artist_plays": plays, "artist_catalog": catalog})


def test_als_finds_planted_clusters(spark, planted):
    p = prepare(spark, planted, persist=True)
    scores = {}
    for rank in (2, 10):
        model = A.train_als(p.train, rank=rank, blocks=4)
        scores[rank] = modeling.model_score(p.train, p.validation, p.data.catalog, model)["score"]
    users = p.train.select("user_id").distinct()
    uf, itf = ev.popularity_factors(p.train, users)
    popularity = ev.evaluate(p.train, p.validation, p.data.catalog, uf, itf).first()["score"]
    assert scores[10] > 0.55
    assert scores[10] > scores[2]
    assert popularity < scores[10]


def test_factor_table_shape(spark, planted):
    p = prepare(spark, planted)
    model = A.train_als(p.train, rank=3, blocks=2)
    table = A.factor_table(model)
    rows = table.collect()
    assert {r["side"] for r in rows} == {"user", "artist"}
    assert all(len(r["features"]) == 3 and all(math.isfinite(x) for x in r["features"]) for r in rows)
    n_users = p.train.select("user_id").distinct().count()
    assert table.where("side = 'user'").count() == n_users


def test_large_ids_fail_instead_of_truncating(spark):
    df = spark.createDataFrame([(2**31, 1, 1)], "user_id bigint, artist_id bigint, play_count bigint")
    with pytest.raises(Exception, match="32 bits"):
        A.als_input(df).collect()


def test_selection_resumes_without_refitting(spark, planted, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    first = modeling.ModelSelection(spark, planted, state, ranks=(2,), blocks=2)
    first.sweep()
    fits = []
    real = A.train_als

    def counting(train, rank=10, **kw):
        fits.append(rank)
        return real(train, rank=rank, **kw)

    monkeypatch.setattr(A, "train_als", counting)
    result = modeling.ModelSelection(spark, planted, state, ranks=(2, 4), blocks=2).run()
    assert fits == [4]
    rows = {r["rank"]: r for r in result.collect()}
    assert set(rows) == {2, 4}
    assert sum(r["is_best"] for r in rows.values()) == 1
    best = [r for r in rows.values() if r["is_best"]][0]
    assert best["test_score"] is not None
    assert 0.0 <= best["validation_score"] <= 1.0
    # A second run finds everything and fits nothing.
    modeling.ModelSelection(spark, planted, state, ranks=(2, 4), blocks=2).run().collect()
    assert fits == [4]


def test_recommendation_report_from_saved_model(spark, planted, tmp_path):
    state = str(tmp_path / "state")
    lines = modeling.als_recommendation_report(spark, planted, state).orderBy("position").collect()
    assert [r["position"] for r in lines] == [0, 1, 2, 3, 4]
    assert all(r["line"].startswith(f"Artist {r['position']}: artist ") for r in lines)
    named = modeling.als_recommend_named(spark, planted, state).orderBy("position").collect()
    # The heaviest listener of the planted data, and artists of its cluster.
    heaviest = max(range(200), key=lambda u: (sum(1 + (u + a) % 20 for a in range(200) if a % 4 == u % 4), -u))
    assert {r["user_id"] for r in named} == {heaviest}
    assert all(r["artist_id"] % 4 == heaviest % 4 for r in named)


def test_end_to_end_resumes_without_refitting(spark, planted, tmp_path, monkeypatch):
    from encore.plans import reports

    state = str(tmp_path / "state")
    first = {(r["section"], r["position"]): r["line"] for r in reports.recommender_end_to_end(spark, planted, state).collect()}
    assert {s for s, _ in first} == {"top_listeners", "split_sizes", "rank_sweep", "best_model_test", "recommendations"}
    fits = []
    monkeypatch.setattr(A, "train_als", lambda *a, **k: fits.append(1))
    again = {(r["section"], r["position"]): r["line"] for r in reports.recommender_end_to_end(spark, planted, state).collect()}
    assert fits == []
    assert again == first


def test_recommend_for_users_subset_and_exclusion(spark, planted):
    from encore.operators.recommend import recommend_for_users

    p = prepare(spark, planted)
    model = A.train_als(p.train, rank=4, blocks=2)
    users = spark.createDataFrame([(3,), (8,), (123456,)], "user_id bigint")
    played = ev.pairs_of(p.plays)
    recs = recommend_for_users(model, users, n=3, exclude=played).collect()
    assert {r["user_id"] for r in recs} == {3, 8}
    seen = {(r["user_id"], r["artist_id"]) for r in played.where("user_id in (3, 8)").collect()}
    assert not seen & {(r["user_id"], r["artist_id"]) for r in recs}
    for u in (3, 8):
        scores = [r["score"] for r in sorted((r for r in recs if r["user_id"] == u), key=lambda r: r["position"])]
        assert len(scores) == 3 and scores == sorted(scores, reverse=True)
