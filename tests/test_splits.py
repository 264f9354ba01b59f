"""Splits within users and by time: their laws, SQL and small cases by hand."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from encore.operators import splits as sp
from encore.plans import evaluation, modeling
from encore.plans.oracles import sql_text
from tests.conftest import assert_same_rows, duck_for
from tests.fixtures import write_folder


@pytest.mark.parametrize("job", ["split_plays_stratified", "split_plays_by_time"])
def test_splits_equal_their_sql(spark, any_dir, job):
    assert_same_rows(getattr(evaluation, job)(spark, any_dir), duck_for(any_dir), sql_text(job))


def test_stratified_split_gives_every_user_its_parts(spark):
    sizes = {1: 1, 2: 2, 3: 3, 4: 10, 5: 4000}
    plays = [(u, a, k) for u, m in sizes.items() for a in range(m) for k in range(1 + a % 2)]
    df = spark.createDataFrame(plays, "user_id long, artist_id long, play_count long")
    whole = sorted(map(tuple, sp.assign_split_stratified(df).collect()))
    # Cutting the busy user into ranges changes nothing.
    assert sorted(map(tuple, sp.assign_split_stratified(df.repartition(7), bucket_rows=200).collect())) == whole
    assert sorted(row[1:] for row in whole) == sorted(plays)
    artists = Counter((user, split) for split, user, _ in {row[:3] for row in whole})
    assert sum(artists.values()) == sum(sizes.values())  # no pair is in two splits
    parts = {u: tuple(artists[u, s] for s in ("train", "validation", "test")) for u in sizes}
    assert parts == {1: (0, 1, 0), 2: (1, 1, 0), 3: (1, 1, 1), 4: (4, 4, 2), 5: (1600, 1600, 800)}


def at(day, hour=12):
    return datetime(2026, 12, day, tzinfo=timezone.utc) + timedelta(hours=hour)


def test_time_split_with_a_busy_day_and_a_late_row(spark):
    rows = [(1, 1, at(1))] * 2 + [(1, 2, at(2, 0))] * 70 + [(2, 1, at(3))] * 20 + [(2, 2, at(30, 23.99))] * 8
    df = spark.createDataFrame(rows, "user_id long, artist_id long, played_at timestamp")
    got = {(r.split, r.user_id, r.artist_id): r.play_count for r in sp.assign_split_by_time(df.repartition(3)).collect()}
    assert got == {("train", 1, 1): 2, ("train", 1, 2): 70, ("validation", 2, 1): 20, ("test", 2, 2): 8}
    assert sp.assign_split_by_time(df.where("false")).collect() == []


def submitted(rows):
    return [(k, user, artist, None, None, when, when, None) for k, (user, artist, when) in enumerate(rows)]


def test_backtest_scores_only_new_artists(spark, tmp_path):
    # In training everyone plays 1 most, then 2, 3 and 4; artist 9 is never trained on.
    train = [(u, a, at(1)) for a, users in {1: range(1, 9), 2: range(1, 7), 3: range(1, 5), 4: range(1, 3)}.items() for u in users]
    later = [(7, 1), (7, 2), (7, 2), (7, 9), (3, 1), (3, 4), (8, 3), (99, 1)]
    rows = train + [(u, a, at(5)) for u, a in later] * 2 + [(8, 2, at(9))] * 6
    folder = write_folder(str(tmp_path), {"submissions": submitted(rows), "artist_catalog": [(a, f"artist {a}") for a in range(10)]})
    got = {(r.model, r.heldout): (r.n_users, r.score) for r in modeling.backtest_by_time(spark, folder, rank=2).collect()}
    assert set(got) == {(m, h) for m in ("als", "popularity") for h in ("validation", "test")}
    # User 7 finds 2 but not 9 in two places, user 3 finds 4, user 8 is offered 2 before 3.
    assert got["popularity", "validation"] == (3, pytest.approx((0.5 + 1 + 0) / 3))
    assert got["popularity", "test"] == (1, 1.0)
    assert got["als", "validation"][0] == 3 and got["als", "test"][0] == 1
    empty = write_folder(str(tmp_path / "empty"), {})
    assert {(r.n_users, r.score) for r in modeling.backtest_by_time(spark, empty).collect()} == {(0, None)}
