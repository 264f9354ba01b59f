"""Operator edge cases on small hand-made rows (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from encore.operators import stats as st
from encore.operators.upsert import upsert
from encore.sources.store import VersionedTable

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 12, 5, 12, 0, tzinfo=UTC)
SUB_SCHEMA = (
    "submission_id bigint, user_id bigint, artist_id bigint, artist_name string, track_title string, "
    "played_at timestamp, received_at timestamp, client string"
)


def test_upsert_replaces_every_row_of_a_key(spark):
    base = spark.createDataFrame(
        [(1, 10, 5), (1, 10, 5), (1, 10, 7), (2, 10, None), (3, 30, 1)], "user_id bigint, artist_id bigint, play_count bigint"
    )
    updates = spark.createDataFrame([(1, 10, 9), (4, 40, 2)], "user_id bigint, artist_id bigint, play_count bigint")
    got = sorted(tuple(r) for r in upsert(base, updates, ["user_id", "artist_id"]).collect())
    assert got == sorted([(1, 10, 9), (2, 10, None), (3, 30, 1), (4, 40, 2)])
    # Applying the same updates again changes nothing.
    again = upsert(upsert(base, updates, ["user_id", "artist_id"]), updates, ["user_id", "artist_id"])
    assert sorted(tuple(r) for r in again.collect()) == got


def test_uncommitted_version_is_invisible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.commit(spark.createDataFrame([(1,)], "x bigint"), "first")
    # A version written but never committed (a stopped job) is ignored.
    spark.createDataFrame([(99,)], "x bigint").write.parquet(str(tmp_path / "t" / "v00000001-orphan"))
    assert [r["x"] for r in table.read().collect()] == [1]
    table.commit(spark.createDataFrame([(2,)], "x bigint"), "second")
    assert [r["x"] for r in table.read().collect()] == [2]
    assert sorted(table.notes()) == ["first", "second"]


def test_floor_division_rounds_down(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (6, 3), (0, 5)], "a bigint, b bigint")
    assert [r[0] for r in df.select(st.floor_div("a", "b")).collect()] == [3, -4, 2, 0]


def test_activity_bands_edges(spark):
    rows = [(u, a, 1) for u, d in [(1, 1), (2, 2), (3, 3), (4, 4), (5, 7), (6, 8)] for a in range(d)]
    plays = spark.createDataFrame(rows, "user_id bigint, artist_id bigint, play_count bigint")
    got = {r["band"]: (r["min_artists"], r["users"]) for r in st.user_activity_bands(plays).collect()}
    assert got == {0: (1, 1), 1: (2, 2), 2: (4, 2), 3: (8, 1)}
