"""Restarts: refresh jobs, streaming jobs and exactly-once sinks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from encore.plans import loading
from encore.sources.lines import parse_play_lines
from encore.sources.store import ChangelogTable
from encore.streaming import jobs as S
from tests.fixtures import write_folder, write_table

UTC = dt.timezone.utc


# Plays, delivery lines and submissions here are made up for the tests.


def test_refresh_resumes_by_file(spark, tmp_path):
    folder = write_folder(
        str(tmp_path / "data"),
        {
            "artist_plays": [(1, 10, 5), (1, 10, 5), (1, 11, None), (2, 10, 3)],
            "play_dump_lines": [
                ("plays-20270101-001.txt", 1, "1 10 7"),
                ("plays-20270101-001.txt", 2, "3 30 1"),
                ("plays-20270101-001.txt", 3, "bad line"),
                ("plays-20270102-001.txt", 1, "1 10 9\r"),
                ("plays-20270102-001.txt", 2, "2 10 4"),
            ],
        },
    )
    state = str(tmp_path / "state")
    lines = spark.read.parquet(os.path.join(folder, "play_dump_lines.parquet"))
    base = spark.read.parquet(os.path.join(folder, "artist_plays.parquet"))
    first = loading.Refresh(spark, base, state, parse_play_lines, ["user_id", "artist_id"], ["play_count"])
    # A run that stopped after the first delivery file.
    first.apply(lines.where(F.col("file_name") == "plays-20270101-001.txt"))
    assert first.applied_files() == {"plays-20270101-001.txt"}
    # The restart applies only the second file.
    final = loading.refresh_play_counts(spark, folder, state)
    rows = sorted(tuple(r) for r in final.collect())
    assert rows == sorted([(1, 10, 9), (1, 11, None), (2, 10, 4), (3, 30, 1)])
    # Rerunning with the same lines changes nothing.
    again = loading.refresh_play_counts(spark, folder, state)
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_changelog_sink_skips_replayed_batch(spark, tmp_path):
    sink = ChangelogTable(spark, str(tmp_path / "sink"), ["k"])
    b0 = spark.createDataFrame([(1, 10), (2, 20)], "k bigint, v bigint")
    b1 = spark.createDataFrame([(1, 11)], "k bigint, v bigint")
    sink.write_batch(b0, 0)
    sink.write_batch(b1, 1)
    sink.write_batch(spark.createDataFrame([(1, 99)], "k bigint, v bigint"), 1)  # replay of batch 1
    got = sorted(tuple(r) for r in sink.read(b0.schema).collect())
    assert got == [(1, 11), (2, 20)]


def _sub(i, user, artist, played, received):
    return (i, user, artist, f"name {artist}", "t", played, received, "c")


def test_submission_stream_restart_counts_once(spark, tmp_path):
    t0 = dt.datetime(2026, 12, 1, 10, 0, tzinfo=UTC)
    h = dt.timedelta(hours=1)
    day1 = [_sub(1, 5, 100, t0, t0 + h), _sub(1, 5, 100, t0, t0 + h), _sub(2, 5, 101, t0, t0 + 2 * h)]
    day2 = [_sub(3, 5, 100, t0 + 3 * h, t0 + 30 * h), _sub(4, 6, 100, None, t0 + 31 * h), _sub(5, None, 100, t0, t0 + 32 * h)]
    src = tmp_path / "src"
    aliases_dir = write_folder(str(tmp_path / "static"), {"artist_aliases": [(101, 100)]})
    aliases = spark.read.parquet(os.path.join(aliases_dir, "artist_aliases.parquet"))
    write_table(str(src), "submissions", day1, "part-1.parquet")
    state = str(tmp_path / "state")
    S.submission_play_counts_stream(spark, (str(src), "part-*.parquet"), aliases, state)
    # A later delivery lands; the restarted query reads only the new file.
    write_table(str(src), "submissions", day2, "part-2.parquet")
    result = S.submission_play_counts_stream(spark, (str(src), "part-*.parquet"), aliases, state)
    rows = {(r["user_id"], r["artist_id"]): (r["plays"], r["last_played_at"]) for r in result.collect()}
    assert rows[(5, 100)][0] == 3
    assert rows[(6, 100)] == (1, None)
    assert len(rows) == 2


def test_user_stats_stream_restart(spark, tmp_path):
    src = tmp_path / "src"
    write_table(str(src), "artist_plays", [(1, 10, 5), (1, 11, None), (2, 10, 3)], "a.parquet")
    state = str(tmp_path / "state")
    S.user_stats_stream(spark, (str(src), "*.parquet"), state)
    write_table(str(src), "artist_plays", [(1, 12, 2), (1, 12, 2)], "b.parquet")
    rows = sorted(tuple(r) for r in S.user_stats_stream(spark, (str(src), "*.parquet"), state).collect())
    assert rows == [(1, 9, 3, 3), (2, 3, 1, 3)]


def test_daily_stream_late_row_updates_old_day(spark, tmp_path):
    t0 = dt.datetime(2026, 12, 1, 23, 30, tzinfo=UTC)
    h = dt.timedelta(hours=1)
    src = tmp_path / "src"
    static = write_folder(str(tmp_path / "static"), {"artist_aliases": []})
    aliases = spark.read.parquet(os.path.join(static, "artist_aliases.parquet"))
    write_table(str(src), "submissions", [_sub(1, 5, 100, t0, t0 + h), _sub(1, 5, 100, t0, t0 + h), _sub(2, 6, 100, t0 + h, t0 + h)], "p1.parquet")
    state = str(tmp_path / "state")
    S.artist_daily_plays_stream(spark, (str(src), "p*.parquet"), aliases, state)
    # A play from Dec 1 that arrives a week late, and one more on Dec 2.
    write_table(str(src), "submissions", [_sub(3, 7, 100, t0, t0 + 170 * h), _sub(4, 5, 100, t0 + 2 * h, t0 + 171 * h)], "p2.parquet")
    rows = {(str(r["day"]), r["artist_id"]): (r["plays"], r["listeners"]) for r in S.artist_daily_plays_stream(spark, (str(src), "p*.parquet"), aliases, state).collect()}
    assert rows == {("2026-12-01", 100): (2, 2), ("2026-12-02", 100): (2, 2)}


def test_user_stats_service_mode(spark, tmp_path):
    src = tmp_path / "src"
    write_table(str(src), "artist_plays", [(1, 10, 5), (2, 10, 3)], "a.parquet")
    state = str(tmp_path / "state")
    query = S.start_user_stats(spark, (str(src), "*.parquet"), state, processing_time="1 second")
    try:
        query.processAllAvailable()
        write_table(str(src), "artist_plays", [(1, 11, 4)], "b.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    rows = sorted(tuple(r) for r in S.read_user_stats(spark, state).collect())
    assert rows == [(1, 9, 2, 4), (2, 3, 1, 3)]
