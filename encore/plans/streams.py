"""Streaming jobs over a data folder: each call catches up with its files and resumes after a stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.sources.tables import ListeningData
from encore.streaming import jobs as S


def stream_source(spark: SparkSession, data_dir: str, table: str) -> tuple:
    """(folder, glob) of a table: its own folder when it is stored as one."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(at).isDirectory():
        return path, "*.parquet"
    return data_dir, f"{table}.parquet"


def user_stats_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-user totals from the play-count snapshot read as a stream."""
    state = state_dir or ListeningData(spark, data_dir).state_dir("user_stats_stream", "artist_plays")
    return S.user_stats_stream(spark, stream_source(spark, data_dir, "artist_plays"), state)


def submission_play_counts_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Distinct submissions per (user, canonical artist) from the stream."""
    d = ListeningData(spark, data_dir)
    state = state_dir or d.state_dir("submission_play_counts_stream", "submissions", "artist_aliases")
    return S.submission_play_counts_stream(spark, stream_source(spark, data_dir, "submissions"), d.aliases, state)


def artist_daily_plays_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily plays and listeners per canonical artist from the stream."""
    d = ListeningData(spark, data_dir)
    state = state_dir or d.state_dir("artist_daily_plays_stream", "submissions", "artist_aliases")
    return S.artist_daily_plays_stream(spark, stream_source(spark, data_dir, "submissions"), d.aliases, state)
