"""Streaming jobs over the play-count snapshot and the submission log.

Each job reads its table as a stream with an explicit schema, keeps its
aggregation state in a checkpoint folder and writes changed rows through an
exactly-once changelog sink (``ChangelogTable``). Stopping a job and
starting it again with the same folders resumes from the last committed
micro-batch: nothing is lost and nothing counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.aliases import alias_targets
from encore.operators.stats import floor_div
from encore.sources.store import ChangelogTable
from encore.sources.tables import PLAYS_SCHEMA, SUBMISSIONS_SCHEMA

USER_STATS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("total_plays", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
)
PAIR_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("plays", T.LongType()),
        T.StructField("last_played_at", T.TimestampType()),
    ]
)
DAY_PLAYS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("plays", T.LongType()),
    ]
)
DAY_LISTENERS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("listeners", T.LongType()),
    ]
)


def _canonical(stream: DataFrame, aliases: DataFrame) -> DataFrame:
    """Stream-static join mapping artist ids one hop through the aliases."""
    targets = alias_targets(aliases).withColumnRenamed("bad_id", "__bad")
    cols = [F.coalesce(F.col("good_id"), F.col("artist_id")).alias("artist_id") if c == "artist_id" else F.col(c) for c in stream.columns]
    return stream.join(targets, F.col("artist_id") == F.col("__bad"), "left").select(*cols)


def utc_day(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(CAST(floor(unix_micros({ts}) / 86400000000D) AS INT))")


def _run(df: DataFrame, sink: ChangelogTable, checkpoint: str, name: str, processing_time: str | None = None):
    """Run a streaming aggregation into its sink.

    Without ``processing_time`` the query processes everything available and
    stops (a batch-style catch-up run); with it, the query keeps running with
    that trigger interval and is returned for the caller to manage.
    """
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.foreachBatch(sink.write_batch)
    if processing_time is not None:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_stream(
    spark: SparkSession, source: tuple, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a folder that match a file-name glob.

    source: (folder, glob), e.g. (table_folder, "*.parquet") for a table
    written by Spark, or (data_folder, "submissions.parquet") for a table
    kept as one file. New matching files are picked up as they land.
    """
    folder, glob = source
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


class StreamJob:
    """Common layout: <state>/checkpoint-<part> and <state>/sink-<part>."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state = state_dir.rstrip("/")

    def sink(self, part: str, keys):
        return ChangelogTable(self.spark, f"{self.state}/sink-{part}", keys)

    def checkpoint(self, part: str) -> str:
        return f"{self.state}/checkpoint-{part}"


def start_user_stats(
    spark: SparkSession, plays_source: tuple, state_dir: str, processing_time: str | None = None, max_files: int | None = None
):
    """Start (or resume) the per-user stats stream; see ``user_stats_stream``."""
    job = StreamJob(spark, state_dir)
    stream = read_stream(spark, plays_source, PLAYS_SCHEMA, max_files)
    agg = (
        stream.where(F.col("play_count").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("play_count").cast("bigint").alias("total_plays"), F.count(F.lit(1)).alias("n_rows"))
    )
    return _run(agg, job.sink("user_stats", ["user_id"]), job.checkpoint("user_stats"), "user_stats", processing_time)


def read_user_stats(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current per-user stats of a user-stats stream."""
    stats = StreamJob(spark, state_dir).sink("user_stats", ["user_id"]).read(USER_STATS_SCHEMA)
    return stats.select("user_id", "total_plays", "n_rows", floor_div("total_plays", "n_rows").alias("mean_plays"))


def user_stats_stream(spark: SparkSession, plays_source: tuple, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Per-user totals, rows and integer mean, kept up to date from a stream."""
    start_user_stats(spark, plays_source, state_dir, None, max_files)
    return read_user_stats(spark, state_dir)


def submission_play_counts_stream(
    spark: SparkSession, submissions_source: tuple, aliases: DataFrame, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Distinct submissions and latest play time per (user, canonical artist).

    Resubmissions are dropped however late they arrive, so the state remembers
    every submission id; keep it in RocksDB. Retries under a new id count again.
    """
    start_submission_play_counts(spark, submissions_source, aliases, state_dir, None, max_files)
    return read_submission_play_counts(spark, state_dir)


def read_submission_play_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current per-pair counts of a submission-count stream."""
    return StreamJob(spark, state_dir).sink("pair_counts", ["user_id", "artist_id"]).read(PAIR_COUNTS_SCHEMA)


def start_submission_play_counts(
    spark: SparkSession,
    submissions_source: tuple,
    aliases: DataFrame,
    state_dir: str,
    processing_time: str | None = None,
    max_files: int | None = None,
):
    """Start (or resume) the per-pair submission-count stream."""
    job = StreamJob(spark, state_dir)
    stream = read_stream(spark, submissions_source, SUBMISSIONS_SCHEMA, max_files)
    once = stream.dropDuplicates(["submission_id"])
    rows = _canonical(
        once.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull()).select(
            "user_id", "artist_id", "played_at"
        ),
        aliases,
    )
    agg = rows.groupBy("user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.max("played_at").alias("last_played_at")
    )
    sink = job.sink("pair_counts", ["user_id", "artist_id"])
    return _run(agg, sink, job.checkpoint("pair_counts"), "pair_counts", processing_time)


def artist_daily_plays_stream(
    spark: SparkSession, submissions_source: tuple, aliases: DataFrame, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Daily distinct submissions and distinct listeners per canonical artist.

    The day is the UTC date the track played, so late rows update old days.
    Two streaming queries share the source: one counts submissions after
    dropping resubmissions however late they arrive, the other
    counts distinct (day, artist, user) triples. Both upsert changed days.
    """
    start_artist_daily_plays(spark, submissions_source, aliases, state_dir, None, max_files)
    return read_artist_daily_plays(spark, state_dir)


def read_artist_daily_plays(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current daily rows of an artist-daily-plays stream."""
    job = StreamJob(spark, state_dir)
    plays = job.sink("day_plays", ["day", "artist_id"]).read(DAY_PLAYS_SCHEMA)
    listeners = job.sink("day_listeners", ["day", "artist_id"]).read(DAY_LISTENERS_SCHEMA)
    return plays.join(listeners, ["day", "artist_id"], "left").select(
        "day", "artist_id", "plays", F.coalesce(F.col("listeners"), F.lit(0)).cast("bigint").alias("listeners")
    )


def start_artist_daily_plays(
    spark: SparkSession,
    submissions_source: tuple,
    aliases: DataFrame,
    state_dir: str,
    processing_time: str | None = None,
    max_files: int | None = None,
):
    """Start (or resume) both daily streams; returns the two queries."""
    job = StreamJob(spark, state_dir)

    def base():
        stream = read_stream(spark, submissions_source, SUBMISSIONS_SCHEMA, max_files)
        return stream.where(F.col("played_at").isNotNull() & F.col("artist_id").isNotNull())

    plays_src = base().dropDuplicates(["submission_id"])
    plays_rows = _canonical(plays_src.select(utc_day("played_at").alias("day"), "artist_id"), aliases)
    plays = plays_rows.groupBy("day", "artist_id").agg(F.count(F.lit(1)).alias("plays"))
    plays_sink = job.sink("day_plays", ["day", "artist_id"])
    q_plays = _run(plays, plays_sink, job.checkpoint("day_plays"), "day_plays", processing_time)

    users_rows = _canonical(
        base().where(F.col("user_id").isNotNull()).select(utc_day("played_at").alias("day"), "artist_id", "user_id"),
        aliases,
    ).dropDuplicates(["day", "artist_id", "user_id"])
    listeners = users_rows.groupBy("day", "artist_id").agg(F.count(F.lit(1)).alias("listeners"))
    listeners_sink = job.sink("day_listeners", ["day", "artist_id"])
    q_listeners = _run(listeners, listeners_sink, job.checkpoint("day_listeners"), "day_listeners", processing_time)
    return q_plays, q_listeners
