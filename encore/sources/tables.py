"""Explicit schemas and readers for the listening-data tables.

Every table is read with a fixed schema, so no job depends on inference and a
type drift in the files fails loudly at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.session import job_state_dir

PLAYS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("play_count", T.LongType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("artist_id", T.LongType()),
        T.StructField("artist_name", T.StringType()),
    ]
)

ALIASES_SCHEMA = T.StructType(
    [
        T.StructField("bad_id", T.LongType()),
        T.StructField("good_id", T.LongType()),
    ]
)

DUMP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_title", T.StringType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
    ]
)

SCHEMAS = {
    "artist_plays": PLAYS_SCHEMA,
    "artist_catalog": CATALOG_SCHEMA,
    "artist_aliases": ALIASES_SCHEMA,
    "play_dump_lines": DUMP_LINES_SCHEMA,
    "artist_dump_lines": DUMP_LINES_SCHEMA,
    "alias_dump_lines": DUMP_LINES_SCHEMA,
    "submissions": SUBMISSIONS_SCHEMA,
    "recommendation_requests": T.StructType([T.StructField("user_id", T.LongType())]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class ListeningData:
    """The tables of one data folder, read lazily with explicit schemas."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def state_dir(self, job: str, *tables: str) -> str:
        """Where a job over these tables resumes; a new folder once their files change."""
        return job_state_dir(self.spark, job, *[table_path(self.data_dir, t) for t in tables])

    @property
    def plays(self) -> DataFrame:
        return self.table("artist_plays")

    @property
    def catalog(self) -> DataFrame:
        return self.table("artist_catalog")

    @property
    def aliases(self) -> DataFrame:
        return self.table("artist_aliases")

    @property
    def submissions(self) -> DataFrame:
        return self.table("submissions")

    @property
    def requests(self) -> DataFrame:
        return self.table("recommendation_requests")

    @property
    def play_lines(self) -> DataFrame:
        return self.table("play_dump_lines")

    @property
    def catalog_lines(self) -> DataFrame:
        return self.table("artist_dump_lines")

    @property
    def alias_lines(self) -> DataFrame:
        return self.table("alias_dump_lines")

    def plays_with_row_key(self) -> DataFrame:
        """Play rows plus ``row_key``, a stable identity of each stored row.

        The key hashes the file name and the row's position in the file, so
        it stays the same however the scan is split into partitions.
        """
        from pyspark.sql import functions as F

        keyed = self.table("artist_plays").select(
            "user_id",
            "artist_id",
            "play_count",
            F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index")).alias("row_key"),
        )
        return keyed
