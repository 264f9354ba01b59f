"""Tables written by jobs: plain writes, existence checks and versioned tables.

A versioned table is a folder of immutable versions plus an append-only
commit log. A new version is written completely first and only then
committed by appending one small row to the log, so readers never see a
half-written version and a job stopped midway leaves the current version as
it was. Everything goes through the DataFrame reader and writer, so the
folder can live on any file system Spark can write.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a table; the folder must be new (never overwrite foreign data)."""
    df.write.mode("errorifexists").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and read it back."""
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


class VersionedTable:
    """An immutable-version table with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.log_path)
        except AnalysisException:
            return None

    def latest(self):
        """The newest committed (version, path, note) row, or None."""
        log = self.commits()
        if log is None:
            return None
        rows = log.orderBy(F.desc("version")).limit(1).collect()
        return rows[0] if rows else None

    def notes(self) -> list[str]:
        """Notes of all commits (small: one per committed write)."""
        log = self.commits()
        if log is None:
            return []
        return [r["note"] for r in log.select("note").collect() if r["note"] is not None]

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        head = self.latest()
        if head is None:
            return None
        return read_parquet(self.spark, head["path"], schema)

    def commit(self, df: DataFrame, note: str | None = None) -> DataFrame:
        """Write ``df`` as a new version, then commit it. Returns the new version."""
        head = self.latest()
        version = 0 if head is None else head["version"] + 1
        path = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        write_parquet(df, path)
        entry = self.spark.createDataFrame([(version, path, note)], COMMIT_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.log_path)
        return read_parquet(self.spark, path)


def finished(spark: SparkSession, path: str) -> bool:
    """True when a job step stored its result at ``path``."""
    return VersionedTable(spark, path).latest() is not None


def finish(df: DataFrame, path: str) -> None:
    """Store the result of a job step. A write that was stopped halfway doesn't count."""
    VersionedTable(df.sparkSession, path).commit(df)


def result(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The stored result of a finished job step."""
    return VersionedTable(spark, path).read(schema)


class ChangelogTable:
    """A keyed table kept as committed change batches, for streaming sinks.

    Each micro-batch appends only its changed rows (with its batch id) and
    then commits one log row; a replayed batch id that is already committed
    is skipped, which makes the sink exactly-once. Readers take the newest
    row per key, so a write costs the size of the change, not of the table.
    After every ``compact_every`` batches the newest rows are written as one
    table, and readers start from there.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list, compact_every: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    def _log(self, name: str) -> list:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits/{name}").collect()
        except AnalysisException:
            return []

    def _commit(self, rows: DataFrame, batch_id: int, kind: str) -> None:
        path = f"{self.root}/{kind}{batch_id:010d}-{uuid.uuid4().hex[:12]}"
        write_parquet(rows, path)
        entry = self.spark.createDataFrame([(batch_id, path, None)], COMMIT_SCHEMA)
        entry.coalesce(1).write.mode("append").json(f"{self.root}/_commits/{kind}{batch_id:010d}")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Each batch has its own log entry, so only that one is looked up.
        if not self._log(f"b{batch_id:010d}"):
            self._commit(batch.withColumn("__batch", F.lit(batch_id).cast("bigint")), batch_id, "b")
        if (batch_id + 1) % self.compact_every == 0 and not self._log(f"c{batch_id:010d}"):
            self._commit(self._newest(batch.schema), batch_id, "c")

    def _newest(self, schema: T.StructType) -> DataFrame:
        """The newest committed row per key, with its batch id."""
        whole = max(((r["version"], r["path"]) for r in self._log("c*")), default=(-1, None))
        paths = {r["version"]: r["path"] for r in self._log("b*") if r["version"] > whole[0]}
        full = T.StructType([*schema.fields, T.StructField("__batch", T.LongType())])
        paths = [*paths.values(), *([whole[1]] if whole[1] else [])]
        if not paths:
            return self.spark.createDataFrame([], full)
        rows = self.spark.read.schema(full).parquet(*paths)
        values = [f.name for f in full.fields if f.name not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("__batch")).alias("__v"))
        return latest.select(*self.keys, "__v.*").select(full.names)

    def read(self, schema: T.StructType) -> DataFrame:
        """The newest committed row per key."""
        return self._newest(schema).drop("__batch")
