"""Delivery jobs: parse dump lines, quarantine bad ones, refresh the tables.

The refresh jobs keep the refreshed table as a versioned table (immutable
versions plus a commit log). Each commit records the delivery files it
applied, so a restart after a stop applies exactly the files not yet
committed: none is skipped and none applied twice. Pending files are applied
in one pass, the last line per key in delivery order winning, which equals
applying them one after another in date order.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.aliases import alias_targets
from encore.operators.catalog import artist_names
from encore.operators.upsert import upsert
from encore.session import new_run_dir
from encore.sources import lines as L
from encore.sources import loaders
from encore.sources.store import VersionedTable, written
from encore.sources.tables import ListeningData


def load_play_dumps(spark: SparkSession, data_dir: str, mode: str = "drop") -> DataFrame:
    """Parsed play-count lines; malformed ones go to the quarantine table."""
    d = ListeningData(spark, data_dir)
    return loaders.load_play_lines(d.play_lines, new_run_dir(spark, "load_play_dumps"), mode)


def load_catalog_dumps(spark: SparkSession, data_dir: str, mode: str = "drop") -> DataFrame:
    """Parsed catalog lines; malformed ones go to the quarantine table."""
    d = ListeningData(spark, data_dir)
    return loaders.load_catalog_lines(d.catalog_lines, new_run_dir(spark, "load_catalog_dumps"), mode)


def load_alias_dumps(spark: SparkSession, data_dir: str, mode: str = "drop") -> DataFrame:
    """One target per misspelt id from the alias lines, the last line winning."""
    d = ListeningData(spark, data_dir)
    return loaders.load_alias_lines(d.alias_lines, new_run_dir(spark, "load_alias_dumps"), mode)


def play_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed play-count lines with the first rule each breaks."""
    return L.rejects(L.parse_play_lines(ListeningData(spark, data_dir).play_lines))


def catalog_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed catalog lines with the first rule each breaks."""
    return L.rejects(L.parse_catalog_lines(ListeningData(spark, data_dir).catalog_lines))


def alias_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed alias lines with the first rule each breaks."""
    return L.rejects(L.parse_alias_lines(ListeningData(spark, data_dir).alias_lines))


def load_text_folder(spark: SparkSession, folder: str, out_dir: str | None = None, mode: str = "drop") -> DataFrame:
    """Load the text files delivered in a folder; returns plays with canonical artist ids.

    ``folder`` holds ``plays``, ``artists`` and ``aliases``, each a folder of text
    files. The loaded tables and, in mode 'drop', the malformed lines are written
    under ``out_dir``; mode 'fail' stops at any malformed line.
    """
    plays, catalog, aliases = (L.read_text_files(spark, f"{folder}/{kind}") for kind in ("plays", "artists", "aliases"))
    return loaders.load_text_deliveries(plays, catalog, aliases, out_dir or new_run_dir(spark, "load_text_folder"), mode)


def make_small_files(spark: SparkSession, data_dir: str, out_dir: str | None = None, users: int = 50) -> DataFrame:
    """Text files with all that concerns the heaviest listeners, for trials on one machine.

    Writes ``plays``, ``aliases`` and ``artists`` in the layout that
    ``load_text_folder`` reads, and returns their lines as (file, line). For these
    users they give the same canonical plays and names as the full tables.
    """
    out = out_dir or new_run_dir(spark, "make_small_files")
    lines = written(small_file_lines(ListeningData(spark, data_dir), users), f"{out}/lines")
    for kind in ("plays", "aliases", "artists"):
        own = lines.where(F.col("file") == kind)
        # The order within a file has no meaning; a number per line keeps it fixed.
        L.write_text_files(own.select(F.lit(f"{kind}.txt").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), "line"), f"{out}/{kind}")
    return lines


def small_file_lines(d: ListeningData, users: int) -> DataFrame:
    """(file, line) of the text files of the ``users`` heaviest listeners."""
    counted = d.plays.where("play_count is not null")
    totals = counted.groupBy("user_id").agg(F.sum("play_count").alias("total"))
    heaviest = totals.orderBy(F.desc("total"), "user_id").limit(users).select("user_id")
    plays = counted.join(F.broadcast(heaviest), "user_id", "left_semi")

    targets = alias_targets(d.aliases)
    played = plays.select(F.col("artist_id").alias("bad_id")).distinct()
    first = targets.join(played, "bad_id", "left_semi")
    # Names are looked up through one more alias, so the targets' own aliases belong here too.
    second = targets.join(first.select(F.col("good_id").alias("bad_id")).distinct(), "bad_id", "left_semi")
    aliases = first.union(second).distinct()

    ids = played.union(aliases.select("bad_id")).union(aliases.select("good_id")).distinct().withColumnRenamed("bad_id", "artist_id")
    names = artist_names(d.catalog).where("artist_name is not null").join(ids, "artist_id", "left_semi")
    name = F.translate("artist_name", "\t\r\n", "   ")
    parts = {
        "plays": plays.select(F.concat_ws(" ", "user_id", "artist_id", "play_count").alias("line")),
        "aliases": aliases.select(F.concat_ws("\t", "bad_id", "good_id").alias("line")),
        "artists": names.select(F.concat_ws("\t", "artist_id", name).alias("line")),
    }
    plays, aliases, artists = (df.select(F.lit(kind).alias("file"), "line") for kind, df in parts.items())
    return plays.union(aliases).union(artists)


class Refresh:
    """Upsert delivered lines into a table, resumable by delivery file.

    The last line of each key is kept with its place in the deliveries, so a
    file that arrives late never replaces the values of a newer one.

    parse:  lines -> parsed lines with ``reason``
    keys:   key columns of the table
    values: value columns taken from the last good line of a key
    """

    def __init__(self, spark, base: DataFrame, state_dir: str, parse, keys, values):
        self.spark = spark
        self.base = base
        self.table = VersionedTable(spark, f"{state_dir}/table")
        self.quarantine = VersionedTable(spark, f"{state_dir}/quarantine")
        self.delivered = VersionedTable(spark, f"{state_dir}/delivered")
        self.parse = parse
        self.keys = list(keys)
        self.values = list(values)

    def applied_files(self) -> set:
        files = set()
        for note in self.table.notes():
            files.update(json.loads(note))
        return files

    def current(self) -> DataFrame:
        table = self.table.read(self.base.schema)
        return self.base if table is None else table

    def apply(self, lines: DataFrame) -> DataFrame:
        done = self.applied_files()
        pending = lines.where(~F.col("file_name").isin(sorted(done))) if done else lines
        # The distinct file names of a delivery: one small row per file.
        files = sorted(r["file_name"] for r in pending.select("file_name").distinct().collect())
        if not files:
            return self.current()
        parsed = self.parse(pending)
        rejected = self._with_earlier(self.quarantine, L.rejects(parsed))
        self.quarantine.commit(rejected, json.dumps(files))
        rows = self._with_earlier(self.delivered, L.good(parsed, *self.keys, *self.values))
        latest = L.last_line_wins(rows, self.keys, [*self.values, "file_name", "line_no"])
        latest = self.delivered.commit(latest.select(rows.columns), json.dumps(files))
        updates = latest.select(*self.keys, *self.values)
        return self.table.commit(upsert(self.current(), updates, self.keys), json.dumps(files))

    @staticmethod
    def _with_earlier(table: VersionedTable, rows: DataFrame) -> DataFrame:
        """Add the rows of earlier runs; those of a run that stopped halfway come only once."""
        earlier = table.read(rows.schema)
        return rows if earlier is None else earlier.unionByName(rows).dropDuplicates(["file_name", "line_no"])


def refresh_play_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The play-count snapshot with delivered counts upserted per raw pair."""
    d = ListeningData(spark, data_dir)
    job = Refresh(
        spark,
        d.plays,
        state_dir or d.state_dir("refresh_play_counts", "artist_plays", "play_dump_lines"),
        L.parse_play_lines,
        ["user_id", "artist_id"],
        ["play_count"],
    )
    return job.apply(d.play_lines)


def refresh_artist_catalog(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The artist catalog with delivered names upserted per id."""
    d = ListeningData(spark, data_dir)
    job = Refresh(
        spark,
        d.catalog,
        state_dir or d.state_dir("refresh_artist_catalog", "artist_catalog", "artist_dump_lines"),
        L.parse_catalog_lines,
        ["artist_id"],
        ["artist_name"],
    )
    return job.apply(d.catalog_lines)


def refresh_artist_aliases(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The alias table with delivered targets upserted per misspelt id."""
    d = ListeningData(spark, data_dir)
    job = Refresh(
        spark,
        d.aliases,
        state_dir or d.state_dir("refresh_artist_aliases", "artist_aliases", "alias_dump_lines"),
        L.parse_alias_lines,
        ["bad_id"],
        ["good_id"],
    )
    return job.apply(d.alias_lines)
