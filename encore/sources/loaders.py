"""Load jobs for delivered text lines, with a 'fail' and a 'drop' mode.

mode='fail' stops with an error, writing nothing, when any line is
malformed. mode='drop' writes malformed lines to a quarantine table next to
the parsed rows. Both outputs are written as new tables under ``out_dir``
and returned as DataFrames read back from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.aliases import canonicalize
from encore.sources import lines as L
from encore.sources.store import read_parquet, write_parquet


class MalformedLinesError(ValueError):
    """Raised in mode 'fail' when a delivery holds malformed lines."""


def _check_mode(mode: str) -> None:
    if mode not in ("fail", "drop"):
        raise ValueError("mode must be 'fail' or 'drop'")


def split_good_and_rejects(parsed: DataFrame, fields: list, mode: str):
    """(good rows, rejects) of parsed lines; raises in mode 'fail'."""
    _check_mode(mode)
    bad = L.rejects(parsed)
    if mode == "fail":
        sample = bad.limit(1).collect()
        if sample:
            r = sample[0]
            raise MalformedLinesError(
                f"malformed line {r['file_name']}:{r['line_no']} ({r['reason']}): {r['line']!r}"
            )
    return L.good(parsed, *fields), bad


def _write(good: DataFrame, bad: DataFrame, out_dir: str, table: str, mode: str) -> DataFrame:
    spark = good.sparkSession
    write_parquet(good, f"{out_dir}/{table}")
    if mode == "drop":
        write_parquet(bad, f"{out_dir}/quarantine")
    return read_parquet(spark, f"{out_dir}/{table}")


def load_play_lines(lines: DataFrame, out_dir: str, mode: str = "drop") -> DataFrame:
    """Parse play-count lines into (file_name, line_no, user_id, artist_id, play_count)."""
    parsed = L.parse_play_lines(lines)
    good, bad = split_good_and_rejects(parsed, ["user_id", "artist_id", "play_count"], mode)
    return _write(good, bad, out_dir, "plays", mode)


def load_catalog_lines(lines: DataFrame, out_dir: str, mode: str = "drop") -> DataFrame:
    """Parse catalog lines into (file_name, line_no, artist_id, artist_name)."""
    parsed = L.parse_catalog_lines(lines)
    good, bad = split_good_and_rejects(parsed, ["artist_id", "artist_name"], mode)
    return _write(good, bad, out_dir, "catalog", mode)


def load_alias_lines(lines: DataFrame, out_dir: str, mode: str = "drop") -> DataFrame:
    """Parse alias lines into one (bad_id, good_id) per key, the last line winning."""
    parsed = L.parse_alias_lines(lines)
    good, bad = split_good_and_rejects(parsed, ["bad_id", "good_id"], mode)
    table = L.last_line_wins(good, ["bad_id"], ["good_id"])
    return _write(table, bad, out_dir, "aliases", mode).select("bad_id", F.col("good_id"))


def load_text_deliveries(plays: DataFrame, catalog: DataFrame, aliases: DataFrame, out_dir: str, mode: str = "drop") -> DataFrame:
    """Load the lines of all three kinds of file; plays with canonical artist ids.

    In mode 'fail' a malformed line of any kind stops the load before anything is
    written. Writes the tables ``plays`` (user_id, artist_id, play_count, one row
    per good line), ``catalog`` (the last name of each id) and ``aliases`` under
    ``out_dir``, each in a folder with its own quarantine.
    """
    plays, bad_plays = split_good_and_rejects(L.parse_play_lines(plays), ["user_id", "artist_id", "play_count"], mode)
    catalog, bad_catalog = split_good_and_rejects(L.parse_catalog_lines(catalog), ["artist_id", "artist_name"], mode)
    aliases, bad_aliases = split_good_and_rejects(L.parse_alias_lines(aliases), ["bad_id", "good_id"], mode)
    _write(L.last_line_wins(catalog, ["artist_id"], ["artist_name"]), bad_catalog, f"{out_dir}/catalog", "catalog", mode)
    aliases = _write(L.last_line_wins(aliases, ["bad_id"], ["good_id"]), bad_aliases, f"{out_dir}/aliases", "aliases", mode)
    canonical = canonicalize(plays.select("user_id", "artist_id", "play_count"), aliases)
    return _write(canonical, bad_plays, f"{out_dir}/plays", "plays", mode)
