"""Jobs over the submission log and the approximate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import aliases as al
from encore.operators import approx as ap
from encore.operators import submissions as sb
from encore.session import new_run_dir
from encore.sources.store import VersionedTable
from encore.sources.tables import ListeningData


def dedupe_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct play: resubmissions and retries removed."""
    return sb.dedupe_submissions(ListeningData(spark, data_dir).submissions)


def late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions received over a day after the play, or before it."""
    return sb.late_submissions(ListeningData(spark, data_dir).submissions)


def submission_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions whose sent name matches no catalog name of the matched id."""
    d = ListeningData(spark, data_dir)
    return sb.name_mismatches(d.submissions, d.catalog)


def refresh_counts_from_submissions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The snapshot with the month's submissions folded in, one total per pair.

    The new snapshot is written completely as a new version and only then
    committed, so readers keep the old one until the new one is whole.
    """
    d = ListeningData(spark, data_dir)
    table = VersionedTable(spark, f"{state_dir or new_run_dir(spark, 'refresh_counts_from_submissions')}/snapshot")
    folded = sb.fold_submissions(al.canonical_plays(d.plays, d.aliases), d.submissions, d.aliases)
    return table.commit(folded, "submissions folded")


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per canonical artist (exact below 100)."""
    d = ListeningData(spark, data_dir)
    return ap.approx_listeners(al.canonical_plays(d.plays, d.aliases))


def approx_user_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50/90/99/99.9th percentiles of user totals."""
    return ap.approx_total_quantiles(ListeningData(spark, data_dir).plays)


def approx_heavy_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical artists with at least 1% of distinct submissions."""
    d = ListeningData(spark, data_dir)
    return ap.heavy_artists(d.submissions, d.aliases)
