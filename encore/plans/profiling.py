"""Jobs that profile the listening data: aliases, catalog, users, artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import aliases as al
from encore.operators import catalog as cat
from encore.operators import stats as st
from encore.sources.tables import ListeningData


def canonicalize_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-count snapshot with misspelt artist ids replaced, one hop, all rows kept."""
    d = ListeningData(spark, data_dir)
    return al.canonicalize(d.plays, d.aliases)


def alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per misspelt id: repeats, conflicting targets, self-maps, chains, catalog hits."""
    d = ListeningData(spark, data_dir)
    return al.alias_audit(d.aliases, d.catalog)


def alias_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each misspelt id's final canonical id after following chains, cycles flagged."""
    d = ListeningData(spark, data_dir)
    return al.alias_closure(d.aliases)


def alias_merge_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alias target: variant ids, rows, plays and users folded into it."""
    d = ListeningData(spark, data_dir)
    return al.alias_merge_impact(d.plays, d.aliases)


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids listed more than once, with their distinct names."""
    return cat.catalog_conflicts(ListeningData(spark, data_dir).catalog)


def artist_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name per catalog id."""
    return cat.display_names(ListeningData(spark, data_dir).catalog)


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids whose normalized names agree: candidates for new aliases."""
    return cat.name_variant_groups(ListeningData(spark, data_dir).catalog)


def uncatalogued_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played canonical artists without a catalog row."""
    d = ListeningData(spark, data_dir)
    return cat.uncatalogued_artists(al.canonical_plays(d.plays, d.aliases), d.catalog)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of plays, by rows and by count, that reach a named artist."""
    d = ListeningData(spark, data_dir)
    return cat.catalog_coverage(al.canonical_plays(d.plays, d.aliases), d.catalog)


def user_play_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: total plays, rows and integer mean."""
    return st.user_play_stats(ListeningData(spark, data_dir).plays)


def top_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three heaviest listeners with totals and integer means."""
    return st.top_listeners(ListeningData(spark, data_dir).plays, 3)


def merge_repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user and canonical artist, repeats and variants summed."""
    d = ListeningData(spark, data_dir)
    return st.merge_repeated_pairs(al.canonical_plays(d.plays, d.aliases))


def duplicate_play_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows stored more than once verbatim."""
    return st.duplicate_play_rows(ListeningData(spark, data_dir).plays)


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical artist: listeners, plays, rows and name."""
    d = ListeningData(spark, data_dir)
    return st.artist_popularity(al.canonical_plays(d.plays, d.aliases), cat.artist_names(d.catalog))


def top_artists_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten canonical artists with most listeners, named."""
    d = ListeningData(spark, data_dir)
    return st.top_artists_named(al.canonical_plays(d.plays, d.aliases), cat.artist_names(d.catalog), 10)


def user_activity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by distinct canonical artists played, in power-of-two bands."""
    d = ListeningData(spark, data_dir)
    return st.user_activity_bands(al.canonical_plays(d.plays, d.aliases))


def user_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three most played canonical artists, named."""
    d = ListeningData(spark, data_dir)
    return st.user_top_artists(al.canonical_plays(d.plays, d.aliases), cat.artist_names(d.catalog), 3)
