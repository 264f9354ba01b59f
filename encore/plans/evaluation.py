"""Split, ranking and evaluation jobs, scored with exact stand-in factors.

The stand-in factors make every ranking reproducible and checkable; the same
operators score fitted ALS models in ``encore.plans.modeling``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.factors import stand_in_factors
from encore.operators import aliases as al
from encore.operators import evaluation as ev
from encore.operators import recommend as rec
from encore.operators import splits as sp
from encore.operators.stats import heaviest_listener
from encore.operators.submissions import submitted_plays
from encore.sources.tables import ListeningData


@dataclass
class Prepared:
    """Canonical plays, their split, and the pieces every evaluation reads."""

    data: ListeningData
    plays: DataFrame
    split: DataFrame

    @property
    def train(self) -> DataFrame:
        return sp.split_part(self.split, "train")

    @property
    def validation(self) -> DataFrame:
        return sp.split_part(self.split, "validation")

    @property
    def test(self) -> DataFrame:
        return sp.split_part(self.split, "test")

    def stand_in_user_factors(self) -> DataFrame:
        return stand_in_factors(self.train, "user_id")

    def stand_in_item_factors(self) -> DataFrame:
        return stand_in_factors(self.train, "artist_id")


def prepare(spark: SparkSession, data_dir: str, persist: bool = False) -> Prepared:
    d = ListeningData(spark, data_dir)
    plays = al.canonical_plays(d.plays, d.aliases)
    split = sp.assign_split(plays)
    if persist:
        split = split.persist(StorageLevel.MEMORY_AND_DISK)
    return Prepared(d, plays, split)


def split_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every canonical play labelled train, validation or test (40/40/20, seed 13).

    The labelled rows are persisted, since training and evaluation read the
    three splits repeatedly.
    """
    return prepare(spark, data_dir, persist=True).split


def split_plays_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row random 40/40/20 split with seed 13; persisted for reuse."""
    d = ListeningData(spark, data_dir)
    plays = al.canonicalize(d.plays_with_row_key().where(F.col("play_count").isNotNull()), d.aliases)
    return sp.assign_split_random(plays).persist(StorageLevel.MEMORY_AND_DISK)


def split_plays_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical plays split 40/40/20 within each user; persisted for reuse."""
    d = ListeningData(spark, data_dir)
    return sp.assign_split_stratified(al.canonical_plays(d.plays, d.aliases)).persist(StorageLevel.MEMORY_AND_DISK)


def split_plays_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted plays per pair, split 40/40/20 by the day they were played; persisted for reuse."""
    d = ListeningData(spark, data_dir)
    return sp.assign_split_by_time(submitted_plays(d.submissions, d.aliases)).persist(StorageLevel.MEMORY_AND_DISK)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split."""
    return sp.split_sizes(prepare(spark, data_dir).split)


def split_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three rows of each split in sorted order."""
    return sp.split_preview(prepare(spark, data_dir).split, 3)


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and user: rows and sorted artist ids; the held-out length is x."""
    return sp.user_histories(prepare(spark, data_dir).split)


def split_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out users and artists that have no training plays."""
    return sp.split_cold_start(prepare(spark, data_dir).split)


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every evaluated user paired with every scorable catalog artist not trained on."""
    p = prepare(spark, data_dir, persist=True)
    users = ev.evaluated_users(p.train, p.validation).select("user_id")
    train_ids = p.train.select("artist_id").distinct()
    candidates = p.data.catalog.select("artist_id").distinct().join(train_ids, "artist_id", "left_semi")
    return ev.unseen_candidates(users, candidates, p.train)


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluated user: number of candidates, cutoff x and training artists."""
    p = prepare(spark, data_dir, persist=True)
    return ev.candidate_counts(p.train, p.validation, p.data.catalog)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in factor scores of the distinct validation pairs with both factors."""
    p = prepare(spark, data_dir, persist=True)
    return ev.score_pairs(ev.pairs_of(p.validation), p.stand_in_user_factors(), p.stand_in_item_factors())


def top_x_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each evaluated user's x best unseen candidates by stand-in score."""
    p = prepare(spark, data_dir, persist=True)
    cutoffs = ev.evaluated_users(p.train, p.validation).withColumnRenamed("x", "k")
    return ev.top_x(cutoffs, p.train, p.data.catalog, p.stand_in_user_factors(), p.stand_in_item_factors())


def user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluated user: x, hits and overlap on validation."""
    p = prepare(spark, data_dir, persist=True)
    return ev.user_overlap(p.train, p.validation, p.data.catalog, p.stand_in_user_factors(), p.stand_in_item_factors())


def _evaluate_stand_in(spark, data_dir, cold_users):
    p = prepare(spark, data_dir, persist=True)
    return ev.evaluate_many(
        p.train,
        {"validation": p.validation, "test": p.test},
        p.data.catalog,
        p.stand_in_user_factors(),
        p.stand_in_item_factors(),
        cold_users=cold_users,
    )


def evaluate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean top-x overlap on validation and test, cold users left out."""
    return _evaluate_stand_in(spark, data_dir, "drop")


def evaluate_factors_cold_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean top-x overlap on validation and test, cold users counted as 0."""
    return _evaluate_stand_in(spark, data_dir, "zero")


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overlap metric for a model ranking artists by total training plays."""
    p = prepare(spark, data_dir, persist=True)
    return ev.popularity_evaluate(p.train, {"validation": p.validation, "test": p.test}, p.data.catalog)


def evaluation_by_activity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation overlap per power-of-two band of training rows."""
    p = prepare(spark, data_dir, persist=True)
    overlaps = ev.user_overlap(
        p.train, p.validation, p.data.catalog, p.stand_in_user_factors(), p.stand_in_item_factors()
    )
    return ev.overlap_by_activity_band(p.train, overlaps)


def recommend_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five artists per trained user by stand-in score, played ones included."""
    p = prepare(spark, data_dir, persist=True)
    return rec.recommend(p.stand_in_user_factors(), p.stand_in_item_factors(), n=5)


def recommend_new_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five never-played artists per trained user by stand-in score."""
    p = prepare(spark, data_dir, persist=True)
    return rec.recommend(p.stand_in_user_factors(), p.stand_in_item_factors(), n=5, exclude=ev.pairs_of(p.plays))


def attach_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in top-five lists mapped once more through the aliases and named."""
    p = prepare(spark, data_dir, persist=True)
    recs = rec.recommend(p.stand_in_user_factors(), p.stand_in_item_factors(), n=5)
    return rec.with_names(recs, p.data.aliases, p.data.catalog)


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Artist <position>: <name>' lines for the heaviest listener's top five."""
    p = prepare(spark, data_dir, persist=True)
    user = heaviest_listener(p.plays)
    uf = p.stand_in_user_factors().join(user.withColumnRenamed("user_id", "id"), "id", "left_semi")
    recs = rec.recommend(uf, p.stand_in_item_factors(), n=5)
    return rec.report_lines(rec.with_names(recs, p.data.aliases, p.data.catalog))

