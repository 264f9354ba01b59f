"""Model jobs: implicit ALS training, the rank sweep, selection and testing.

The selection job keeps its state in a folder: the written splits, one saved
model and one score row per rank, the test score and the best model. After a
stop it resumes from what is there and never refits a rank already scored.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators import als as A
from encore.operators import evaluation as ev
from encore.operators import recommend as rec
from encore.operators import splits as sp
from encore.operators.bootstrap import mean_differences
from encore.operators.fold_in import explain, fold_in
from encore.operators.stats import heaviest_listener
from encore.operators.submissions import submission_counts
from encore.plans.evaluation import prepare, split_plays_by_time
from encore.session import ensure_checkpoint_dir, new_run_dir
from encore.sources.store import finish, finished, read_parquet, result, write_parquet, written
from encore.sources.tables import ListeningData

SWEEP_RANKS = (2, 10, 20)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("n_users", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
    ]
)


def train_implicit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-10 implicit ALS on the training split; (side, id, features).

    The training split is persisted before the fit and the fitted model is
    saved under the run folder; the returned factors are read back from it.
    """
    run = new_run_dir(spark, "train_implicit_als")
    p = prepare(spark, data_dir)
    train = p.train.persist(StorageLevel.MEMORY_AND_DISK)
    model = A.train_als(train)
    model.write().save(f"{run}/model")
    train.unpersist()
    return A.factor_table(ALSModel.load(f"{run}/model"))


def model_score(train, heldout, catalog, model: ALSModel, cold_users: str = "drop"):
    """(n_users, score) of a fitted model on one held-out split, as a Row."""
    return ev.evaluate(train, heldout, catalog, A.user_factors(model), A.item_factors(model), cold_users).first()


class ModelSelection:
    """The resumable training job: split, sweep, select, test, keep the model."""

    def __init__(self, spark: SparkSession, data_dir: str, state_dir: str, ranks=SWEEP_RANKS, blocks: int = A.DEFAULT_BLOCKS):
        self.spark = spark
        self.data = ListeningData(spark, data_dir)
        self.state = state_dir.rstrip("/")
        self.ranks = tuple(ranks)
        self.blocks = blocks

    # Paths of the state folder.
    def _split_path(self, name):
        return f"{self.state}/splits/{name}"

    def _new_model_path(self, name):
        return f"{self.state}/models/{name}-{uuid.uuid4().hex[:12]}"

    def _score_path(self, rank):
        return f"{self.state}/scores/r{rank}"

    @property
    def _test_path(self):
        return f"{self.state}/test_score"

    def splits(self) -> dict:
        """The three splits, written once to the state folder and read back."""
        names = ("train", "validation", "test")
        if not all(finished(self.spark, self._split_path(n)) for n in names):
            p = prepare(self.spark, self.data.data_dir, persist=True)
            for n in names:
                if not finished(self.spark, self._split_path(n)):
                    finish(sp.split_part(p.split, n), self._split_path(n))
            p.split.unpersist()
        return {
            n: result(self.spark, self._split_path(n)).persist(StorageLevel.MEMORY_AND_DISK) for n in names
        }

    def fitted(self, rank: int) -> ALSModel:
        """The saved model of a rank that was scored before, else a new fit."""
        if finished(self.spark, self._score_path(rank)):
            return ALSModel.load(result(self.spark, self._score_path(rank), SCORE_SCHEMA).first()["model_path"])
        return A.train_als(self.splits()["train"], rank=rank, blocks=self.blocks)

    def sweep(self) -> DataFrame:
        """Fit and score every rank not yet scored; returns all score rows."""
        parts = self.splits()
        for rank in self.ranks:
            if finished(self.spark, self._score_path(rank)):
                continue
            model = A.train_als(parts["train"], rank=rank, blocks=self.blocks)
            path = self._new_model_path(f"rank{rank}")
            model.write().save(path)
            row = model_score(parts["train"], parts["validation"], self.data.catalog, model)
            finish(
                self.spark.createDataFrame([(rank, row["n_users"], row["score"], path)], SCORE_SCHEMA).coalesce(1),
                self._score_path(rank),
            )
        out = None
        for rank in self.ranks:
            part = result(self.spark, self._score_path(rank), SCORE_SCHEMA)
            out = part if out is None else out.unionByName(part)
        return out

    def best(self, scores: DataFrame):
        """The score row of the best rank: highest score, ties to lower rank."""
        return scores.orderBy(F.desc_nulls_last("score"), F.asc("rank")).first()

    def has_best_model(self) -> bool:
        return finished(self.spark, self._test_path)

    def best_model_path(self) -> str:
        return result(self.spark, self._test_path, SCORE_SCHEMA).first()["model_path"]

    def run(self) -> DataFrame:
        """(rank, validation_score, is_best, test_score) for every rank."""
        scores = self.sweep()
        if not finished(self.spark, self._test_path):
            best = self.best(scores)
            parts = self.splits()
            model = ALSModel.load(best["model_path"])
            row = model_score(parts["train"], parts["test"], self.data.catalog, model)
            path = self._new_model_path("best")
            model.write().save(path)
            finish(
                self.spark.createDataFrame(
                    [(int(best["rank"]), row["n_users"], row["score"], path)], SCORE_SCHEMA
                ).coalesce(1),
                self._test_path,
            )
        test = result(self.spark, self._test_path, SCORE_SCHEMA).select(
            F.col("rank").alias("__best"), F.col("n_users").alias("test_users"), F.col("score").alias("test_score")
        )
        return (
            scores.join(test, F.col("rank") == F.col("__best"), "left")
            .select(
                "rank",
                F.col("score").alias("validation_score"),
                F.col("__best").isNotNull().alias("is_best"),
                "test_score",
                "test_users",
            )
        )


def rank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation score of implicit ALS at ranks 2, 10 and 20."""
    job = ModelSelection(spark, data_dir, new_run_dir(spark, "rank_sweep"))
    return job.sweep().select("rank", "n_users", "score")


def rank_sweep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """'The model score for rank <rank> is <score>' per rank, six decimals."""
    scores = rank_sweep(spark, data_dir)
    position = F.array_position(F.array(*[F.lit(r) for r in SWEEP_RANKS]), F.col("rank")).cast("int")
    return scores.select(
        position.alias("position"),
        F.format_string("The model score for rank %d is %.6f", F.col("rank"), F.col("score")).alias("line"),
    )


def select_best_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best validation rank and that same model's test score."""
    result = ModelSelection(spark, data_dir, new_run_dir(spark, "select_best_and_test")).run()
    return result.where("is_best").select(
        F.col("rank").alias("best_rank"),
        "validation_score",
        F.col("test_users").alias("n_users"),
        "test_score",
    )


def selection_state(spark: SparkSession, data_dir: str) -> str:
    """Where the model selection over these tables keeps its splits, models and scores."""
    return ListeningData(spark, data_dir).state_dir("model_selection", "artist_plays", "artist_aliases", "artist_catalog")


def model_selection_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Whole training job with resumable state; one row per rank tried."""
    return ModelSelection(spark, data_dir, state_dir or selection_state(spark, data_dir)).run().drop("test_users")


def als_recommend_named(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The saved best model's top five artists for the heaviest listener, named.

    Runs (or resumes) the selection job, loads the saved best model, ranks
    every artist with a factor for the user (played ones included), maps the
    ids once through the aliases to catalog names and writes the result.
    """
    state = state_dir or selection_state(spark, data_dir)
    job = ModelSelection(spark, data_dir, state)
    job.run()
    model = ALSModel.load(job.best_model_path())
    d = job.data
    plays = prepare(spark, data_dir).plays
    user = heaviest_listener(plays).withColumnRenamed("user_id", "id")
    uf = A.user_factors(model).join(user, "id", "left_semi")
    named = rec.with_names(rec.recommend(uf, A.item_factors(model), n=5), d.aliases, d.catalog)
    out = f"{state}/named_recommendations"
    if not finished(spark, out):
        finish(named, out)
    return result(spark, out).select("user_id", "position", "artist_id", "name_id", "artist_name")


def batch_recommendations(spark: SparkSession, data_dir: str, rank: int = A.DEFAULT_RANK) -> DataFrame:
    """Top five never-played artists for every trained user, written as a table."""
    run = new_run_dir(spark, "batch_recommendations")
    p = prepare(spark, data_dir, persist=True)
    model = A.train_als(p.train, rank=rank)
    recs = rec.recommend(A.user_factors(model), A.item_factors(model), n=5, exclude=ev.pairs_of(p.plays))
    write_parquet(recs, f"{run}/recommendations")
    p.split.unpersist()
    return read_parquet(spark, f"{run}/recommendations")


def als_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-10 model scores of distinct validation pairs with trained user and artist."""
    p = prepare(spark, data_dir, persist=True)
    model = A.train_als(p.train)
    return ev.score_pairs(ev.pairs_of(p.validation), A.user_factors(model), A.item_factors(model))


def backtest_by_time(spark: SparkSession, data_dir: str, rank: int = A.DEFAULT_RANK) -> DataFrame:
    """How well models of earlier plays predict the new artists that users played later.

    Implicit ALS and plain popularity are trained on the submissions of the first
    days and scored on both later splits, only on artists that are new to the user.
    Returns ``model, heldout, n_users, score``.
    """
    split = split_plays_by_time(spark, data_dir)
    train = sp.split_part(split, "train")
    known = ev.pairs_of(train)
    new = {
        name: ev.pairs_of(sp.split_part(split, name)).join(known, ["user_id", "artist_id"], "left_anti")
        for name in ("validation", "test")
    }
    catalog = ListeningData(spark, data_dir).catalog
    popularity = ev.popularity_evaluate(train, new, catalog)
    if train.isEmpty():
        als = popularity  # nothing to train on: no users and no scores
    else:
        model = A.train_als(train, rank=rank)
        als = ev.evaluate_many(train, new, catalog, A.user_factors(model), A.item_factors(model))
    als, popularity = (df.select(F.lit(name).alias("model"), "heldout", "n_users", "score") for name, df in (("als", als), ("popularity", popularity)))
    scores = written(als.unionByName(popularity), f"{new_run_dir(spark, 'backtest_by_time')}/scores")
    split.unpersist()
    return scores


def best_model(spark: SparkSession, data_dir: str, train: DataFrame) -> ALSModel:
    """The saved best model of the selection over these tables, else a fit of rank 10."""
    job = ModelSelection(spark, data_dir, selection_state(spark, data_dir))
    return ALSModel.load(job.best_model_path()) if job.has_best_model() else A.train_als(train)


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named top five new artists for every requested user with training plays.

    Users are asked for in the table ``recommendation_requests``; repeated
    requests change nothing. The result is written as a table.
    """
    p = prepare(spark, data_dir, persist=True)
    users = p.data.requests.where("user_id is not null").distinct()
    model = best_model(spark, data_dir, p.train)
    played = ev.pairs_of(p.plays.join(users, "user_id", "left_semi"))
    recs = rec.recommend_for_users(model, users, n=5, exclude=played)
    named = rec.with_names(recs, p.data.aliases, p.data.catalog, "score")
    out = written(named, f"{new_run_dir(spark, 'recommend_for_users')}/recommendations")
    p.split.unpersist()
    return out


def recommend_from_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five new artists from recent submissions, also for users the model never saw.

    Every user with a submission of an artist that has a factor is folded into the
    fitted model. Artists that the user submitted or played are not offered again.
    """
    p = prepare(spark, data_dir, persist=True)
    items = A.item_factors(best_model(spark, data_dir, p.train))
    recent = submission_counts(p.data.submissions, p.data.aliases).checkpoint()
    users = fold_in(recent.withColumnRenamed("plays", "play_count"), items).checkpoint()
    known = ev.pairs_of(recent).unionByName(ev.pairs_of(p.plays)).distinct()
    known = known.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    recs = rec.recommend(users.select("id", "features"), items, n=5, exclude=known)
    recs = recs.join(users.select(F.col("id").alias("user_id"), "n_artists"), "user_id")
    out = written(recs.select("user_id", "position", "artist_id", "score", "n_artists"), f"{new_run_dir(spark, 'recommend_from_submissions')}/recommendations")
    p.split.unpersist()
    return out


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three played artists behind each of the five new artists offered to every trained user."""
    p = prepare(spark, data_dir, persist=True)
    model = best_model(spark, data_dir, p.train)
    items = A.item_factors(model)
    recs = rec.recommend(A.user_factors(model), items, n=5, exclude=ev.pairs_of(p.plays))
    out = written(explain(recs, p.train, items), f"{new_run_dir(spark, 'explain_recommendations')}/reasons")
    p.split.unpersist()
    return out


def compare_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one rank of the sweep beats another on validation by more than chance.

    Per pair of ranks: the mean difference of the users' overlaps (rank_b minus
    rank_a) and its 95 % interval over redraws of the users.
    """
    job = ModelSelection(spark, data_dir, selection_state(spark, data_dir))
    parts = job.splits()
    scored = None
    for rank in job.ranks:
        model = job.fitted(rank)
        overlaps = ev.user_overlap(parts["train"], parts["validation"], job.data.catalog, A.user_factors(model), A.item_factors(model))
        overlaps = overlaps.select("user_id", F.struct(F.lit(rank).alias("rank"), "overlap").alias("score"))
        scored = overlaps if scored is None else scored.unionByName(overlaps)
    ensure_checkpoint_dir(spark)
    # One row per user and rank; each user's few scores are paired within its row.
    users = scored.groupBy("user_id").agg(F.array_sort(F.collect_list("score")).alias("scores")).checkpoint()
    pairs = users.select("user_id", F.explode("scores").alias("a"), "scores").select("user_id", "a", F.explode("scores").alias("b"))
    pairs = pairs.where("a.rank < b.rank").select(
        F.col("a.rank").alias("rank_a"), F.col("b.rank").alias("rank_b"), "user_id", (F.col("b.overlap") - F.col("a.overlap")).alias("difference")
    )
    out = written(mean_differences(pairs, ["rank_a", "rank_b"]), f"{new_run_dir(spark, 'compare_ranks')}/ranks")
    for part in parts.values():
        part.unpersist()
    return out


def als_recommendation_report(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """'Artist <position>: <name>' lines of the best model's top five for the heaviest listener.

    The printed form of ``als_recommend_named``: the selected model's five
    best artists (played ones included), named through one more alias hop;
    a missing name is empty text.
    """
    return rec.report_lines(als_recommend_named(spark, data_dir, state_dir))
