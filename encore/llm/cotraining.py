"""Quality classifier by co-training a view of the text and a view of the metadata."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.corpus import read
from encore.llm.labelled import LossSums, fit_logistic, hashed_sample, logit, predict_logistic, with_texts

#: Labelled documents used for fitting, at most.
LABELLED_ROWS = 12_000
ROUNDS = 3
#: Draws the labelled rows that calibrate.
SEED = 11
#: A view hands a document on when it is this sure of its label.
CONFIDENT = 0.95
#: Documents below this probability of good quality are rejected.
KEEP_FROM = 0.3
PAIR_SLOTS = 512
TEXT_DIM = PAIR_SLOTS + 4
META_DIM = 64


def text_view(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, and of the repeated words, over the whole text.

    Shares of short texts are drawn towards zero, as they say little.
    """
    b = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.int64)
    counts = np.bincount((b[:-1] * 31 + b[1:]) % PAIR_SLOTS, minlength=PAIR_SLOTS)
    words = text.split()
    repeated = [(len(words) - len(set(words))) / (len(words) + 20), sum(a == b for a, b in pairwise(words)) / (len(words) + 20)]
    shares = np.sqrt(counts / (len(b) + 200)) * 8
    return np.concatenate([shares, repeated, np.sqrt(repeated)]).astype("float32")


def metadata_view(lang: str | None, source: str | None, n_chars: float | None) -> np.ndarray:
    """Language and source in hashed slots, and the size on a log scale."""
    v = np.zeros(META_DIM + 2, dtype="float32")
    v[zlib.crc32(f"lang={lang}".encode()) % META_DIM] = 1
    v[zlib.crc32(f"source={source}".encode()) % META_DIM] += 1
    size = np.log1p(max(n_chars, 0)) / 5 if n_chars is not None and n_chars == n_chars else 0
    v[META_DIM:] = size, size * size
    return v


def _views(b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    text = np.array([text_view(t) for t in b["text"]]).reshape(len(b), TEXT_DIM)
    meta = [metadata_view(*row) for row in zip(b["lang"], b["source"], b["n_chars"])]
    return text, np.array(meta).reshape(len(b), META_DIM + 2)


@dataclass
class CoTrained:
    """Both views' weights and the calibrated combination of their logits."""

    text: np.ndarray
    meta: np.ndarray
    combined: np.ndarray

    def predict(self, text: np.ndarray, meta: np.ndarray) -> np.ndarray:
        return predict_logistic(self.combined, _logits(self.text, self.meta, text, meta))


def _logits(text_w, meta_w, text, meta):
    return np.column_stack([logit(predict_logistic(text_w, text)), logit(predict_logistic(meta_w, meta))])


def co_train(
    text: np.ndarray, meta: np.ndarray, y: np.ndarray, exchange: Callable[[list[np.ndarray]], list[LossSums]], rounds: int = ROUNDS
) -> CoTrained:
    """Fit both views on the labels ``y`` and on what each view learns from the other.

    ``exchange`` takes both views' weights and returns, per view, the loss over the
    labels that the other view gives with confidence. A quarter of the rows of each
    label, drawn at random, is kept out of the fit and calibrates the combination;
    with fewer than ten rows of a label, all rows serve both ends.
    """
    rows = np.random.default_rng(SEED).permutation(len(y))
    held = np.sort(np.concatenate([part[: len(part) // 4] for part in (rows[y[rows] == 0], rows[y[rows] == 1])]))
    train = np.setdiff1d(rows, held)
    if np.bincount(y, minlength=2).min() < 10:
        held = train = np.arange(len(y))
    weights = [fit_logistic(v[train], y[train]) for v in (text, meta)]
    for _ in range(rounds):
        given = exchange(weights)
        weights = [fit_logistic(v[train], y[train], given=g) for v, g in zip((text, meta), given)]
    combined = fit_logistic(_logits(*weights, text[held], meta[held]), y[held], ridge=0.1)
    return CoTrained(*weights, combined)


def confident_losses(docs: DataFrame, weights: list[np.ndarray], confident: float = CONFIDENT) -> list[LossSums]:
    """Per view, its loss over all documents that the other view is sure about.

    Each task adds up its documents in one matrix per view, and the rows of these
    matrices are added up in Spark, so the driver gets a single matrix per view.
    """
    sizes = [len(w) for w in weights]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Below the curvature stand the gradient and the number of rows.
        sums = [np.zeros((n + 2, n)) for n in sizes]
        for b in batches:
            for i in range(0, len(b), 1000):
                views = _views(b.iloc[i : i + 1000])
                sure = [predict_logistic(w, v) for w, v in zip(weights, views)]
                for total, v, p, other in zip(sums, views, sure, sure[::-1]):
                    pick = (other >= confident) | (other <= 1 - confident)
                    x = np.column_stack([v[pick], np.ones(int(pick.sum()))]).astype("float64")
                    p = p[pick]
                    total[:-2] += (x * (p * (1 - p))[:, None]).T @ x
                    total[-2] += x.T @ (p - (other[pick] > 0.5))
                    total[-1, 0] += len(x)
        yield pd.DataFrame({"view": np.repeat([0, 1], [len(t) for t in sums]), "place": [k for t in sums for k in range(len(t))], "sums": [r for t in sums for r in t]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[tuple[int, int], np.ndarray] = {}
        for b in batches:
            for view, place, sums in zip(b["view"], b["place"], b["sums"]):
                merged[view, place] = merged.get((view, place), 0) + np.asarray(sums)
        yield pd.DataFrame([(*key, row) for key, row in merged.items()], columns=["view", "place", "sums"])

    schema = "view int, place int, sums array<double>"
    found = _inputs(docs).mapInPandas(add, schema).repartition("view", "place").mapInPandas(merge, schema).collect()
    totals = [np.zeros((n + 2, n)) for n in sizes]
    for r in found:
        totals[r.view][r.place] = r.sums
    return [LossSums(w, t[-2], t[:-2], t[-1, 0]) for w, t in zip(weights, totals)]


def fit_classifier(docs: DataFrame, labels: DataFrame) -> CoTrained | None:
    """Fit on a hashed sample of labelled documents and on all others; None unless both labels occur."""
    labelled = labels.select("doc_id", "quality").where("quality in (0, 1)").dropDuplicates(["doc_id"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            text, meta = _views(b)
            packed = [t.tobytes() + m.tobytes() for t, m in zip(text, meta)]
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"], "views": packed})

    sample = with_texts(hashed_sample(labelled, LABELLED_ROWS), _inputs(docs))
    rows = sample.mapInPandas(run, "doc_id long, quality int, views binary").toPandas()
    rows = rows.sort_values(["doc_id", "views"])
    y = rows["quality"].to_numpy()
    if len(set(y)) < 2:
        return None
    views = np.frombuffer(b"".join(rows["views"]), dtype="float32").reshape(len(rows), -1)
    return co_train(views[:, :TEXT_DIM], views[:, TEXT_DIM:], y, lambda weights: confident_losses(docs, weights))


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        "lang",
        "source",
        F.col("n_chars").cast("double"),
    )


def classify_quality(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """``doc_id, score, kept`` for every document.

    Missing texts and metadata are scored as empty ones, and repeated rows
    repeat. Without labels of both kinds every document stays, unscored.
    """
    model = fit_classifier(docs, labels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            score = np.full(len(b), np.nan)
            # Small blocks keep the dense views of a batch small.
            for i in range(0, len(b) if model else 0, 1000):
                score[i : i + 1000] = model.predict(*_views(b.iloc[i : i + 1000]))
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": score, "kept": ~(score < keep_from)})

    return _inputs(docs).mapInPandas(run, "doc_id long, score double, kept boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, in their own columns."""
    rejected = classify_quality(docs, labels).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-trained quality scores of all documents of a data folder."""
    return classify_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
