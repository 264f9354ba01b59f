"""Toxicity scores from class-conditional Kneser-Ney models with shared backoff.

Toxic and ordinary labelled texts each get a model of word pairs and of words. A
Kneser-Ney count is the number of different words before an expression, so copies
of a text and repeated phrases add nothing. A discount is taken off every count and
spread evenly over all expressions that either class knows; what one class never
said thus has a small but equal chance in both, and evidence grows with the counts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.corpus import ids_and_texts, read, stored
from encore.llm.labelled import fit_logistic, hashed_sample, predict_logistic, with_texts

TOKEN = re.compile(r"\w+")
DISCOUNT = 0.75
#: Labelled documents that are learned from, with their whole texts, and that calibrate the score, at most.
LEARNED_ROWS = 12_000
CALIBRATION_ROWS = 4_000
#: Expressions in the model, at most; the ones that tell the classes apart best come first.
MODEL_EXPRESSIONS = 4_000_000
TOXIC_FROM = 0.3
#: Log-likelihood ratio from which an expression counts as strong evidence.
STRONG = 3.0
ODD = np.uint64(0x9E3779B97F4A7C15)


def fold(column: str = "doc_id"):
    """One of four folds by the crc32 of the id as text; fold 2 is held out, fold 3 calibrates."""
    return F.crc32(F.col(column).cast("string")) % 4


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word of all texts: the text it is in, its hash, and the hash of it and the word before."""
    words = [TOKEN.findall(t.lower()) for t in texts]
    ids = defaultdict(count().__next__)
    codes = np.fromiter((ids[w] for text in words for w in text), np.int64)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in ids), np.uint64, len(ids))
    word = hashes[codes]
    text = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    return text, word, _joined(word, text)


def _joined(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes of each word's expression, extended by the word before it in the same text."""
    before = np.r_[np.zeros(1, np.uint64), hashes[:-1]]
    before[np.r_[True, text[1:] != text[:-1]][: len(text)]] = 0
    return hashes + (before + np.uint64(1)) * ODD


def _expressions(batches) -> Iterator[pa.RecordBatch]:
    """Words and pairs of labelled texts, each with a hash that includes the word before."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        text, word, pair = hashed_words(batch.column("text").to_pylist())
        triple = _joined(pair, text)
        for order, own, longer in ((1, word, pair), (2, pair, triple)):
            found = np.unique(np.column_stack([toxic[text].astype(np.uint64), own, longer]), axis=0).view(np.int64)
            columns = [np.full(len(found), order, np.int32), *(np.ascontiguousarray(c) for c in found.T)]
            yield pa.record_batch([pa.array(c) for c in columns], ["length", "toxic", "expression", "longer"])


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of known words and pairs, by sorted hashes; all others share one each."""

    known: dict[int, tuple[np.ndarray, np.ndarray]]
    other: dict[int, float]
    weights: np.ndarray | None = None

    def _ratios(self, length: int, expressions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, ratios = self.known[length]
        if not len(hashes):
            return np.zeros(len(expressions), bool), np.full(len(expressions), self.other[length])
        at = np.minimum(np.searchsorted(hashes, expressions), len(hashes) - 1)
        found = hashes[at] == expressions
        return found, np.where(found, ratios[at], self.other[length])

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text: the length-normalised ratio, the strongest word, and the strong words and pairs."""
        text, word, pair = hashed_words(texts)
        distinct, back = np.unique(word, return_inverse=True)
        words = self._ratios(1, distinct)[1][back]
        known, pairs = self._ratios(2, pair)
        n = len(texts)
        likelier = np.bincount(text, np.where(known, pairs, words), n) / np.maximum(np.bincount(text, minlength=n), 1)
        strongest = np.zeros(n)
        np.maximum.at(strongest, text, words)
        strong = [np.log1p(np.bincount(text, np.maximum(x - STRONG, 0), n)) for x in (words, np.where(known, pairs, 0))]
        return np.column_stack([likelier, strongest, *strong])

    def predict(self, texts: list[str]) -> np.ndarray:
        return np.zeros(len(texts)) if self.weights is None else predict_logistic(self.weights, self.features(texts))


def fit_ratios(counts: DataFrame, discount: float = DISCOUNT, most: int = MODEL_EXPRESSIONS) -> ToxicityModel | None:
    """Compare the classes' smoothed chances of each expression; None unless both have some.

    ``counts`` holds ``length, expression, n0, n1``: different words before an
    expression in ordinary and toxic texts.
    """
    sums = [F.sum(f"n{c}").alias(f"size{c}") for c in (0, 1)] + [F.count(F.when(F.col(f"n{c}") > 0, 1)).alias(f"kinds{c}") for c in (0, 1)]
    totals = {r.length: r for r in counts.groupBy("length").agg(F.count("*").alias("shared"), *sums).collect()}
    if set(totals) != {1, 2} or not all(r.size0 and r.size1 for r in totals.values()):
        return None
    ratio, other = F.lit(None), {}
    for length, r in totals.items():
        spare = [discount * kinds / r.shared for kinds in (r.kinds0, r.kinds1)]
        chances = [(F.greatest(F.col(f"n{c}") - discount, F.lit(0.0)) + spare[c]) / size for c, size in ((0, r.size0), (1, r.size1))]
        ratio = F.when(F.col("length") == length, F.log(chances[1] / chances[0])).otherwise(ratio)
        other[length] = float(np.log(spare[1] / r.size1) - np.log(spare[0] / r.size0))
    # A pair that only one ordinary text has says next to nothing.
    useful = counts.where("length = 1 or n0 > 1 or n1 > 0").select("length", "expression", ratio.cast("float").alias("ratio"))
    table = useful.orderBy(F.desc(F.abs("ratio")), "expression").limit(most).toArrow()
    length, expression, ratio = (table.column(c).to_numpy() for c in ("length", "expression", "ratio"))
    known = {}
    for n in (1, 2):
        hashes = expression[length == n].view(np.uint64)
        order = np.argsort(hashes)
        known[n] = hashes[order], ratio[length == n][order]
    return ToxicityModel(known, other)


def context_counts(labelled: DataFrame) -> DataFrame:
    """``length, expression, n0, n1`` of the words and pairs in rows of ``text, toxic``."""
    found = labelled.select("text", F.col("toxic").cast("long")).mapInArrow(_expressions, "length int, toxic long, expression long, longer long")
    classes = [F.count(F.when(F.col("toxic") == c, 1)).alias(f"n{c}") for c in (0, 1)]
    return found.distinct().groupBy("length", "expression").agg(*classes)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on hashed samples of the labelled documents outside the held-out fold; None unless both labels occur."""
    known = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1)").dropDuplicates(["doc_id"])
    texts = ids_and_texts(docs)
    calibrating = hashed_sample(known.where(fold() == 3), CALIBRATION_ROWS)
    learned = hashed_sample(known.where(fold() < 2), LEARNED_ROWS)
    model = fit_ratios(stored(context_counts(with_texts(learned, texts)), "toxicity"))
    if model is None:
        return None

    def features(batches):
        for batch in batches:
            rows = model.features(batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("toxic"), *(pa.array(c) for c in rows.T)], ["toxic", *"abcd"])

    rows = with_texts(calibrating, texts).select("text", "toxic").mapInArrow(features, "toxic int, a double, b double, c double, d double").toPandas()
    rows = rows.sort_values([*"abcd", "toxic"])
    if len(rows):
        model.weights = fit_logistic(rows[[*"abcd"]].to_numpy(), rows["toxic"].to_numpy(), ridge=0.1)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``toxic`` of ``labels``;
    other columns are ignored. Missing texts are scored as empty ones, and
    repeated rows repeat. Without labels of both kinds every score is 0.
    """
    model = fit_toxicity(docs, labels)
    texts = ids_and_texts(docs)
    if model is None:
        scored = texts.withColumn("score", F.lit(0.0))
    else:
        # The size of the model is bounded by MODEL_EXPRESSIONS: 12 bytes each.
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def run(batches):
            for batch in batches:
                scores = [shared.value.predict(batch.column("text")[at : at + 500].to_pylist()) for at in range(0, batch.num_rows, 500)]
                yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

        scored = texts.mapInArrow(run, "doc_id long, score double")
    held_out = F.coalesce(fold() == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxic_from).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents of a data folder."""
    return score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
