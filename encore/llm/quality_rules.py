"""Quality rules: boosted trees over statistics of a document's text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from encore.llm.boosted_trees import BoostedTrees, fit_trees
from encore.llm.corpus import WORD, ids_and_texts, read
from encore.llm.labelled import hashed_sample, with_texts

SYMBOL = re.compile(r"[#*$%&|<>]")
WINDOW = 5
#: Words over which distinct ones are counted.
BLOCK = 200
#: Labelled documents that the trees are fitted on, at most.
TRAINING_ROWS = 20_000
#: Documents whose probability of good quality is below this are dropped.
KEEP_FROM = 0.3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Features, each with the direction in which it may move the score.
FEATURES = {
    "log_words": 1,
    "word_length": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "upper_share": -1,
    "exclaim_share": -1,
    "digit_share": 0,
    "distinct_share": 0,
}


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words inside windows that occur twice or more in the text, the first included."""
    grams = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(grams)
    if len(counts) == len(grams):
        return 0
    covered = end = 0
    for i, gram in enumerate(grams):
        if counts[gram] > 1:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def distinct_share(words: list[str], block: int = BLOCK) -> float:
    """Mean share of distinct words over blocks of equal size, which does not fall with the length.

    The blocks cover the whole text: the last one ends with it and may overlap the one before.
    """
    n = len(words)
    if n <= block:
        return len(set(words)) / max(n, 1)
    starts = [*range(0, n - block, block), n - block]
    return sum(len(set(words[i : i + block])) for i in starts) / (block * len(starts))


def text_statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts and the features of one text."""
    words = WORD.findall(text)
    seen: set[str] = set()
    dup_lines = lines = 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += 1
            dup_lines += line in seen
            seen.add(line)
    n, chars = len(words), sum(map(len, words))
    symbols, repeats = len(SYMBOL.findall(text)), repeated_words(words)
    per_char = 1 / max(chars, 1)
    features = [
        np.log1p(n),
        chars / max(n, 1),
        symbols * per_char,
        dup_lines / max(lines, 1),
        repeats / max(n, 1),
        sum(map(str.isupper, words)) / max(n, 1),
        text.count("!") * per_char,
        sum(map(text.count, "0123456789")) * per_char,
        distinct_share(words),
    ]
    return [n, chars, symbols, dup_lines, repeats], features


def fit_quality_trees(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees | None:
    """Fit on a hashed sample of labelled documents; None unless both labels occur."""
    labelled = labels.select("doc_id", "quality").where("quality in (0, 1)").dropDuplicates(["doc_id"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            frame = pd.DataFrame([text_statistics(t)[1] for t in b["text"]], columns=list(FEATURES), dtype=float)
            yield frame.assign(doc_id=b["doc_id"].to_numpy(), quality=b["quality"].to_numpy())

    schema = ", ".join(f"{f} double" for f in FEATURES) + ", doc_id long, quality int"
    sample = with_texts(hashed_sample(labelled, rows), ids_and_texts(docs)).mapInPandas(run, schema).toPandas()
    if sample["quality"].nunique() < 2:
        return None
    # A fixed order makes the sums, and so the trees, the same in every run.
    sample = sample.sort_values(["doc_id", *FEATURES])
    return fit_trees(sample[list(FEATURES)].to_numpy(), sample["quality"].to_numpy(), list(FEATURES.values()))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The counts and the verdict for every document.

    Returns ``doc_id``, the counts of ``COUNTS``, ``base_failed`` (under ten
    words, or more than a fifth of them in repeated windows), ``kept`` and
    ``score``. A missing text has no words and so fails. Without labels of
    both kinds the base rules decide alone, and the score is null.
    """
    trees = fit_quality_trees(docs, labels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            stats = [text_statistics(t) for t in b["text"]]
            out = pd.DataFrame([s[0] for s in stats], columns=COUNTS, dtype="int64")
            out.insert(0, "doc_id", b["doc_id"].to_numpy())
            out["base_failed"] = (out["n_words"] < 10) | (100 * out["n_repeat_words"] > 20 * out["n_words"])
            score = np.full(len(out), np.nan)
            if trees is not None and len(out):
                score = trees.predict(np.array([s[1] for s in stats]))
            out["kept"] = ~out["base_failed"] & ~(score < keep_from)
            out["score"] = score
            yield out

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return ids_and_texts(docs).mapInPandas(run, schema + ", base_failed boolean, kept boolean, score double")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on all documents of a data folder."""
    return apply_quality_rules(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
