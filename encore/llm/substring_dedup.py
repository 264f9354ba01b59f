"""Removal of passages that occur earlier in the corpus, found by difference-cover anchors.

1. Short windows of words (anchors) are hashed at cover positions alone. Two
   equal long windows always share one, at the same distance from their starts.
2. Anchors that occur twice are extended to all long windows around them,
   and of equal long windows the first one in the corpus stays.

Each batch settles what it can on its own: a passage that stands in a
third of all documents sends at most two rows per batch to the task that
compares it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.corpus import WORD, ids_and_texts, read, stored
from encore.llm.words import Words, mix, split_words, window_hashes

#: Words of a repeated window.
WINDOW = 20
#: Any difference of two positions, modulo the period, is a difference of two cover positions.
PERIOD = 13
COVER = [0, 1, 3, 9]
#: Two equal windows share an aligned anchor that starts within one period.
ANCHOR = WINDOW - PERIOD + 1

#: A window by its 96-bit hash and its place; ``settled`` ones need no comparison.
FOUND = "a long, b int, doc_id long, at int, settled boolean"
_COLUMNS = ["a", "b", "doc_id", "at"]


def _positions(split: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: its text, its position there, and whether a window of ``size`` fits from it."""
    text = split.text_of_word()
    index = np.arange(len(text))
    return text, index - split.first[text], index + size <= split.first[text + 1]


def _hashed(words: np.ndarray, size: int, at: np.ndarray, whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The two parts of the hash of the windows that start at ``at``; the second is 0 unless ``whole``."""
    if not len(at):
        return np.empty(0, np.int64), np.empty(0, np.int32)
    if not whole:
        return window_hashes(words, size)[at].view(np.int64), np.zeros(len(at), np.int32)
    second = window_hashes(mix(words + np.uint64(1)), size)[at] >> np.uint64(32)
    return window_hashes(words, size)[at].view(np.int64), second.astype(np.uint32).view(np.int32)


def _joined(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """The columns of many parts, sorted by hash, then by place."""
    columns = [np.concatenate(c) for c in zip(*parts)]
    order = np.lexsort(columns[::-1])
    return [c[order] for c in columns]


def _group_starts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row of the group of equal hashes, for every row."""
    new = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(a)]
    return np.maximum.accumulate(np.where(new, np.arange(len(a)), 0))


def _occurs_twice(a, b, doc_id, at) -> np.ndarray:
    first = _group_starts(a, b)
    return np.bincount(first, minlength=len(a))[first] > 1


def _occurs_earlier(a, b, doc_id, at) -> np.ndarray:
    first = _group_starts(a, b)
    return (doc_id != doc_id[first]) | (at != at[first])


def _rows(columns: list[np.ndarray], settled: np.ndarray) -> pa.RecordBatch:
    # In order of place, neighbouring rows are alike and compress well.
    order = np.lexsort((columns[3], columns[2]))
    settled = settled[order]
    a, b, doc_id, at = (c[order] for c in columns)
    # Settled rows are dealt out by document, so their hash is not needed.
    columns = [np.where(settled, 0, a), np.where(settled, 0, b).astype(np.int32), doc_id, at.astype(np.int32), settled]
    return pa.record_batch([pa.array(c) for c in columns], [*_COLUMNS, "settled"])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of whole texts. Two of a batch's equal ones show all others that they repeat."""
    cover = np.isin(np.arange(PERIOD), COVER)
    for batch in batches:
        ids, parts = batch.column("doc_id").to_numpy(), []
        for k, split in split_words(batch.column("text")):
            text, position, fits = _positions(split, ANCHOR)
            at = np.flatnonzero(fits & cover[position % PERIOD])
            parts.append((*_hashed(split.hashes(), ANCHOR, at), ids[k + text[at]], position[at]))
        if parts:
            columns = _joined(parts)
            yield _rows(columns, np.arange(len(columns[0])) - _group_starts(*columns[:2]) > 1)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows around the repeated anchors. Only a batch's first of equal ones is open."""
    for batch in batches:
        ids, parts = batch.column("doc_id").to_numpy(), []
        anchors = batch.column("anchors")
        flat, bounds = anchors.flatten().to_numpy(), np.r_[0, np.cumsum(anchors.value_lengths().to_numpy())]
        for k, split in split_words(batch.column("text")):
            text, _, fits = _positions(split, WINDOW)
            texts = len(split.first) - 1
            begin = np.repeat(split.first[:-1], np.diff(bounds[k : k + texts + 1]))
            anchor = begin + flat[bounds[k] : bounds[k + texts]]
            size = len(text) + 2
            edges = np.bincount(np.maximum(anchor - PERIOD + 1, begin), minlength=size) - np.bincount(anchor + 1, minlength=size)
            at = np.flatnonzero(fits & (np.cumsum(edges)[: len(text)] > 0))
            parts.append((*_hashed(split.hashes(), WINDOW, at), ids[k + text[at]], at - split.first[text[at]]))
        if parts:
            columns = _joined(parts)
            first, later = _group_starts(*columns[:2]), _occurs_earlier(*columns)
            needed = later | (first == np.arange(len(first)))
            yield _rows([c[needed] for c in columns], later[needed])


def _places(found: DataFrame, chosen, name: str) -> DataFrame:
    """``doc_id`` and its positions in ``name``: settled rows, and those that ``chosen`` picks from equal hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in _COLUMNS]
            settled = batch.column("settled").to_numpy(zero_copy_only=False)
            yield pa.record_batch([pa.array(c[settled]) for c in columns[2:]], _COLUMNS[2:])
            parts.append(tuple(c[~settled] for c in columns))
        if parts:
            columns = _joined(parts)
            picked = chosen(*columns)
            yield pa.record_batch([pa.array(c[picked]) for c in columns[2:]], _COLUMNS[2:])

    dealt = found.repartition(F.when(F.col("settled"), F.col("doc_id")).otherwise(F.col("a")))
    places = dealt.mapInArrow(run, "doc_id long, at int")
    return stored(places.groupBy("doc_id").agg(F.collect_list("at").alias(name)), "substrings")


def later_windows(texts: DataFrame) -> DataFrame:
    """``doc_id, starts``: the windows whose word sequence also starts earlier."""
    texts = texts.where("doc_id is not null")
    anchors = _places(texts.mapInArrow(_anchors, FOUND), _occurs_twice, "anchors")
    return _places(texts.join(anchors, "doc_id").mapInArrow(_windows, FOUND), _occurs_earlier, "starts")


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for doc_id, text, starts in zip(b["doc_id"], b["text"], b["starts"]):
            words = WORD.findall(text)
            if starts is not None and len(starts):
                edges = np.zeros(len(words) + 1, dtype=int)
                np.add.at(edges, np.asarray(starts), 1)
                np.add.at(edges, np.asarray(starts) + WINDOW, -1)
                kept = [w for w, covered in zip(words, np.cumsum(edges)) if not covered]
            else:
                kept = words
            rows.append((doc_id, len(words), len(words) - len(kept), " ".join(kept)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` with the words of later repeats removed.

    Earlier means a smaller ``doc_id``, or an earlier start in the same
    document; all windows are judged on the input. Kept words are joined by one
    space. Missing texts have no words, rows without an id stay whole, and
    rows that repeat an id count as one document.
    """
    texts = ids_and_texts(docs)
    marked = texts.join(later_windows(texts), "doc_id", "left")
    return marked.mapInPandas(_remove, "doc_id long, n_words long, n_removed long, text string")


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for all documents of a data folder."""
    kept = remove_repeats(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
