"""Phrases of two and three words that occur together more often than apart.

Counting works on a word-level suffix tree, cut at depth three and partitioned
vertically: a group holds whole subtrees under some word prefixes. Prefixes are
dealt to groups so that each fits a memory budget; a prefix too frequent for
that is extended by its next word. Every group builds its subtrees alone and
reads the phrase counts from the totals of their leaves.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.corpus import read, stored

#: Ends a piece. Words never contain it, since it is one of the marks that texts are split at.
END = b"."
#: Lower-cases A-Z, turns tabs into blanks and every piece end into END.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")

#: Word occurrences per group, which bounds the memory of a subtree.
GROUP_OCCURRENCES = 2_000_000
#: Bytes of text that are turned into words at a time.
CHUNK_BYTES = 4_000_000
#: Phrase starts that are combined at a time; its cube fits 64 bits.
WINDOW_WORDS = 1_000_000


def _slices(text: bytes | None, size: int) -> Iterator[bytes]:
    """The folded text in parts of about ``size`` bytes that end where a piece ends."""
    text, at = (text or b"").translate(FOLD), 0
    while len(text) - at > size:
        end = text.rfind(END, at, at + size)
        end = end if end >= 0 else text.find(END, at + size)
        if end < 0:
            break
        yield text[at:end]
        at = end + 1
    yield text[at:]


def _words(batches, size: int) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of many texts at a time, with END between pieces."""
    waiting, held = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            for part in _slices(text, size):
                waiting[lang].append(part)
                held += len(part)
                if held >= size:
                    yield from _split(waiting)
                    waiting, held = defaultdict(list), 0
    yield from _split(waiting)


def _split(waiting: dict[str, list[bytes]]) -> Iterator[tuple[str, list[bytes]]]:
    for lang, parts in waiting.items():
        yield lang, END.join(parts).replace(END, b" . ").split()


def _word_counts(batches):
    for lang, words in _words(batches, CHUNK_BYTES):
        counts = Counter(words)
        counts.pop(END, None)
        names = [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary())]
        yield pa.record_batch([*names, pa.array(list(counts.values()), pa.int64())], ["lang", "word", "n"])


def _numbered(words) -> tuple[dict[bytes, int], np.ndarray]:
    """A number for each distinct word, 0 for END, and the numbers of ``words``."""
    ids = defaultdict(count().__next__)
    ids[END]
    codes = np.fromiter(map(ids.__getitem__, words), np.int64)
    return ids, codes


def _suffixes(batches, groups: int, frequent: dict[str, set[bytes]]):
    """Each group's three-word suffixes with their counts, packed into one row per window.

    ``codes`` holds the three word numbers of every suffix, pointing into ``words``.
    """
    for lang, every in _words(batches, CHUNK_BYTES):
        known = frequent.get(lang, set())
        for at in range(0, len(every), WINDOW_WORDS):
            ids, codes = _numbered(every[at : at + WINDOW_WORDS + 2])
            vocabulary, v = list(ids), len(ids)
            codes = np.r_[codes, 0, 0]
            first, second, third = (codes[k : k + min(WINDOW_WORDS, len(every) - at)] for k in range(3))
            inside = (first > 0) & (second > 0)
            keys, counts = np.unique(((first * v + second) * v + third)[inside], return_counts=True)
            path = np.stack([keys // (v * v), keys // v % v, keys % v])
            hashes = np.fromiter(map(zlib.crc32, vocabulary), np.int64, v)
            often = np.fromiter((w in known for w in vocabulary), bool, v)
            # The prefix that decides the group grows while all its words are frequent.
            longer = often[path[0]]
            deal = hashes[path[0]] + longer * (31 * hashes[path[1]] + (longer & often[path[1]]) * 961 * hashes[path[2]])
            deal %= groups
            order = np.argsort(deal, kind="stable")
            edges = np.flatnonzero(np.r_[True, np.diff(deal[order]) != 0, True]) if len(order) else []
            rows = []
            for a, b in zip(edges[:-1], edges[1:]):
                mine = order[a:b]
                used, local = np.unique(path[:, mine], return_inverse=True)
                packed = b" ".join([vocabulary[k] for k in used.tolist()])
                rows.append((lang, int(deal[mine[0]]), packed, local.astype(np.int32).tobytes(), counts[mine].astype(np.int32).tobytes()))
            if rows:
                kinds = [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["lang", "part", "words", "codes", "counts"])


def _subtrees(table: pa.Table, frequent: dict[str, set[bytes]], least: int) -> pa.Table:
    """Phrases of one group with ``least`` occurrences or more.

    The paths under two frequent words are spread over groups, so these pairs
    are returned with whatever part of their count lies here.
    """
    lang = table.column("lang")[0].as_py()
    ids = defaultdict(count().__next__)
    ids[END]
    paths, counts = [], []
    for words, codes, n in zip(*(table.column(c).to_pylist() for c in ("words", "codes", "counts"))):
        names = np.fromiter(map(ids.__getitem__, words.split(b" ")), np.int64)
        paths.append(names[np.frombuffer(codes, np.int32).reshape(3, -1)])
        counts.append(np.frombuffer(n, np.int32))
    (first, second, third), counts = np.concatenate(paths, axis=1), np.concatenate(counts).astype(np.int64)
    vocabulary, v = list(ids), len(ids)
    # The tree level by level: the nodes below each first word, then the leaves below each node.
    nodes, node = np.unique(first * v + second, return_inverse=True)
    leaves, leaf = np.unique(node * v + third, return_inverse=True)
    leaf_totals = np.zeros(len(leaves), np.int64)
    np.add.at(leaf_totals, leaf, counts)
    above = leaves // v
    node_totals = np.zeros(len(nodes), np.int64)
    np.add.at(node_totals, above, leaf_totals)

    known = frequent.get(lang, set())
    often = np.fromiter((w in known for w in vocabulary), bool, v)
    pairs = np.flatnonzero((node_totals >= least) | (often[nodes // v] & often[nodes % v]))
    triples = np.flatnonzero((leaf_totals >= least) & (leaves % v > 0))
    a = np.r_[nodes[pairs], nodes[above[triples]]]
    c = [None] * len(pairs) + [vocabulary[k] for k in (leaves[triples] % v).tolist()]
    a, b = ([vocabulary[k] for k in x.tolist()] for x in (a // v, a % v))
    totals = np.r_[node_totals[pairs], leaf_totals[triples]]
    columns = [pa.array([lang] * len(a), pa.string()), *(pa.array(x, pa.binary()) for x in (a, b, c)), pa.array(totals)]
    return pa.table(columns, names=["lang", "a", "b", "c", "n"])


def phrase_counts(docs: DataFrame, least: int = 10, group_occurrences: int = GROUP_OCCURRENCES) -> tuple[DataFrame, DataFrame]:
    """``lang, word, n`` for all words, and ``lang, a, b, c, n`` for the phrases
    that occur ``least`` times or more; ``c`` is null in phrases of two words."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = texts.mapInArrow(_word_counts, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = stored(words, "collocations")
    total = words.agg(F.sum("n")).first()[0] or 0
    # At most total / group_occurrences words exceed the budget of a group.
    frequent = defaultdict(set)
    for row in words.where(F.col("n") > group_occurrences).collect():
        frequent[row.lang].add(bytes(row.word))
    frequent = dict(frequent)
    groups = max(2 * docs.sparkSession.sparkContext.defaultParallelism, -(-total // group_occurrences))
    packed = texts.mapInArrow(lambda b: _suffixes(b, groups, frequent), "lang string, part long, words binary, codes binary, counts binary")
    # As many partitions as groups, so that a task's share stays the same at every size.
    found = packed.repartition(groups, "lang", "part").groupBy("lang", "part").applyInArrow(
        lambda t: _subtrees(t, frequent, least), "lang string, a binary, b binary, c binary, n long"
    )
    phrases = found.groupBy("lang", "a", "b", "c").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return words, stored(phrases, "collocations")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, group_occurrences: int = GROUP_OCCURRENCES) -> DataFrame:
    """The ``top`` best phrases of each language by how strongly their words attract each other.

    A phrase of two or three words that occurs ``a >= least`` times scores
    ``1000000 * a * a / (l * r)``, rounded down, where it is cut into parts with
    ``l`` and ``r`` occurrences; of the possible cuts the weakest counts, the
    first one among equals. A phrase that is found inside a longer one in half
    of its occurrences or more is left out.

    Reads ``lang`` (null counts as ``und``) and ``text`` (null as empty); other
    columns are ignored and repeated rows count again. Phrases with equal scores
    are ordered by ``a``, then by their bytes. Returns ``lang, rank, phrase, a,
    l, r, n, score``, with ``n`` the words of the language; no rows without phrases.
    """
    words, phrases = phrase_counts(docs, least, group_occurrences)
    text = [F.col(c).cast("string") for c in "abc"]
    phrase = F.concat_ws(" ", *text)
    counts = words.where(F.col("n") >= least).select("lang", F.col("word").cast("string").alias("part"), "n")
    counts = counts.unionByName(phrases.where("c is null").select("lang", phrase.alias("part"), "n"))

    head, tail = F.concat_ws(" ", *text[:2]), F.concat_ws(" ", *text[1:])
    longer = phrases.where("c is not null").select("lang", F.explode(F.array(head, tail)).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))

    def cut(k: int, left, right):
        return F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))

    cuts = F.when(F.col("c").isNull(), F.array(cut(1, text[0], text[1]))).otherwise(F.array(cut(1, text[0], tail), cut(2, head, text[2])))
    parts = phrases.select("lang", phrase.alias("phrase"), F.col("n").alias("a"), F.explode(cuts).alias("cut"))
    parts = parts.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    parts = parts.select("lang", "phrase", "a", "cut.*")
    parts = parts.join(counts.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    parts = parts.join(counts.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Decimals of up to 38 digits keep the products exact.
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    parts = parts.withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * a * a).withColumn("under", l * r)
    parts = parts.withColumn("score", F.expr("over div under"))
    weakest = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the corpus."""
    return collocations(read(spark, data_dir, "documents"))
