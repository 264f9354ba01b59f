"""Exact top-k search by inner product in M-trees.

Vectors are dealt to blocks, and each block builds an M-tree of its own: pages
of near vectors under a routing object, with the page's covering radius and
each vector's distance to the routing object. One more component gives all
vectors the same length, so that the nearest vectors are those with the highest
inner products and the triangle inequality bounds both pages and vectors.
Queries stream through every block; only its best ``k`` leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.corpus import read

#: Vectors of one block at most, on average; a task holds one block.
BLOCK_VECTORS = 100_000
#: Vectors per page of a tree.
PAGE_VECTORS = 256
#: Queries that are searched for together.
QUERY_BATCH = 4096


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] >= 2**53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)


def _distances(products: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(left[:, None] + right[None, :] - 2.0 * products, 0))


@dataclass
class Page:
    """Vectors under one routing object, by their distance to it."""

    routing: int
    ids: np.ndarray
    vectors: np.ndarray
    to_parent: np.ndarray


class MetricTree:
    """An M-tree over integer vectors: routing objects above pages of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page: int = PAGE_VECTORS):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.length2 = squares.max(initial=0.0)
        added = np.sqrt(self.length2 - squares)
        chosen = np.unique(np.linspace(0, len(ids) - 1, -(-len(ids) // page)).astype(np.int64))
        self.routing, self.routing_added = vectors[chosen], added[chosen]
        nearest, distance = np.zeros(len(ids), np.int64), np.zeros(len(ids))
        same = np.full(len(chosen), self.length2)
        for at in range(0, len(ids), 8192):
            part = slice(at, at + 8192)
            products = _products(vectors[part], self.routing) + np.outer(added[part], self.routing_added)
            to_all = _distances(products, np.full(products.shape[0], self.length2), same)
            nearest[part] = to_all.argmin(axis=1)
            distance[part] = to_all.min(axis=1)
        by_page = np.lexsort((distance, nearest))
        edges = np.flatnonzero(np.r_[True, np.diff(nearest[by_page]) != 0, True])
        self.pages = []
        for a, b in zip(edges[:-1], edges[1:]):
            # A crowd of near or equal vectors fills several pages under one routing object.
            for at in range(a, b, 2 * page):
                rows = by_page[at : min(at + 2 * page, b)]
                self.pages.append(Page(int(nearest[rows[0]]), ids[rows], vectors[rows], distance[rows]))
        self.above = np.array([p.routing for p in self.pages])
        self.inner = np.array([p.to_parent[0] for p in self.pages])
        self.radius = np.array([p.to_parent[-1] for p in self.pages])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, vector id and score of each query's ``k`` best vectors but its own."""
        squares = (queries.astype(np.float64) ** 2).sum(axis=1)
        to_routing = _distances(_products(queries, self.routing), squares, np.full(len(self.routing), self.length2))
        to_page = to_routing[:, self.above]
        # Nothing in a page is nearer than its ring around the routing object.
        bound = np.maximum(np.maximum(to_page - self.radius, self.inner - to_page), 0)
        best_first = np.argsort(bound, axis=1, kind="stable")
        slack = 1e-6 * (1 + self.length2 + squares.max(initial=0.0)) ** 0.5
        least = np.full(len(ids), np.iinfo(np.int64).min)  # score of the k-th best so far
        reach = np.full(len(ids), np.inf)  # and its distance
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        seen, step = 0, 1
        while seen < len(self.pages):
            # Each query opens its next best pages, twice as many each time.
            at = best_first[:, seen : seen + step]
            rows = np.repeat(np.arange(len(ids)), at.shape[1])
            pages = at.ravel()
            open_ = bound[rows, pages] <= reach[rows] + slack
            rows, pages = rows[open_], pages[open_]
            if not len(rows):
                break
            order = np.argsort(pages, kind="stable")
            edges = np.flatnonzero(np.r_[True, np.diff(pages[order]) != 0, True])
            found = [best]
            for a, b in zip(edges[:-1], edges[1:]):
                page, who = self.pages[pages[order[a]]], rows[order[a:b]]
                away = to_page[who, pages[order[a]]]
                # Vectors whose distance to the routing object differs too much from the queries' are not compared.
                low = np.searchsorted(page.to_parent, (away - reach[who]).min() - slack)
                high = np.searchsorted(page.to_parent, (away + reach[who]).max() + slack, "right")
                scores = _products(queries[who], page.vectors[low:high])
                near, which = np.nonzero(scores >= least[who][:, None])
                other = page.ids[low:high][which]
                own = other == ids[who[near]]
                found.append((who[near][~own], other[~own], scores[near, which][~own]))
            row, vector, score = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((vector, -score, row))
            row, vector, score = row[order], vector[order], score[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            best = tuple(x[place < k] for x in (row, vector, score))
            last = place == k - 1
            least[row[last]] = score[last]
            reach[row[last]] = np.sqrt(np.maximum(squares[row[last]] + self.length2 - 2.0 * score[last], 0))
            seen, step = seen + step, 2 * step
        return ids[best[0]], best[1], best[2]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of a matrix; short ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(batches, k: int, width: int) -> Iterator[pa.RecordBatch]:
    """Build the tree of each block from its first rows and search it for the rest."""
    block, tree, kept, asked = None, None, [], []

    def answers():
        nonlocal tree, kept
        if tree is None and kept:
            tree, kept = MetricTree(*(np.concatenate(x) for x in zip(*kept))), []
        if tree is not None and asked:
            ids, queries = (np.concatenate(x) for x in zip(*asked))
            for at in range(0, len(ids), QUERY_BATCH):
                found = tree.search(ids[at : at + QUERY_BATCH], queries[at : at + QUERY_BATCH], k)
                yield pa.record_batch([pa.array(x) for x in found], ["query_id", "vec_id", "score"])
        asked.clear()

    for batch in batches:
        blocks, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asks"))
        ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), width)
        edges = np.flatnonzero(np.r_[True, (np.diff(blocks) != 0) | (np.diff(asks.astype(np.int8)) != 0), True]) if len(ids) else []
        for a, b in zip(edges[:-1], edges[1:]):
            if blocks[a] != block:
                yield from answers()
                block, tree, kept = blocks[a], None, []
            (asked if asks[a] else kept).append((ids[a:b], vectors[a:b]))
            if asks[a] and sum(len(x) for x, _ in asked) >= QUERY_BATCH:
                yield from answers()
    yield from answers()


def top_k_by_product(vectors: DataFrame, is_query: Column, k: int = 20, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """The ``k`` vectors with the highest inner products with each query, exactly.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of integers; other
    columns may serve in ``is_query``, which marks the rows to search for. All
    rows but those with the query's own ``vec_id`` are candidates. Ties go to
    the smaller ``vec_id``. Rows without ``vec_id`` or vector, or with a null
    component, take no part; of vectors of different lengths the missing
    components count as 0. A repeated query is answered once, repeated
    candidates each have their place. Returns ``query_id, rank`` (from 1),
    ``vec_id, score``; fewer than ``k`` rows where there are fewer candidates.
    """
    usable = vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    usable = usable.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    total, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    spark = vectors.sparkSession
    blocks = max(1, -(-total // block_vectors), min(spark.sparkContext.defaultParallelism, total // PAGE_VECTORS))
    queries = usable.where("asks").dropDuplicates(["vec_id"])
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = usable.withColumn("asks", F.lit(False)).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    rows = rows.unionByName(queries.withColumn("block", every_block))
    rows = rows.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks")
    found = rows.mapInArrow(lambda b: _search(b, k, width or 0), "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantised(vector: Column, scale: int = 64) -> Column:
    """Integer components ``floor(scale * x)``; null where a component is null or not finite."""
    components = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, components)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    table = read(spark, data_dir, "embeddings")
    vectors = table.select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k_by_product(vectors, F.col("vec_id") % 20 == 0)
