"""Exact per-user top-k retrieval by dot product, without scoring every pair.

Items with similar factors are put into one block, and each block knows the
range of every factor component and its largest norm. These bound the score that
a user can find there. Each user first searches the block with the highest
bound; its ``k``-th best score there is a floor for the final list. After that
it only visits the blocks whose bound reaches that floor. Few do: the factors of
popular items are long and those of the many rare ones short.

A cell of the search holds one block and a bounded number of its visitors, and
multiplies their factors with numpy. Blocks are cut by a bounded sample of the
items; that decides how much is searched, never what is found. Ties are broken
toward the lower item id everywhere, so the result is exact and deterministic.
It serves ALS factors, exact integer stand-in factors and a popularity score
alike, and per-user cutoffs.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir, ensure_workers_can_import

LEADERS = "user_id long, k long, item_id long, score double, position int"
#: Scores held in memory at once (32 MB).
CHUNK_SCORES = 4_000_000
#: Items that the cuts between blocks are learnt from.
SAMPLE_ITEMS = 100_000
#: Blocks have more items rather than being more than this (17 million items in blocks of 4,096).
MOST_BLOCKS = 4096


def _matrix(features: pa.ChunkedArray) -> np.ndarray:
    flat = features.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(features), -1)


def _with_norm(factors: np.ndarray) -> np.ndarray:
    return np.column_stack([factors, np.linalg.norm(factors, axis=1)])


def _cut(rows: np.ndarray, most: float, numbers):
    """A tree of cuts ``(column, value, below, above)`` whose leaves are ranges of block numbers.

    Rows are halved along their most varied column. Equal rows cannot be cut, so
    their leaf gets several blocks.
    """
    if len(rows) > most:
        column = int(rows.var(axis=0).argmax())
        value = np.median(rows[:, column])
        if value == rows[:, column].min():
            value = np.nextafter(value, np.inf)
        below = rows[:, column] < value
        if not below.all():
            return column, value, _cut(rows[below], most, numbers), _cut(rows[~below], most, numbers)
    blocks = [next(numbers) for _ in range(max(1, math.ceil(len(rows) / most)))]
    return range(blocks[0], blocks[-1] + 1)


def _place(rows: np.ndarray, spread: np.ndarray, tree) -> np.ndarray:
    """The block of each row; ``spread`` tells the blocks of one leaf apart."""
    if isinstance(tree, range):
        return tree.start + spread % len(tree)
    column, value, *sides = tree
    below = rows[:, column] < value
    out = np.empty(len(rows), np.int64)
    for side, chosen in zip(sides, (below, ~below)):
        out[chosen] = _place(rows[chosen], spread[chosen], side)
    return out


def _in_blocks(items: DataFrame, n_items: int, items_per_block: int) -> DataFrame:
    """The items with the number of their ``block``."""
    every = math.ceil(n_items / SAMPLE_ITEMS)
    sample = items.where(F.pmod(F.xxhash64("item_id"), F.lit(every)) == 0).select("features").toPandas()["features"]
    if sample.empty:
        return items.withColumn("block", F.lit(0))
    most = max(items_per_block, n_items / MOST_BLOCKS) * len(sample) / n_items
    tree = _cut(_with_norm(np.stack(sample).astype(np.float64)), most, count())

    @F.pandas_udf("int")
    def block(features: pd.Series, spread: pd.Series) -> pd.Series:
        return pd.Series(_place(_with_norm(np.stack(features).astype(np.float64)), spread.to_numpy(), tree))

    # Other bits of the hash than those that chose the sample.
    return items.withColumn("block", block("features", F.shiftrightunsigned(F.xxhash64("item_id"), 32)))


class _Bounds:
    """The highest score that a user can find in each block."""

    def __init__(self, placed: DataFrame):
        rank = len(placed.first()["features"])
        values = [F.col("features")[i].cast("double") for i in range(rank)]
        norm = F.sqrt(sum((v * v for v in values), F.lit(0.0)))
        rows = placed.groupBy("block").agg(
            F.array(*[F.min(v) for v in values]).alias("low"), F.array(*[F.max(v) for v in values]).alias("high"), F.max(norm).alias("norm")
        )
        rows = rows.orderBy("block").collect()
        self.blocks = np.array([r["block"] for r in rows])
        self.low, self.high = (np.array([r[c] for r in rows]) for c in ("low", "high"))
        self.norm = np.array([r["norm"] for r in rows])

    def __call__(self, features: pd.Series) -> np.ndarray:
        users = np.stack(features).astype(np.float64)
        longest = np.linalg.norm(users, axis=1)[:, None] * self.norm
        ranges = np.maximum(users, 0) @ self.high.T + np.minimum(users, 0) @ self.low.T
        # The margin covers the rounding of sums that are added up in another order.
        return np.minimum(longest, ranges) + 1e-12 * longest

    def parts(self, *columns: pd.Series):
        """The rows in parts whose bounds fit into memory."""
        step = max(1, CHUNK_SCORES // len(self.blocks))
        return (tuple(c.iloc[at : at + step] for c in columns) for at in range(0, len(columns[0]), step))


def _search_cell(users: pa.Table, items: pa.Table) -> pa.Table:
    """The best ``k`` items of one block that reach each visitor's ``least`` score."""
    found = [[np.empty(0, np.int64)] * 3 + [np.empty(0), np.empty(0, np.int32)]]
    if users.num_rows and items.num_rows:
        items = items.sort_by("item_id")
        users = users.sort_by("k")  # so that lists of like length are cut together
        item_ids, factors = items["item_id"].to_numpy(), _matrix(items["features"])
        step = max(1, CHUNK_SCORES // len(item_ids))
        found += [_search(users.slice(at, step), item_ids, factors) for at in range(0, users.num_rows, step)]
    columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
    return pa.table(columns, [c.split()[0] for c in LEADERS.split(", ")])


def _search(users: pa.Table, item_ids: np.ndarray, factors: np.ndarray) -> list[np.ndarray]:
    k, least = users["k"].to_numpy(), users["least"].to_numpy().copy()
    scores = _matrix(users["features"]) @ factors.T
    seen = users["seen"].combine_chunks()
    row = np.repeat(np.arange(len(k)), seen.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    scores[row, np.searchsorted(item_ids, seen.flatten().to_numpy(zero_copy_only=False))] = -np.inf
    # Without a floor yet, the k-th best score is one; all ties with it stay in.
    free = np.flatnonzero((least == -np.inf) & (k < len(item_ids)))
    if len(free):
        most = k[free].max()
        best = np.sort(np.partition(-scores[free], most - 1, axis=1)[:, :most], axis=1)
        least[free] = -best[np.arange(len(free)), k[free] - 1]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    score = scores[row, column]
    order = np.lexsort((column, -score, row))
    position = np.arange(len(row)) - np.searchsorted(row, row)
    order, position = order[position < k[row]], position[position < k[row]]
    row = row[order]
    return [users["user_id"].to_numpy()[row], k[row], item_ids[column[order]], score[order], position.astype(np.int32)]


def _leaders(visits: DataFrame, placed: DataFrame, seen: DataFrame | None, users_per_block: int) -> DataFrame:
    """Search the ``blocks`` that each user visits; the best ``k`` of each block."""
    spark = visits.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    visitors = visits.select(F.explode("blocks").alias("block")).groupBy("block").count().collect()
    # Enough cells to keep every core busy.
    most = max(1, min(users_per_block, sum(r["count"] for r in visitors) // (2 * parallelism)))
    parts = [(r["block"], math.ceil(r["count"] / most)) for r in visitors]
    n_tasks = max(1, min(sum(n for _, n in parts), 4 * parallelism))
    # One row per block.
    parts = F.broadcast(spark.createDataFrame(parts, "block int, parts int"))

    left = visits.select("user_id", "features", "k", "least", F.explode("blocks").alias("block"))
    if seen is None:
        left = left.withColumn("seen", F.lit(None).cast("array<bigint>"))
    else:
        # Few of the excluded items are in a block that their user visits.
        met = seen.join(left.select("user_id", "block"), ["user_id", "block"], "left_semi")
        left = left.join(met.groupBy("user_id", "block").agg(F.collect_list("item_id").alias("seen")), ["user_id", "block"], "left")
    left = left.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("user_id"), "parts").cast("int")).drop("parts")
    right = placed.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    left, right = (side.repartition(n_tasks, "block", "part").groupBy("block", "part") for side in (left, right))
    return left.cogroup(right).applyInArrow(_search_cell, LEADERS)


def top_k_items(
    users: DataFrame,
    items: DataFrame,
    exclude: DataFrame | None = None,
    users_per_block: int = 8192,
    items_per_block: int = 4096,
) -> DataFrame:
    """Each user's best ``k`` items by dot product, excluding given pairs.

    A cell of the search holds about ``items_per_block`` items and
    ``users_per_block`` users. Smaller blocks have closer bounds, so that fewer
    pairs are scored, but users visit more of them.

    users:   (user_id BIGINT, features ARRAY<numeric>, k BIGINT)
    items:   (item_id BIGINT, features ARRAY<numeric>), one row per item
    exclude: optional (user_id, item_id) pairs that may not be returned

    Returns (user_id, position INT from 0, item_id, score DOUBLE): the k best
    items of each user, score descending, ties to the lower item id; fewer
    when fewer items remain. Users without a factor get no rows.
    """
    spark = users.sparkSession
    ensure_checkpoint_dir(spark)
    ensure_workers_can_import(spark)
    # Both inputs are read several times; a reliable checkpoint computes each
    # once and cuts their lineage.
    users = users.where("k > 0 and features is not null").select("user_id", "features", F.col("k").cast("bigint").alias("k")).checkpoint()
    items = items.select("item_id", "features").checkpoint()
    n_items = items.count()
    if n_items == 0 or users.isEmpty():
        return spark.createDataFrame([], "user_id bigint, position int, item_id bigint, score double")
    one_block = n_items <= items_per_block
    placed = items.withColumn("block", F.lit(0)) if one_block else _in_blocks(items, n_items, items_per_block).checkpoint()
    seen = None
    if exclude is not None:
        seen = exclude.join(placed.select("item_id", "block"), "item_id").select("user_id", "block", "item_id")
    no_floor = F.lit(float("-inf"))
    if one_block:
        # The only block's lists are already final and in order.
        visits = users.withColumns({"least": no_floor, "blocks": F.array(F.lit(0))})
        return _leaders(visits, placed, seen, users_per_block).select("user_id", "position", "item_id", "score")

    seen = None if seen is None else seen.checkpoint()
    bounds = _Bounds(placed)

    @F.pandas_udf("int")
    def most_promising(features: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([bounds.blocks[bounds(part).argmax(axis=1)] for (part,) in bounds.parts(features)]))

    @F.pandas_udf("array<int>")
    def others(features: pd.Series, least: pd.Series, first: pd.Series) -> pd.Series:
        found = []
        for part, floor, searched in bounds.parts(features, least, first):
            open_ = (bounds(part) >= floor.to_numpy()[:, None]) & (bounds.blocks != searched.to_numpy()[:, None])
            found += [bounds.blocks[row] for row in open_]
        return pd.Series(found)

    users = users.withColumn("first", most_promising("features")).checkpoint()
    first = _leaders(users.withColumns({"least": no_floor, "blocks": F.array("first")}), placed, seen, users_per_block).checkpoint()
    # A user whose list is not full yet has no floor.
    floors = first.groupBy("user_id").agg(F.when(F.count("k") == F.max("k"), F.min("score")).alias("least"))
    visits = users.join(floors, "user_id", "left").withColumn("least", F.coalesce("least", no_floor))
    visits = visits.withColumn("blocks", others("features", "least", "first")).where(F.size("blocks") > 0).checkpoint()
    leaders = first.unionByName(_leaders(visits, placed, seen, users_per_block))
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("item_id"))
    ranked = leaders.withColumn("position", F.row_number().over(w) - 1)
    return ranked.where(F.col("position") < F.col("k")).select(
        "user_id", F.col("position").cast("int").alias("position"), "item_id", "score"
    )
