"""Near-duplicate documents: an exact Jaccard join over word n-grams.

Documents are sets of hashed n-grams. Equal sets are one class, joined once.

1. Every set lists its n-grams in one global order (rarest first) and keeps
   the part in which two linked sets must meet, so that only sets with a rare
   n-gram in common come together (``_prefixes``).
2. Sets that meet are stored as a trie, common n-grams first. One walk over
   it carries the overlap of the current path with the other sets; a subtree
   is skipped as a whole if its remaining length can't lift any set over the
   threshold, or if all sets that it could link are in one group already
   (``trie_links``).
3. Links become connected components.

No step caps a group: n-grams in a large share of the sets are ordered last
and never gathered by n-gram alone. Blocks beyond ``BLOCK_TOKENS`` or
``BLOCK_SETS`` are cut by size, as linked sets are of similar size, and then
into tiles that cover every pair of parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.corpus import read, stored
from encore.llm.words import mix, split_words, window_hashes

#: n-grams of the sets that one task compares.
BLOCK_TOKENS = 4_000_000
#: Sets that one task compares.
BLOCK_SETS = 10_000
#: n-grams in more than this share of the sets are ordered last.
HEAVY_SHARE = 1 / 256


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text (A-Z lower-cased)."""
    for _, split in split_words(texts):
        hashes = split.hashes(lower=True)
        grams = window_hashes(hashes, words)
        for a, b in zip(split.first[:-1].tolist(), split.first[1:].tolist()):
            found = grams[a : b - words + 1] if b - a >= words else window_hashes(hashes[a:b], b - a)[: b > a]
            found = np.sort(found)
            yield found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found


def set_id(grams: np.ndarray) -> int:
    """A 64-bit name of an n-gram set."""
    return int(mix(mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def meeting_sizes(n, percent: int):
    """For sets of ``n`` n-grams: how many of the first ones to look at, and
    how many of those a linked set must share.

    A linked set lacks at most ``n - ceil(n * percent / 100)`` of them. After
    that many misses plus ``spare(n)`` n-grams, two linked sets have met at
    least ``spare`` of the smaller one times.
    """
    kept = -(-n * percent // 100)
    return n - kept + n // 10 + 1, kept // 10 + 1


def _profiles(batches, words: int, percent: int):
    """A row per document, and a row per n-gram that is common in a batch."""
    for batch in batches:
        ids, sizes, names, heads = batch.column("doc_id"), [], [], []
        seen = set()
        for grams in shingle_sets(batch.column("text"), words):
            sizes.append(len(grams))
            names.append(set_id(grams))
            if names[-1] not in seen and len(grams):
                seen.add(names[-1])
                heads.append(grams[: meeting_sizes(len(grams), percent)[0]])
        yield pa.record_batch([ids, pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.nulls(len(ids), pa.int64())], ["doc_id", "n", "set_id", "gram"])
        if heads:
            grams, counts = np.unique(np.concatenate(heads), return_counts=True)
            often = counts >= max(4, len(seen) * HEAVY_SHARE / 2)
            grams, counts = grams[often].view(np.int64), counts[often]
            none = pa.nulls(len(grams), pa.int64())
            yield pa.record_batch([none, pa.array(counts), none, pa.array(grams)], ["doc_id", "n", "set_id", "gram"])


def _entries(batches, words: int, percent: int, heavy: np.ndarray):
    """The n-grams by which each set can meet others.

    ``heavy`` (sorted) is ordered after all others. ``need`` is the number of
    further shared n-grams that a set must have to be linked at all.
    """
    seen = set()
    for batch in batches:
        grams_out, names, needs, late = [], [], [], []
        for grams in shingle_sets(batch.column("text"), words):
            if not len(grams) or (name := set_id(grams)) in seen:
                continue
            seen.add(name)
            look, need = meeting_sizes(len(grams), percent)
            grams = grams[:look]
            if len(heavy):
                common = heavy[np.minimum(np.searchsorted(heavy, grams), len(heavy) - 1)] == grams
                last = grams[common][: max(0, int(common.sum()) - need + 1)]
                need = max(1, need - int(common.sum()))
                late.append(np.repeat([False, True], [len(grams) - common.sum(), len(last)]))
                grams = np.concatenate([grams[~common], last])
            else:
                late.append(np.zeros(len(grams), bool))
            grams_out.append(grams)
            names.append(np.full(len(grams), name, np.int64))
            needs.append(np.full(len(grams), need, np.int32))
        if names:
            yield pa.record_batch([pa.array(np.concatenate(x)) for x in ([g.view(np.int64) for g in grams_out], names, needs, late)], ["gram", "set_id", "need", "late"])


def _shared(batches):
    """Of one partition's n-grams, those that two or more sets hold."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    gram, name, need, late = (np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in parts]) for c in ("gram", "set_id", "need", "late"))
    order = np.lexsort((name, gram))
    gram, name, need, late = gram[order], name[order], need[order], late[order]
    once = np.r_[True, (gram[1:] != gram[:-1]) | (name[1:] != name[:-1])]
    gram, name, need, late = gram[once], name[once], need[once], late[once]
    edges = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1], True])
    holders = np.repeat(np.diff(edges), np.diff(edges))
    holders[late] = np.iinfo(np.int64).max
    keep = holders > 1
    for at in range(0, int(keep.sum()), 100_000):
        rows = np.flatnonzero(keep)[at : at + 100_000]
        yield pa.record_batch([pa.array(x[rows]) for x in (gram, name, need, holders)], ["gram", "set_id", "need", "holders"])


def _prefixes(docs: DataFrame, words: int, percent: int, heavy: np.ndarray) -> DataFrame:
    """``(gram, set_id)``: linked sets have one of these n-grams in common."""
    entries = docs.mapInArrow(lambda b: _entries(b, words, percent, heavy), "gram long, set_id long, need int, late boolean")
    deal = F.when(F.col("late"), F.xxhash64("gram", "set_id")).otherwise(F.col("gram"))
    shared = entries.repartition(deal).mapInArrow(_shared, "gram long, set_id long, need int, holders long")
    by_set = shared.groupBy("set_id").agg(F.collect_list(F.struct("holders", "gram")).alias("grams"), F.first("need").alias("need"))
    rarest = F.expr("slice(array_sort(grams), 1, size(grams) - need + 1)")
    return by_set.where("size(grams) >= need").select(F.explode(rarest).alias("g"), "set_id").select("g.gram", "set_id")


def trie_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set that links reach from it.

    ``sets`` hold distinct values. Sets a and b link when
    ``100 * |a & b| >= percent * |a | b|``.
    """
    m = len(sets)
    group = np.arange(m)
    sizes = np.fromiter(map(len, sets), np.int64, m)
    values, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(values), np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    ranks, owners = place[ranks], np.repeat(np.arange(m), sizes)
    by_rank = np.argsort(ranks, kind="stable")
    holders = owners[by_rank]  # the sets that hold each n-gram, n-gram by n-gram
    begin = np.searchsorted(ranks[by_rank], np.arange(len(values) + 1))
    in_two = int((counts > 1).sum())  # n-grams of a single set come last and never match
    bounds = np.r_[0, np.cumsum(sizes)]
    paths = [np.sort(ranks[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    paths = [p[: np.searchsorted(p, in_two)] for p in paths]
    # The trie in preorder: sorted paths, and the depth at which each leaves the one before.
    order = np.array(sorted(range(m), key=lambda k: paths[k].astype(">u4").tobytes()))
    depth = np.zeros(m, np.int64)
    for k in range(1, m):
        a, b = paths[order[k - 1]], paths[order[k]]
        same = a[: len(b)] == b[: len(a)]
        depth[k] = len(same) if same.all() else int(np.argmin(same))
    lengths = np.fromiter((len(paths[k]) for k in order), np.int64, m)

    # Subtrees to visit: their leaves, the depth of the node above, the sets
    # that may still link with a leaf, and the overlap of the path with those.
    stack = [(0, m, 0, np.arange(m), np.zeros(m, np.int64))]
    while stack:
        low, high, at, others, overlap = stack.pop()
        leaves = order[low:high]
        # What is left of the longest path bounds every overlap in the subtree.
        best = np.minimum(overlap + (lengths[low:high].max() - at), sizes[others])
        able = (100 + percent) * best >= percent * (sizes[others] + sizes[leaves].min())
        others, overlap = others[able], overlap[able]
        if not len(others) or ((group[others] == group[leaves[0]]).all() and (group[leaves] == group[leaves[0]]).all()):
            continue  # no link in the whole subtree, or none that joins two groups
        path = paths[leaves[0]]
        to = int(depth[low + 1 : high].min()) if high - low > 1 else len(path)
        if to > at:
            overlap = overlap + _overlap(path[at:to], begin, holders, m)[others]
        if high - low > 1:
            cuts = [low, *(np.flatnonzero(depth[low + 1 : high] == to) + low + 1).tolist(), high]
            # The largest subtree comes last, so that few overlaps wait at a time.
            for a, b in sorted(zip(cuts[:-1], cuts[1:]), key=lambda c: c[0] - c[1]):
                stack.append((a, b, to, others, overlap))
            continue
        linked = others[(100 + percent) * overlap >= percent * (sizes[others] + sizes[leaves[0]])]
        joined = np.unique(group[np.append(linked, leaves)])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return group


def _overlap(path: np.ndarray, begin: np.ndarray, holders: np.ndarray, m: int) -> np.ndarray:
    """How many n-grams of ``path`` each of ``m`` sets holds."""
    lengths = begin[path + 1] - begin[path]
    skip = np.repeat(begin[path] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) if len(path) else lengths
    return np.bincount(holders[skip + np.arange(len(skip))], minlength=m)


def _sets(batches, words: int):
    for batch in batches:
        found = list(shingle_sets(batch.column("text"), words))
        for at in range(0, len(found), 500):
            part = found[at : at + 500]
            offsets = np.r_[0, np.cumsum([len(x) for x in part])].astype(np.int32)
            grams = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(part).view(np.int64)))
            yield pa.record_batch([batch.column("set_id")[at : at + 500], pa.array([set_id(x) for x in part]), grams], ["set_id", "found", "grams"])


def _links(table: pa.Table, percent: int) -> pa.Table:
    names = table.column("set_id").to_numpy()
    grams = table.column("grams").combine_chunks()
    flat, bounds = grams.values.to_numpy(), grams.offsets.to_numpy()
    root = trie_links([flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])], percent)
    linked = root != np.arange(len(root))
    return pa.table({"src": names[linked], "dst": names[root[linked]]})


def _parts(members: DataFrame, *block: str) -> DataFrame:
    """Blocks too large for one task, and the parts to cut them into.

    At most one row per ``BLOCK_TOKENS`` n-grams or ``BLOCK_SETS`` sets, so the
    table is small enough for every task.
    """
    load = F.greatest(F.sum("n") / BLOCK_TOKENS, F.count("*") / BLOCK_SETS)
    return F.broadcast(members.groupBy(*block).agg(F.ceil(load).cast("int").alias("parts")).where("parts > 1"))


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """``(hub, band, a, b, set_id)``: the sets that each task compares.

    Takes ``hub, set_id, n``. Sizes of linked sets differ by less than the
    width of a band, so each set of a large block joins its own band and the
    one below.
    """
    width = math.log(100 / percent) + 0.001
    band = F.floor(F.log("n") / width).cast("int")
    bands = F.when(F.col("parts").isNull(), F.array(F.lit(-2))).otherwise(F.array(band - 1, band))
    banded = members.join(_parts(members, "hub"), "hub", "left").select("hub", "set_id", "n", F.explode(bands).alias("band"))
    parts = _parts(banded.where("band > -2"), "hub", "band")
    cut = banded.join(parts, ["hub", "band"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    cut = cut.withColumn("mine", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return cut.select("hub", "band", F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b"), "set_id")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of
    ``percent`` / 100 or more, exactly.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    input row: ``doc_id, n_shingles, component_id`` (the smallest ``doc_id``
    reachable by links). A text with fewer than ``words`` words is one n-gram.
    Null texts and texts without words have no n-grams and link with nothing.
    Repeated rows are equal sets; a row without ``doc_id`` keeps its place in
    the result and takes the component of its set.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(docs.mapInArrow(lambda b: _profiles(b, words, percent), "doc_id long, n long, set_id long, gram long"), "near_duplicates")
    profiles = found.where("set_id is not null").drop("gram")
    sets = profiles.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("rep"), F.max("n").alias("n"))
    # At most (n-grams looked at per set) / HEAVY_SHARE values, whatever the corpus size.
    least = profiles.count() * HEAVY_SHARE
    common = found.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    heavy = np.sort(np.array([r.gram for r in common.select("gram").collect()], np.int64).view(np.uint64))

    prefixes = stored(_prefixes(docs, words, percent, heavy), "near_duplicates")
    hubs = prefixes.groupBy("gram").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(prefixes.join(hubs, "gram").select("hub", "set_id").distinct(), "near_duplicates")

    wanted = members.select("set_id").distinct().join(sets, "set_id").select("set_id", F.col("rep").alias("doc_id"))
    grams = docs.join(wanted, "doc_id").mapInArrow(lambda b: _sets(b, words), "set_id long, found long, grams array<long>")
    grams = grams.where("set_id = found").dropDuplicates(["set_id"]).drop("found")

    tiles = _tiles(members.join(sets.select("set_id", "n"), "set_id"), percent)
    links = tiles.join(grams, "set_id").groupBy("hub", "band", "a", "b").applyInArrow(lambda t: _links(t, percent), "src long, dst long")

    groups = connected_components(links).withColumnRenamed("node", "set_id")
    least_id = groups.join(sets, "set_id").groupBy("component").agg(F.min("rep").alias("component_id"))
    linked = groups.join(least_id, "component").select("set_id", "component_id")
    named = sets.join(linked, "set_id", "left").select("set_id", F.coalesce("component_id", "rep").alias("component_id"))
    return (
        profiles.join(named, "set_id", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, in the columns of ``docs``; rows without an id stay."""
    later = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on 5-word shingles at 0.8."""
    return near_duplicates(read(spark, data_dir, "documents"))
