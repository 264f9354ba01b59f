"""The n-gram Jaccard join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from encore.llm import jaccard


def brute_force(rows, words=5, percent=80):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    return sorted((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))


def edited(rng, words, share):
    return [rng.choice("uvwxyz") * rng.randint(1, 6) if rng.random() < share else w for w in words]


def made_up_corpus(seed, families=12, copies=9):
    """Made-up texts: families of edited copies, many around the threshold."""
    rng = random.Random(seed)
    common = "this line stands in very many of the made up texts of this test".split()
    texts = [None, "", "  \n", "one", "One", "two words", "Two  words", "É b c d", "é b c d"]
    for _ in range(families):
        base = ["".join(rng.choices("abcdefg", k=rng.randint(1, 5))) for _ in range(rng.choice([6, 30, 80, 300]))]
        for _ in range(copies):
            texts.append(" ".join((common if rng.random() < 0.5 else []) + edited(rng, base, rng.choice([0, 0.01, 0.02, 0.04, 0.1]))))
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed,block,most,heavy", [(1, 4_000_000, 10_000, 1 / 256), (2, 700, 10_000, 1 / 256), (3, 4_000_000, 10_000, 0.05), (4, 4_000_000, 3, 1 / 256)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, seed, block, most, heavy):
    monkeypatch.setattr(jaccard, "BLOCK_TOKENS", block)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", most)
    monkeypatch.setattr(jaccard, "HEAVY_SHARE", heavy)
    rows = made_up_corpus(seed)
    docs = spark.createDataFrame([(i, t, i, 0) for i, t in rows], "doc_id long, text string, component_id long, set_id long")
    got = sorted(tuple(r) for r in jaccard.near_duplicates(docs).collect())
    assert got == brute_force(rows)


def test_trie_links_equal_all_pairs():
    rng = np.random.default_rng(5)
    for _ in range(50):
        base = rng.choice(1000, 40, replace=False)
        sets = [np.unique(np.where(rng.random(40) < rng.choice([0, 0.05, 0.15]), rng.integers(0, 2000, 40), base)) for _ in range(25)]
        root = list(range(25))
        for a in range(25):
            for b in range(a):
                if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b])):
                    root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
        assert jaccard.trie_links(sets, 80).tolist() == root


def test_large_blocks_keep_sets_at_the_threshold_together(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 2)
    sizes = [(k, n) for k, n in enumerate([1, 4, 5, 8, 10, 16, 20, 64, 80, 100, 125, 4000, 5000])]
    members = spark.createDataFrame([(7, k, n) for k, n in sizes] + [(8, 1, 4)], "hub long, set_id long, n long")
    tiles = {}
    for r in jaccard._tiles(members, 80).collect():
        tiles.setdefault((r.hub, r.band, r.a, r.b), set()).add(r.set_id)
    for a, n in sizes:
        for b, o in sizes:
            assert not 0.8 * n <= o <= n or any({a, b} <= t for t in tiles.values())
    assert tiles[8, -2, 0, 0] == {1}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    out = jaccard.near_duplicates(docs)
    assert out.columns == ["doc_id", "n_shingles", "component_id"] and out.count() == 0


def test_repeated_rows_and_missing_ids(spark):
    text = "a text of more than five words"
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (7, text.upper()), (9, None), (None, None)], "doc_id long, text string")
    got = jaccard.near_duplicates(docs).collect()
    assert len(got) == 6 and {r.component_id for r in got if r.n_shingles} == {4}
