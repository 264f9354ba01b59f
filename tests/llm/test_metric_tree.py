"""Top-k search against a comparison with every vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.metric_tree import MetricTree, quantised, top_k_by_product


def brute_force(vectors, queries, k):
    found = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def made_up_vectors(rng, n, width, clusters):
    centres = rng.integers(-40, 40, (clusters, width))
    vectors = centres[rng.integers(0, clusters, n)] + rng.integers(-3, 4, (n, width))
    vectors[: n // 3] = centres[0]  # a third of all vectors are equal
    return vectors


@pytest.mark.parametrize("width,page", [(3, 8), (16, 32), (2, 500)])
def test_tree_finds_the_best(width, page):
    rng = np.random.default_rng(width)
    vectors = made_up_vectors(rng, 700, width, 12)
    ids = rng.permutation(5000)[:700]
    tree = MetricTree(ids, vectors, page)
    asked = rng.integers(0, 700, 40)
    got = tree.search(ids[asked], vectors[asked], 9)
    want = brute_force({int(i): v.tolist() for i, v in zip(ids, vectors)}, sorted(set(ids[asked].tolist())), 9)
    assert sorted(set(zip(*(x.tolist() for x in got)))) == sorted({(q, i, s) for q, _, i, s in want})


def test_clustered_vectors_leave_pages_unopened(monkeypatch):
    from encore.llm import metric_tree

    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-2, 3, (200, 4)) + centre for centre in (0, 500, -500)])
    tree = MetricTree(np.arange(600), vectors, 50)
    compared = []
    products = metric_tree._products
    monkeypatch.setattr(metric_tree, "_products", lambda a, b: compared.append(len(a) * len(b)) or products(a, b))
    tree.search(np.arange(200, 400), vectors[200:400], 5)
    assert sum(compared) < 200 * 600 / 2


def test_search_over_blocks_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    vectors = {i: v for i, v in enumerate(made_up_vectors(rng, 900, 5, 6).tolist())}
    vectors[3] = vectors[3][:2]
    vectors[20] = []
    vectors[21] = [2**40, 1, 2, 3, -(2**20)]
    rows = [*vectors.items(), (None, [1]), (5000, None), (5020, [1, None]), (20, [])]
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], "vec_id long, vector array<long>, block int, score int")
    got = top_k_by_product(table.where("vec_id is null or vec_id <> 20").union(table.where("vec_id = 20").limit(1)), F.col("vec_id") % 20 == 0, 7, 100)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(vectors, range(0, 900, 20), 7)


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    asks = F.col("vec_id") == 0
    assert [tuple(r) for r in top_k_by_product(table, asks).collect()] == [(0, 1, 1, 2)]
    assert top_k_by_product(table.where("vec_id = 0"), asks).collect() == []
    assert top_k_by_product(table.where("false"), asks).collect() == []


def test_quantised(spark):
    table = spark.createDataFrame(
        [(1, [0.5, -0.01]), (2, [float("nan")]), (3, [float("-inf")]), (4, [None]), (5, None), (6, [])], "i int, v array<float>"
    )
    got = {r.i: r.q for r in table.select("i", quantised(F.col("v")).alias("q")).collect()}
    assert got == {1: [32, -1], 2: None, 3: None, 4: None, 5: None, 6: []}
