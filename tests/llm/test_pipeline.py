"""The whole training-corpus pipeline on small made-up tables."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def _tables(spark, folder, rows, labels):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [], [])).count() == 0


def test_stages_take_effect(spark, tmp_path):
    """Made-up texts: symbols mark poor ones, some are copies or near copies, some are missing."""
    rnd = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        poor = i % 4 == 0
        words = [rnd.choice("the of and to in is that for".split()) + rnd.choice("abcdef") + "$$$" * poor for _ in range(60)]
        rows.append((i, " ".join(words), "en" if i % 9 else None, "s" if i % 5 else None, 300))
        labels.append((i, int(not poor), 0))
    good = [r for r in rows if r[0] % 4][:40]
    rows += [(1000 + r[0], r[1], *r[2:]) for r in good]
    rows += [(2000 + r[0], r[1] + " end", *r[2:]) for r in good]
    rows += [(3000, None, None, None, None), (3001, "", "en", "s", 0), (3002, None, "en", "s", None)]
    texts = {r[0]: r[1] or "" for r in rows}

    out = corpus_pipeline.run(spark, _tables(spark, tmp_path, rows, labels)).collect()
    ids = {r.doc_id for r in out}
    assert all(bytes(r.decoded).decode() == texts[r.doc_id] for r in out)
    assert len(ids) > 200 and sum(i < 600 and i % 4 == 0 for i in ids) < 10
    assert all(len(ids & {r[0], 1000 + r[0], 2000 + r[0]}) <= 1 for r in good)
    assert len(ids & {3000, 3001, 3002}) <= 1
