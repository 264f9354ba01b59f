"""Phrase mining against plain counting in Python."""

import random
import re
from collections import Counter

import pytest

from encore.llm.collocations import collocations


def brute_force(rows, least, top):
    found = []
    rows = [("und" if lang is None else lang, text or "") for lang, text in rows]
    for lang in sorted({lang for lang, _ in rows}):
        f, n = Counter(), 0
        for text in (text for own, text in rows if own == lang):
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        kept = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(100 * f[p] >= 50 * a for p in f if len(p) == 3 and f[p] >= least and phrase in (p[:2], p[1:])):
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return found


def made_up_rows():
    """Made-up texts with a few very frequent words, odd marks, nulls and one long piece."""
    rng = random.Random(3)
    words = ["the", "The", "of", "é", "ß", "New", "york", "city", "x y", "#", "日本"] + [f"w{k}" for k in range(30)]
    weights = [60, 20, 40] + [8] * 8 + [1] * 30
    rows = [(None, None), ("en", ""), ("en", " \t\n"), ("de", "one"), ("", "new york new york"), (None, "a b c. a b c")]
    for k in range(300):
        parts = [w + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n"]) for w in rng.choices(words, weights, k=rng.randint(1, 60))]
        rows.append((rng.choice(["en", "en", "de", None]), "".join(parts)))
    return rows + [("en", "the of " * 3000)] + rows[:40]


@pytest.mark.parametrize("budget,top", [(50, 2000), (1_000_000, 7)])
def test_equals_plain_counting(spark, budget, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, lang, text, 1, "n") for k, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, n int, part string")
    got = collocations(docs.repartition(5), least=4, top=top, group_occurrences=budget)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, 4, top))


def test_long_texts_are_cut_only_between_pieces():
    from encore.llm.collocations import _slices

    text = b"one two, three four five. six! " + b"seven " * 9
    parts = list(_slices(text, 12))
    assert b".".join(parts) == text.replace(b",", b".").replace(b"!", b".")
    assert list(_slices(None, 12)) == [b""]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations(docs).collect() == []
