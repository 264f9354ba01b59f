"""Corpus jobs against brute-force versions, round trips and labels, on small made-up rows."""

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken

from encore.llm import byte_bpe, cotraining, exact_dedup, html_text, jaccard, mixing
from encore.llm import quality_rules, substring_dedup, token_files, toxicity
from encore.llm.boosted_trees import fit_trees
from encore.llm.corpus import WORD
from encore.llm.labelled import predict_logistic

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string, digest string"
LABELS = "doc_id long, quality int, toxic int"


def _texts() -> list:
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rnd.choices(words, k=rnd.choice([3, 30, 90]))) for _ in range(40)]
    passage = " ".join(rnd.choices(words, k=30))
    texts += [texts[1], texts[2], texts[2].upper(), None, "", " \n", "one", "A\tb c", passage + " x " + passage]
    for i in range(12):  # near copies and shared passages
        near = (texts[5] + " " + texts[6]).split()
        near[i % len(near)] = "changed"
        texts += [" ".join(near), f"a{i} {passage} b{i}"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # The last two columns clash with names that the jobs use themselves.
    rows = [(i, t, None if i % 7 else "en", None if i % 5 else "s", None, "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS)


def test_exact_copies(docs):
    texts = [t or "" for t in _texts()]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs).collect()}
    last = {t: i for i, t in enumerate(texts)}
    assert got == {i: (last[t], texts.count(t), last[t] == i) for i, t in enumerate(texts)}


def test_one_of_each_near_duplicate_group_stays(docs):
    component = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()}
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))


def test_repeats_removed_as_by_a_plain_scan(docs):
    seen, want = set(), {}
    for i, t in enumerate(_texts()):
        words = WORD.findall(t or "")
        covered = set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                covered.update(range(s, s + 20))
            seen.add(window)
        want[i] = " ".join(w for k, w in enumerate(words) if k not in covered)
    assert {r.doc_id: r.text for r in substring_dedup.remove_repeats(docs).collect()} == want


def test_bpe_equals_library():
    bpe = byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    bpe.leaf = 5  # many joins
    ranks = {t: i for i, t in bpe.tokens.items()}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(1)
    parts = ["a", "th", "ing", "é", "ß", "A", "  ", "\n", "1", "!", "漢", "'s", "<|endoftext|>"]
    for k in range(500):
        text = "".join(rnd.choices(parts[:4] if k % 2 else parts, k=rnd.randrange(200)))
        assert bpe.encode(text) == library.encode_ordinary(text)
        assert bpe.decode(bpe.encode(text)) == text.encode()


def test_bpe_of_many_words_beside_a_long_run():
    bpe = byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    words = "some words " * 1500
    for run in ("aGk3" * 9000, "漢字かな。" * 6000, "x" * 40000):
        for text in (words + run, run + " " + words, words + run + " end", words + run + " " + words):
            assert bpe.encode(text) == bpe.library.encode_ordinary(text)


def test_words_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    encoder, library = token_files.WordEncoder(path), token_files._tokenizer(path)
    rnd = random.Random(6)
    parts = ["the", "The", "it's", " ", " ", "\t", "\r\n", "\xa0", "\x1c", "\x85", "\u0301", "e", "\u03a3", "\u0130", "\u1100", "\u1161", "12", "!?", "'", "\u6f22", "<|endoftext|>", "\u3000", "\U0001f600"]
    for _ in range(3000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(30)))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_round_trip(spark, docs, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer)
    rows = sorted(token_files.token_index(spark, str(tmp_path / "t")).collect())
    want, start = [list(i) for i in map(lambda t: token_files._tokenizer(tokenizer).encode(t or "", add_special_tokens=False).ids, _texts())], 0
    for row, ids in zip(rows, want, strict=True):
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        assert row.ids_crc32 == zlib.crc32(np.array([*ids, 1], "<u4").tobytes())
        start += row.n_tokens
    assert token_files.read_document(spark, str(tmp_path / "t"), 7) == [*want[7], 1]


def test_main_text():
    page = (
        "<head><title>T</title></head><nav><a>Menu</a></nav><div class='ad'>Buy.</div><article><h1>A &amp; B</h1>"
        "<p><b>First, \n one.<p>Second.</p></article><div class='comments'><p>I disagree, strongly.</p></div><footer>F</footer>"
    )
    assert html_text.main_text(page) == "A & B\nFirst, one.\nSecond."
    assert html_text.main_text("") == ""


def test_main_text_keeps_short_parts_of_the_article():
    long = "A long sentence, with some commas, that goes on. " * 20
    text = long.strip()
    page = "<body><div>Log in</div>{}<footer>F</footer></body>"
    for tag in ("article", "main"):
        html = page.format(f"<{tag}><h1>Title</h1><div><p>{long}</p></div></{tag}>")
        assert html_text.main_text(html) == f"Title\n{text}"
    html = page.format(f"<div><h1>Title</h1><p>Intro</p><div><p>{long}</p></div></div>")
    assert html_text.main_text(html) == f"Title\nIntro\n{text}"
    assert html_text.main_text(f"<body><p>{long}</p><ul><li>One</li></ul></body>") == f"{text}\nOne"


def test_main_text_inside_marked_wrappers():
    article = "<article><p>First, one.</p></article>"
    for name in ("site no-sidebar", "has-banner", "with-comments", "social-science", "sidebar", "page-menu"):
        assert html_text.main_text(f'<div class="{name}">{article}<div class="site-footer">F, f.</div></div>') == "First, one."
    assert html_text.main_text("<div class='sidebar'><p>Most of it, by far.</p></div><p>Few.</p>").startswith("Most")
    comments = "<div class='comments'><article><p>No.</p></article></div>"
    assert html_text.main_text(f"<div><p>First, one.</p></div>{comments}") == "First, one."


def test_main_text_keeps_marked_headings_and_leaves_teasers_out():
    long = "A long sentence, with some commas, that goes on. " * 20
    text = long.strip()
    headings = '<h2 id="social-media">Social media</h2><p class="notice">Short.</p><h2 id="related">Related work</h2>'
    page = f"<body><article><h1>T</h1><p>{long}</p>{headings}</article>{{}}</body>"
    want = f"T\n{text}\nSocial media\nShort.\nRelated work"
    assert html_text.main_text(page.format("<article><h2>Next</h2><p>Read this, too.</p></article>")) == want
    plain = f"<body><div><p>We use cookies.</p></div><div><h1>T</h1><p>{long}</p>{headings}</div></body>"
    assert html_text.main_text(plain) == want


def test_broken_pages_take_little_time():
    begin = time.perf_counter()
    for broken in ("<div>a", "<b>a", "</i>a", "<p><i>a", "<article>a", "<header>a", "<td>a"):
        found = html_text.main_text("<div>" * 4000 + broken * 8000).count("a")
        assert found == 8000 or broken == "<header>a"
    assert time.perf_counter() - begin < 10


def test_clashing_columns_in_mixing(spark):
    rows = spark.createDataFrame([(k, "abc", "s", 1, 2, 3) for k in range(300)], "doc_id long, text string, source string, steps int, rate int, mix_source int")
    mixed = mixing.mix_sources(rows)
    assert mixed.columns == rows.columns and {tuple(r)[3:] for r in mixed.collect()} == {(1, 2, 3)}


def test_poisson_steps_and_mixing(spark, docs):
    assert np.allclose(mixing.poisson_steps(1.0)[:3], [0.36788, 0.73576, 0.91970], atol=1e-5)
    rows = [(i, "abcd", None, "a" if i % 4 else "b", 4, "", "") for i in range(8000)]
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), weights).groupBy("source").count().collect()
    assert all(abs(r["count"] - 4000) < 300 for r in mixed)
    assert mixing.mix_sources(docs).columns == docs.columns


def test_trees_keep_their_direction():
    rnd = np.random.default_rng(1)
    x = rnd.random((600, 2))
    y = (np.sin(9 * x[:, 0]) + x[:, 1] > 0.8).astype(int)
    line = np.column_stack([np.linspace(0, 1, 99), np.full(99, 0.5)])
    assert (np.diff(fit_trees(x, y, [1, 0]).predict(line)) >= -1e-12).all()


def test_quality_counts_equal_a_plain_count(spark, docs):
    """Every pair of windows and of lines is compared; some made-up texts repeat passages that overlap."""
    extra = ["a b c d e a b c d e a b", "x " * 9, "x " * 10, "l 1\nl 1\n \n \nl 1\r\nl 1", "# $%& <|>*\xa0#", "q w e r t " + "y u i o p " * 2]
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()] + [(900 + k, t) for k, t in enumerate(extra)]
    want = {}
    for i, text in rows:
        words, lines = WORD.findall(text or ""), (text or "").split("\n")
        windows = [words[k : k + 5] for k in range(len(words) - 4)]
        repeated = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(5)}
        same = sum(bool(WORD.search(x)) and x in lines[:k] for k, x in enumerate(lines))
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want[i] = (len(words), len("".join(words)), symbols, same, len(repeated), failed)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    none = spark.createDataFrame([], LABELS)
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(frame, none).collect()}
    assert {i: tuple(r)[1:7] for i, r in got.items()} == want
    assert all(r.kept != r.base_failed for r in got.values())  # without labels the counts decide alone


def test_digests_of_ids_and_texts(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    library = byte_bpe.ByteBpe.from_file(path).library
    want = {}
    for i, text in enumerate(t or "" for t in _texts()):
        ids = np.array(library.encode_ordinary(text), "<u4")
        want[i] = (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert {r[0]: tuple(r)[1:4] for r in byte_bpe.token_digests(docs, path).collect()} == want


def test_distinct_share_covers_the_whole_text():
    clean = [f"w{i % 300}" for i in range(1000)]
    assert quality_rules.distinct_share(clean) == quality_rules.distinct_share(clean[:200]) == 1
    at = list(quality_rules.FEATURES).index("distinct_share")
    for n, share in ((300, 0.7525), (1000, 0.204)):  # the text turns into one word after the first 200
        text = " ".join(clean[:200] + ["again"] * (n - 200))
        assert quality_rules.text_statistics(text)[1][at] == pytest.approx(share)
    assert quality_rules.distinct_share([]) == 0


def test_learned_scores_on_held_out_rows(spark):
    """Made-up texts: symbols mark poor ones, one invented insult marks toxic ones."""
    rnd = random.Random(2)
    rows, labels = [], []
    for i in range(800):
        poor, toxic = i % 5 == 0, i % 6 == 0
        words = [rnd.choice("the of and to in is that for".split()) + rnd.choice("abcdef") for _ in range(40)]
        words = [w + "$$$" for w in words] if poor else words
        words[rnd.randrange(40)] = "blorgface" if toxic else "friend"
        rows.append((i, " ".join(words), "en", "s", 200, "", ""))
        labels.append((i, int(not poor), int(toxic)))
    frame = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame(labels, LABELS)
    part = known.where("doc_id % 4 <> 1")
    truth = {i: (q, t) for i, q, t in labels}
    for scored in (quality_rules.apply_quality_rules(frame, part), cotraining.classify_quality(frame, part)):
        assert all(r.kept == bool(truth[r.doc_id][0]) for r in scored.collect() if r.doc_id % 4 == 1)
    held = [r for r in toxicity.score_toxicity(frame, known).collect() if r.held_out]
    assert held and sum(r.predicted == truth[r.doc_id][1] for r in held) > 0.95 * len(held)


def test_views_learn_from_all_confident_documents(spark, docs):
    rows = docs.collect()
    text = np.array([cotraining.text_view(r.text or "") for r in rows])
    meta = np.array([cotraining.metadata_view(r.lang, r.source, r.n_chars) for r in rows])
    rnd = np.random.default_rng(3)
    weights = [rnd.normal(0, 3, v.shape[1] + 1) for v in (text, meta)]
    got = cotraining.confident_losses(docs.repartition(5), weights, confident=0.8)
    chances = [predict_logistic(w, v) for w, v in zip(weights, (text, meta))]
    for loss, v, p, other in zip(got, (text, meta), chances, chances[::-1]):
        sure = np.abs(other - 0.5) >= 0.3
        x = np.column_stack([v, np.ones(len(v))])[sure]
        assert loss.rows == sure.sum() > 0
        assert np.allclose(loss.gradient, x.T @ (p - (other > 0.5))[sure], atol=1e-5)
        assert np.allclose(loss.curvature, (x * (p * (1 - p))[sure][:, None]).T @ x, atol=1e-5)


def test_toxic_phrase_of_ordinary_words(spark):
    """Made-up texts: two harmless words are an insult only side by side, in this order."""
    rnd = random.Random(5)
    rows = []
    for i in range(900):
        words = [rnd.choice("abcdefgh") + rnd.choice("xyz") for _ in range(30)] + ["mud", "face"]
        rnd.shuffle(words)
        text = " ".join(words).replace("mud face", "face mud")
        rows.append((i, text.replace(words[3], words[3] + " mud face", 1) if i % 3 == 0 else text, i % 3 == 0))
    frame = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(7000, "mud ax face"), (7001, "ax mud face"), (7002, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(frame, labels).collect()}
    assert got[7001].score > got[7000].score and 0 <= got[7002].score < 0.5
    held = [(r.predicted, int(y)) for i, _, y in rows if (r := got[i]).held_out]
    assert sum(p == y for p, y in held) > 0.9 * len(held)


def test_evidence_grows_with_the_counts(spark):
    rows = [(n, e, a, b) for n in (1, 2) for e, a, b in ((1, 10**8, 10**8), (2, 0, 1), (3, 0, 40), (4, 3, 0))]
    model = toxicity.fit_ratios(spark.createDataFrame(rows, "length int, expression long, n0 long, n1 long"))
    common, once, often, ordinary, unknown = model._ratios(1, np.arange(1, 6, dtype=np.uint64))[1]
    assert ordinary < unknown < once < often and abs(common) < 0.01


def test_context_counts_equal_sets(spark):
    rows = [("One two one two", 0), ("one two", 1), ("one two", 1), ("", 1), ("two", 0)]
    seen = [{(w, v) for t, y in rows if y == c for v, w in zip(["", *t.lower().split()], t.lower().split())} for c in (0, 1)]
    want = sorted(tuple(sum(w == word for w, _ in s) for s in seen) for word in ("one", "two"))
    counts = toxicity.context_counts(spark.createDataFrame(rows, "text string, toxic int"))
    assert sorted((r.n0, r.n1) for r in counts.where("length = 1").collect()) == want


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    for job in (exact_dedup.find_copies, jaccard.near_duplicates, substring_dedup.remove_repeats, mixing.mix_sources):
        assert job(docs).count() == 0
    for job in (quality_rules.apply_quality_rules, cotraining.classify_quality, toxicity.score_toxicity):
        assert job(docs, labels).count() == 0
