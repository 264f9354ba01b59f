"""The conversation trie against plain sets of prefixes."""

import hashlib
import random

import pytest

from encore.llm import conversation_trie as trie


def brute_force(conversations):
    """``conversations``: {id: [(role, text), ...]}; every node from its definition."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    found = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = sorted(c for c in ids if len(conversations[c]) == len(path))
        found.append(
            (
                min(ids),
                len(path),
                min(members[path[:-1]]) if path else None,
                len(ids),
                sum(1 for p in members if p and p[:-1] == path),
                sum(1 for p in below if p not in parents),
                sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(found, key=str)


def made_up_conversations(seed):
    """Made-up conversations from few short turns, so that many begin alike."""
    rng = random.Random(seed)
    turns = [("user", "hi"), ("user", "é"), ("bot", "hi"), ("", ""), ("use", "rhi")]
    found = {c * 7 - 30: rng.choices(turns, [9, 3, 1, 1, 1], k=rng.choice([0, 1, 2, 3, 5])) for c in range(150)}
    found[5] = found[6] = rng.choices(turns, k=60)
    return found


@pytest.mark.parametrize("size", [4, 4096])
def test_equals_sets_of_prefixes(spark, size):
    conversations = made_up_conversations(size)
    rows = [(c, None if k == 0 else k, role or None, text or None, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, name int")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 5]], "conv_id long")
    got = trie.conversation_trie(turns, ids, size)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(conversations)


def test_repeated_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([(1, 2, "a", "x"), (1, 2, "a", "x"), (2, 2, "a", "x")], "conv_id long, turn int, role string, text string")
    got = {(r.depth, r.n_convs, r.n_children) for r in trie.conversation_trie(turns).collect()}
    assert got == {(0, 2, 1), (1, 2, 1), (2, 1, 0)}
    assert trie.conversation_trie(turns.where("false")).collect() == []
