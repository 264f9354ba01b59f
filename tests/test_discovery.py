"""Similar artists, name matching and alias proposals against brute force."""

from __future__ import annotations

import random

import pytest

from encore.functions.names import normalize_name_text
from encore.operators import near_names


def most_similar(listeners, n, least):
    found = []
    for a, mine in listeners.items():
        scored = [(-len(mine & other) / len(mine | other), b) for b, other in listeners.items() if b != a and len(mine & other) >= least]
        for position, (score, b) in enumerate(sorted(scored)[:n]):
            found.append((a, position, b, len(mine & listeners[b]), -score))
    return sorted(found)


def edits(a, b):
    """0 for equal texts, 1 for one edit, 2 for more."""
    if a == b:
        return 0
    if len(a) == len(b):
        differ = [k for k in range(len(a)) if a[k] != b[k]]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
        return 1 if len(differ) == 1 or swapped else 2
    short, long = sorted((a, b), key=len)
    return 1 if any(long[:k] + long[k + 1 :] == short for k in range(len(long))) and len(long) == len(short) + 1 else 2


def proposals(catalog, aliases, plays):
    """Compare every name with every other."""
    target = {}
    for bad, good in aliases:
        target[bad] = max(good, target.get(bad, good))
    names, users = {}, {}
    for artist, name in catalog:
        if name is not None and target.get(artist, artist) == artist:
            names[artist] = max(name, names.get(artist, name))
    names = {a: normalize_name_text(n, True) for a, n in names.items()}
    names = {a: n for a, n in names.items() if n}
    for user, artist, count in plays:
        if count is not None:
            users.setdefault(target.get(artist, artist), set()).add(user)
    order = {a: (len(users.get(a, ())), -a) for a in names}
    near = {a: [b for b in names if b != a and edits(names[a], names[b]) < 2] for a in names}
    leaders = {a for a in names if all(order[b] < order[a] for b in near[a])}
    found = []
    for a in names:
        above = [b for b in near[a] if b in leaders]
        if a not in leaders and above:
            best = max(above, key=order.get)
            found.append((a, best, edits(names[a], names[best])))
    return sorted(found)


def test_proposed_aliases_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab c\u00e9", k=rng.randint(0, 5))) for _ in range(150)] + ["The A", "a, the", "\uff21b", "AB", "ba", "x" * 3000, "x" * 3001, None]
    catalog = [(k, rng.choice(texts)) for k in range(260)] + [(k, rng.choice(texts)) for k in range(30)]
    aliases = [(3, 4), (5, 5), (6, 7), (6, 2), (8, 9999)]
    plays = [(rng.randint(0, 40), int(rng.triangular(0, 260, 0)), rng.choice([None, 1])) for _ in range(600)]
    frames = [
        spark.createDataFrame(catalog, "artist_id long, artist_name string"),
        spark.createDataFrame(aliases, "bad_id long, good_id long"),
        spark.createDataFrame(plays, "user_id long, artist_id long, play_count long"),
    ]
    assert sorted(map(tuple, near_names.propose_aliases(*frames).collect())) == proposals(catalog, aliases, plays)


def name_matches(subs, catalog, aliases):
    target = {}
    for bad, good in aliases:
        target[bad] = max(good, target.get(bad, good))
    index, plays = {}, {}
    for artist, name in catalog:
        if name is not None:
            index.setdefault(normalize_name_text(name, True), set()).add(target.get(artist, artist))
    for s in {(s[0], s[2]) for s in subs if s[2] is not None}:
        artist = target.get(s[1], s[1])
        plays[artist] = plays.get(artist, 0) + 1
    found = []
    for submission, user, name in {(s[0], s[1], s[3]) for s in subs if s[2] is None}:
        norm = normalize_name_text(name, True)
        ids = index.get(norm, set()) if norm else set()
        best = max(ids, key=lambda a: (plays.get(a, 0), -a)) if ids else None
        found.append((submission, user, name, len(ids), best))
    return sorted(found)


def test_ambiguous_names_go_to_the_most_submitted_artist(spark):
    subs = [(1, 7, None, " the  A "), (1, 7, None, " the  A "), (2, None, None, None), (3, 7, None, " "), (4, 7, 11, "x"), (5, 7, 12, "x"), (6, 7, 12, None), (6, 7, 12, None)]
    catalog, aliases = [(10, "A, The"), (11, "THE a"), (9, "the a"), (13, None), (14, "")], [(12, 11)]
    got = near_names.match_by_name(
        spark.createDataFrame(subs, "submission_id long, user_id long, artist_id long, artist_name string"),
        spark.createDataFrame(catalog, "artist_id long, artist_name string"),
        spark.createDataFrame(aliases, "bad_id long, good_id long"),
    )
    assert sorted(map(tuple, got.collect())) == [(1, 7, " the  A ", 3, 11), (2, None, None, 0, None), (3, 7, " ", 0, None)]
