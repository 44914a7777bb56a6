"""Near copies against brute force over all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from reviewscope.llm import near_copies
from reviewscope.llm.components import connected_components
from reviewscope.llm.near_copies import keep_first_copies, link_near_copies, shingles, super_min_hash


def shingle_set(text, size):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size, percent):
    sets = [shingle_set(t, size) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = root(i), root(j)
                parent[a] = b
    first = {}
    for i, (doc_id, _) in enumerate(rows):
        first[root(i)] = min(first.get(root(i), doc_id), doc_id)
    return sorted((d, len(sets[i]), first[root(i)], d == first[root(i)]) for i, (d, _) in enumerate(rows))


def made_up_rows(seed):
    rng = random.Random(seed)
    rows, i = [], 0
    for _ in range(25):
        base = [f"W{rng.randint(0, 400)}" for _ in range(rng.randint(1, 150))]
        for _ in range(rng.randint(1, 7)):  # edits pile up, so some groups are chains
            rows.append((i * 7 % 1009, (" " if i % 3 else "\n ").join(base)))
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = f"w{rng.randint(0, 400)}"
            i += 1
    return rows + [(2000, None), (2001, ""), (2002, "two words"), (2003, "TWO words"), (2004, rows[0][1]), (2004, rows[0][1]), (2004, rows[30][1])]


def test_matches_brute_force(spark):
    for size, percent in ((3, 85), (5, 80)):
        rows = made_up_rows(size)
        df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("own"))
        assert sorted(map(tuple, link_near_copies(df, size, percent).collect())) == brute_force(rows, size, percent)
        kept = keep_first_copies(df, size, percent)
        assert kept.columns == df.columns
        expected = {r[2] for r in brute_force(rows, size, percent)}
        assert sorted(r.doc_id for r in kept.collect()) == sorted(expected)


def test_links_share_changes_against_any_leader():
    rng, unlinked = random.Random(7), 0
    for _ in range(6000):
        percent = rng.choice([80, 85])
        base = set(rng.sample(range(10**6), rng.randint(1, 60)))

        def edited(text, most):
            gone = set(rng.sample(sorted(text), rng.randint(0, min(len(text) - 1, most))))
            return text - gone | set(rng.sample(range(10**6), rng.randint(0, most)))
        x = edited(base, 12)
        y, leader = edited(x, 4), edited(base, 12)
        if 100 * len(x & y) < percent * len(x | y):
            continue
        as_set = [np.array(sorted(s), dtype=np.uint64) for s in (leader, x, y)]
        (x_linked, x_keys, x_first), (y_linked, y_keys, y_first) = (near_copies._changes(as_set[0], s, percent) for s in as_set[1:])
        assert x_linked == (100 * len(x & leader) >= percent * len(x | leader))
        if x_linked and y_linked or x == y:
            continue
        unlinked += 1
        listed = set(x_keys[:x_first].tolist()) & set(y_keys[:y_first].tolist())
        direct = set(x_keys[x_first:].tolist()) & set(y_keys[:y_first].tolist()) if y_linked else set(y_keys[y_first:].tolist()) & set(x_keys[:x_first].tolist())
        assert listed or (x_linked or y_linked) and direct
    assert unlinked > 500


def test_large_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SMALL_BLOCK", 3)
    rng, rows = random.Random(3), []
    base = [f"w{i}" for i in range(90)]
    for i in range(70):
        words = list(base) if i % 3 else rows[rng.randrange(len(rows))][1].split() if rows else list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = f"new{rng.randint(0, 10**6)}"
        rows.append((i, " ".join(words[:rng.choice([90, 90, 84, 75])])))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, link_near_copies(df, 3, 85).collect())) == brute_force(rows, 3, 85)


def test_signatures_estimate_similarity():
    words = [f"w{i}" for i in range(900)]
    hashes, begins = shingles([" ".join(words[:600]).encode(), " ".join(words[100:700]).encode(), b"", b"a b"], 1)
    signature = super_min_hash(hashes, begins, 128)
    assert abs((signature[0] == signature[1]).mean() - 500 / 700) < 0.12
    alone = super_min_hash(hashes[begins[3]:], np.array([0, 2]), 128)[0]
    assert (alone == signature[3]).all() and len({v >> 32 for v in alone.tolist()}) > 20


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 400), (500, 500)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 201), 1), 400: 400, 500: 400}


def test_missing_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c d"), (None, "A b c d"), (5, "x y z w"), (None, "x y z w")], "doc_id long, text string")
    got = [tuple(r) for r in link_near_copies(df, 3, 85).collect()]
    assert sorted(got, key=str) == sorted([(None, 2, None, True), (None, 2, None, False), (5, 2, 5, True), (None, 2, 5, False)], key=str)
    assert link_near_copies(df.limit(0)).count() == 0


def test_common_sizes(monkeypatch):
    monkeypatch.setattr(near_copies, "_COLUMNS", 7)
    rng = np.random.default_rng(8)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 40))).astype(np.uint64) for _ in range(30)]
    assert (near_copies.common_sizes(sets) == [[len(np.intersect1d(a, b)) if a is not b else (np.isin(a, np.concatenate([x for x in sets if x is not a]))).sum()
                                                for b in sets] for a in sets]).all()
