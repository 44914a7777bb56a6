"""Passage removal against a brute-force reading of its definition."""

import hashlib
import random
import re

from reviewscope.llm.passages import drop_repeated_passages


def brute_force(rows, size):
    words = [(i, re.findall(r"[^ \t-\r]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for a in range(len(w) - size + 1):
            key = tuple(w[a:a + size])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = {a + k for a in range(len(w) - size + 1) if first[tuple(w[a:a + size])] < i for k in range(size)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def made_up_rows(seed):
    """Random word sequences that share passages, repeat themselves and copy each other."""
    rng = random.Random(seed)
    vocabulary = ["a", "b", "Été", "the", "x1", "ß", "of"] + [f"w{i}" for i in range(60)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(10, 40))] for _ in range(6)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(passages)[rng.randint(0, 5):] if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 30))]
        rows.append((i * 3, rng.choice([" ", "  ", "\n", "\t "]).join(words)))
    rows += [(1000, rows[5][1]), (1001, rows[5][1]), (1001, rows[5][1]), (1002, None), (1003, ""), (1004, " \n "),
             (1005, "go " * 40), (1006, "go " * 39 + "on"), (1007, "go " * 12), (1005, rows[7][1])]
    return rows


def test_matches_brute_force(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as order_id", "1 as path")
        assert sorted(map(tuple, drop_repeated_passages(df).collect())) == brute_force(rows, 13)


def test_other_window_sizes(spark):
    rows = made_up_rows(3)
    long = [f"v{i}" for i in range(150)]
    rows += [(2000, " ".join(long)), (2001, " ".join(["new", *long[20:140], "end"])), (2002, " ".join(long[:70] + long[75:]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (2, 19, 50):
        assert sorted(map(tuple, drop_repeated_passages(df, size).collect())) == brute_force(rows, size)


def test_missing_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(None, text), (None, None), (4, text)]
    got = {(r.doc_id, r.n_words, r.n_removed) for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(4, 20, 0), (None, 20, 20), (None, 0, 0)}
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
