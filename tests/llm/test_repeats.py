"""Removal of repeated strings against a brute-force reading of its definition."""

import hashlib
import random
from collections import Counter

import pytest

from reviewscope.llm import repeats


def brute_force(rows, size):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[a:a + size] for _, t in texts for a in range(len(t) - size + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for a in range(len(t) - size + 1):
            if seen[t[a:a + size]] > 1:
                gone[a:a + size] = b"\1" * size
        runs = sum(1 for k in range(len(t)) if gone[k] and (k == 0 or not gone[k - 1]))
        out.append((i, len(t), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("index_strings", [4000, 3])
def test_matches_brute_force(spark, monkeypatch, index_strings):
    monkeypatch.setattr(repeats, "INDEX_STRINGS", index_strings)
    rng = random.Random(3)
    made_up = ["".join(rng.choice("abcdé \n") for _ in range(rng.randint(20, 200))) for _ in range(6)]
    rows = []
    for i in range(50):
        rows.append((i, "".join(rng.choice(made_up)[rng.randint(0, 9):] if rng.random() < 0.5
                                else "".join(rng.choice("abcdé \n") for _ in range(rng.randint(1, 60))) for _ in range(rng.randint(0, 5)))))
    rows += [(60, "ab" * 60), (61, "x" * 41), (62, "y" * 40), (63, None), (64, ""), (65, rows[3][1]), (65, rows[3][1]),
             (None, rows[4][1]), (3, rows[6][1]), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as text_key", "1 as copies")
    got = sorted(map(tuple, repeats.drop_repeated_strings(df, 40).collect()), key=str)
    assert got == brute_force(rows, 40)


def test_empty_table(spark):
    assert repeats.drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
