"""Benchmark items are found in whole, edited and moved copies, and clean documents left alone."""

import random

import numpy as np

from reviewscope.llm import decontamination
from reviewscope.llm.decontamination import align, drop_contaminated, find_benchmark_items


def plain_alignment(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_scores_equal_plain_alignment():
    rng = np.random.default_rng(3)
    for _ in range(40):
        item, regions = rng.integers(0, 6, 12), rng.integers(0, 6, (5, 20))
        assert align(item, regions)[0].tolist() == [plain_alignment(item, r) for r in regions]


def corpus(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7)))
    items = [(i, " ".join(rng.choice(["the", word(), word()]) for _ in range(rng.randint(12, 40)))) for i in range(30)]
    items += [(100, None), (101, ""), (102, "two words"), (103, "three rare words"), (3, items[3][1]), (3, items[3][1])]
    clean = lambda n: [rng.choice(["the", "of", "and", word()]) for _ in range(n)]
    rows, planted = [], set()
    for i in range(200):
        words = clean(rng.randint(0, 200))
        if i % 4 == 0:
            number = rng.randrange(30)
            copy = items[number][1].upper().split() if i % 8 else items[number][1].split()
            for k in reversed(range(rng.randint(5, 12), len(copy), 12)):  # edited here and there
                copy[k:k + 1] = [[], ["changed"], [copy[k], "added"]][rng.randrange(3)]
            at = rng.randint(0, len(words))
            words[at:at] = copy
            planted.add((i, number))
        rows.append((i, " ".join(words)))
    rows += [(500, None), (501, ""), (None, "so three rare words stood"), (502, "three rare"), (0, rows[0][1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as item_id", "doc_id as score")
    return documents, spark.createDataFrame(items, "item_id long, text string"), planted | {(None, 103)}


def test_planted_items_are_found(spark, monkeypatch):
    documents, benchmark, planted = corpus(spark)
    for chars in (4_000_000, 2000):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", chars)
        found = find_benchmark_items(documents, benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == planted and len(found) == len(planted) + 1
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in documents.collect()} - {d for d, _ in planted}


def test_evenly_edited_copies_are_found(spark):
    item = [f"w{i}" for i in range(20)]
    replaced = lambda n, first: " ".join("changed" if i % n == first else w for i, w in enumerate(item))
    copies = [replaced(n, first) for n in (4, 5) for first in range(n)]
    copies.append(" ".join(w + " added" * (i % 2) for i, w in enumerate(item)))  # no three words in a row are left
    copies = [c for c in copies if plain_alignment(item, c.split()) >= 10]
    assert len(copies) >= 8
    documents = spark.createDataFrame([(i, f"so it was {c} as we said") for i, c in enumerate(copies)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    for i in range(len(copies)):  # each as the only copy of the corpus
        assert find_benchmark_items(documents.where(f"doc_id = {i}"), benchmark).count() == 1, copies[i]
    assert find_benchmark_items(documents, benchmark).count() == len(copies)


def test_copy_position(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta"
    documents = spark.createDataFrame([(1, f"one two {item} three")], "doc_id long, text string")
    row = find_benchmark_items(documents, spark.createDataFrame([(5, item)], "item_id long, text string")).first()
    assert tuple(row) == (1, 5, 8, 8, 2, 10)


def test_empty_tables(spark):
    documents, benchmark, _ = corpus(spark)
    assert find_benchmark_items(documents.limit(0), benchmark).count() == 0
    assert find_benchmark_items(documents, benchmark.limit(0)).count() == 0
