"""Text measures against plain Python; the model on labels that need one measure, a pair, or can't be learned."""

import math
import random
import re

import numpy as np
import pytest

from reviewscope.llm.additive_model import document_quality_scores, fit_additive_model, score_documents
from reviewscope.llm.text_measures import MEASURES, measures


def plain(text):
    words, lines = re.findall(r"[^ \t-\r]+", text), [x for x in text.split("\n") if x]
    joined, pairs = "".join(words), list(zip(words, words[1:]))

    def share(a, b):
        return a / max(b, 1)

    out = {"length": math.log1p(len(words)), "word_length": share(len(joined), len(words)), "distinct_words": share(len(set(words)), len(words)),
           "repeated_pairs": share(len(pairs) - len(set(pairs)), len(pairs)), "line_words": math.log1p(share(len(words), len(lines))),
           "distinct_lines": share(len(set(lines)), len(lines)), "longest_word": math.log1p(max([len(w.encode()) for w in words], default=0)),
           "symbol_words": share(sum(w[-1] in "!?#*$%&|<>@^~=+_/\\{}[]" for w in words), len(words)),
           "capital_words": share(sum("A" <= w[0] <= "Z" for w in words), len(words))}
    for name, letters in {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "stop": ".,;:", "loud": "!?",
                          "symbol": "#*$%&|<>@^~=+_/\\{}[]"}.items():
        out[name] = share(sum(c in letters for c in joined), len(joined))
    return [out[m] for m in MEASURES]


def test_measures():
    rng = random.Random(5)
    texts = ["", " ", "\n", "a", "é!", "A b\nA b\n\nA b", "x" * 5000] + [
        "".join(rng.choice("aB9é😀 #!.\n ") for _ in range(rng.randint(0, 80))) for _ in range(200)]
    assert np.allclose(measures([t.encode() for t in texts]), [plain(t) for t in texts])
    assert measures([b""]).shape == (1, len(MEASURES))


def accuracy(x, y):
    model = fit_additive_model(x[::2], y[::2])
    return ((model.score(x[1::2]) >= 0.5) == y[1::2]).mean(), model


def test_one_measure_and_pairs_are_learned():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(6000, 4))
    assert accuracy(x, (np.abs(x[:, 2]) < 0.7).astype(float))[0] > 0.97  # no single cut does this
    right, model = accuracy(x, (x[:, 0] * x[:, 3] > 0).astype(float))  # no measure alone says anything
    assert right > 0.9 and (0, 3) in model.pair_tables


def test_too_few_labels():
    none = fit_additive_model(np.zeros((0, 0)), np.zeros(0))
    assert none.score(np.zeros((2, 14))).tolist() == [0.5, 0.5]
    assert fit_additive_model(np.ones((8, 2)), np.ones(8)).score(np.ones((1, 2)))[0] == pytest.approx(0.9)


def test_odd_tables(spark):
    documents = spark.createDataFrame([(1, None, "a"), (None, "x y", "b"), (2, "", "c"), (2, "", "c")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 7)], "doc_id long, quality int")
    rows = score_documents(documents, labels).collect()
    assert sorted((r.doc_id or 0, r.score, r.predicted) for r in rows) == [(0, 0.5, 1), (1, 0.5, 1), (2, 0.5, 1), (2, 0.5, 1)]
    assert score_documents(documents.limit(0), labels).count() == 0


def test_held_out_documents_are_judged_well(spark, root):
    folder = f"{root}/sf0.1"
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = document_quality_scores(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count() and all(0 <= r.score <= 1 for r in rows)
    judged = [(r.score, quality[r.doc_id]) for r in rows if r.held_out and r.doc_id in quality]
    good, bad = [s for s, q in judged if q == 1], [s for s, q in judged if q == 0]
    area = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    print(area, np.mean([(s >= 0.5) == q for s, q in judged]), len(bad))
    assert area > 0.97
