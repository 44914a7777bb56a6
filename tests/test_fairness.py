"""Fair product scores against a dense solution of the same least-squares problem."""

from __future__ import annotations

import random

import numpy as np

from reviewscope.operators.fairness import fair_product_scores


def dense_solution(rows):
    """(reviews, mean score, fair score) per product, from one linear system over all users and products."""
    rated = [(u, p, s) for u, p, s in rows if None not in (u, p, s)]
    users, products = sorted({u for u, _, _ in rated}), sorted({p for _, p, _ in rated})
    mean = sum(s for _, _, s in rated) / len(rated)
    left, right = np.eye(len(users) + len(products)), np.zeros(len(users) + len(products))
    for u, p, s in rated:
        at = [users.index(u), len(users) + products.index(p)]
        left[np.ix_(at, at)] += 1
        right[at] += s - mean
    merit = np.linalg.solve(left, right)[len(users):]
    scores = {p: [s for _, q, s in rated if q == p] for p in products}
    return {p: (len(scores[p]), sum(scores[p]) / len(scores[p]), mean + m) for p, m in zip(products, merit)}


def found(spark, rows):
    df = spark.createDataFrame(rows, "user_id string, product_id string, score int")
    return {r.product_id: tuple(r)[1:] for r in fair_product_scores(df).collect()}


def test_equals_the_dense_solution(spark):
    rng = random.Random(4)
    rows = [(f"U{int(rng.paretovariate(0.7)) % 40}", rng.choice(["HOT", f"P{rng.randrange(30)}"]), rng.randint(1, 5)) for _ in range(400)]
    rows += rows[:20] + [(None, "P1", 5), ("U1", None, 5), ("U1", "P2", None), ("alone", "apart", 1), ("alone", "apart", 1), ("U1", "", 2)]
    actual, expected = found(spark, rows), dense_solution(rows)
    assert actual.keys() == expected.keys()
    for product, values in expected.items():
        np.testing.assert_allclose(actual[product], values, atol=1e-8, rtol=0)


def test_strict_reviewers_do_not_harm_a_product(spark):
    rows = [("strict", f"P{i}", 1) for i in range(9)] + [("mild", f"P{i}", 5) for i in range(9)] + [("strict", "A", 2), ("mild", "B", 4)]
    scores = found(spark, rows)
    assert scores["A"][1] < scores["B"][1] and scores["A"][2] > scores["B"][2]


def test_equal_scores_and_no_reviews(spark):
    assert found(spark, [("U", "P", 3), ("V", "P", 3), ("V", "Q", 3)]) == {"P": (2, 3.0, 3.0), "Q": (1, 3.0, 3.0)}
    assert found(spark, []) == {} == found(spark, [("U", "P", None)])
