"""Exact polynomial, roots and vectors against numpy and fractions; whitened vectors against a plain computation."""

import random
from fractions import Fraction

import numpy as np
import pytest

from reviewscope.llm.polynomial import combine, eigenvectors, largest_roots, polynomial_modulo, primes_for
from reviewscope.llm.whitening import exact_products, fit_whitening, identity_error, usable_vectors, whiten, whitened_embeddings


def faddeev_leverrier(matrix):
    """Characteristic polynomial by exact fractions, constant term first."""
    n = len(matrix)
    a, m, c = np.array([[Fraction(x) for x in row] for row in matrix], dtype=object), np.zeros((n, n), dtype=object), [Fraction(1)]
    for k in range(1, n + 1):
        m = a.dot(m) + c[-1] * np.eye(n, dtype=int).astype(object)
        c.append(-np.trace(a.dot(m)) / k)
    return [int(x) for x in reversed(c)]


def spectrum(matrix, count):
    poly = combine({p: polynomial_modulo(matrix, p) for p in primes_for(matrix)})
    roots, shift = largest_roots(poly, count)
    return poly, [r / (1 << shift) for r in roots], eigenvectors(matrix, roots, shift)


@pytest.mark.parametrize("size,rank,scale", [(1, 1, 5), (2, 2, 10**9), (5, 5, 50), (7, 3, 50), (12, 12, 10**6)])
def test_spectrum_of_random_matrices(size, rank, scale):
    rng = random.Random(size * rank)
    b = np.array([[rng.randint(-scale, scale) for _ in range(rank)] for _ in range(size)], dtype=object)
    matrix = b.dot(b.T).tolist()
    poly, roots, vectors = spectrum(matrix, size)
    assert poly == faddeev_leverrier(matrix)
    assert len(roots) == rank
    dense = np.array(matrix, dtype=float)
    assert np.allclose(roots, np.linalg.eigvalsh(dense)[::-1][:rank], rtol=1e-9)
    assert np.allclose(vectors @ vectors.T, np.eye(rank), atol=1e-12)
    assert np.abs(dense @ vectors.T - vectors.T * roots).max() <= 1e-12 * dense.max() * size


def test_equal_and_nearly_equal_roots():
    _, roots, vectors = spectrum([[7, 0, 0, 0], [0, 7, 0, 0], [0, 0, 0, 0], [0, 0, 0, 3]], 4)
    assert roots == [7.0, 7.0, 3.0]
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-14) and np.allclose(vectors[:, 2], 0)
    big = 10**20
    _, roots, vectors = spectrum([[big + 1, 0], [0, big]], 2)
    assert np.allclose(np.abs(vectors), np.eye(2), atol=1e-15)
    assert spectrum([[0, 0], [0, 0]], 2)[1] == []


def test_products_of_large_entries_are_exact():
    rng = random.Random(3)
    x = np.array([[rng.randint(-2**40, 2**40) for _ in range(3)] for _ in range(50)], dtype=np.int64)
    assert (exact_products(x) == x.astype(object).T.dot(x.astype(object))).all()


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "own") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, whitened string")


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], [1e30] * 6]
    rows = data.tolist() + [data[0].tolist()] * 5 + odd
    vectors = usable_vectors(frame(spark, rows))
    model = fit_whitening(vectors, components=4)
    x = np.floor(1024 * np.array(rows[:305], dtype=float)) + 100000
    assert model.n == 305
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    got = {r.vec_id: r for r in whiten(vectors, model).collect()}
    assert sorted(got) == list(range(305))
    expected = (x - x.mean(axis=0)) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    actual = np.array([got[i].whitened for i in range(305)])
    assert np.allclose(np.abs(actual), np.abs(expected), atol=1e-9)
    sums = [int(s) for s in x.sum(axis=0)]
    for i in (0, 7, 304):
        assert int(got[i].deviation) == sum((305 * int(a) - s) ** 2 for a, s in zip(x[i], sums))
    assert identity_error(whiten(vectors, model), 4) < 1e-9


def test_tables_without_spread(spark):
    assert fit_whitening(usable_vectors(frame(spark, [None, [float("nan")]]))) is None
    equal = usable_vectors(frame(spark, [[1.0, 2.0]] * 3))
    model = fit_whitening(equal)
    assert model.n == 3 and model.roots == [] and [r.whitened for r in whiten(equal, model).collect()] == [[]] * 3
    line = usable_vectors(frame(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]]))
    assert len(fit_whitening(line).roots) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings_table(spark, root, folder):
    rows = whitened_embeddings(spark, f"{root}/{folder}").collect()
    n = rows[0].n
    assert len(rows) == 8 * n and {r.component for r in rows} == set(range(1, 9))
    assert rows[0].identity_error < 1e-9
    shares = {r.component: r.explained for r in rows}
    assert all(shares[k] >= shares[k + 1] for k in range(1, 8)) and sum(shares.values()) <= 1
