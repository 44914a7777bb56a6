"""Approximate analyses stay within their stated error against the exact ones."""

from __future__ import annotations

from collections import defaultdict

import pytest

from reviewscope.plans import catalog


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_top_products_estimate_within_one_percent(spark, root, folder):
    data_dir = f"{root}/{folder}"
    exact = defaultdict(dict)
    for r in catalog.product_year_counts(spark, data_dir).collect():
        exact[r.year][r.product_id] = r.review_count
    got = defaultdict(list)
    for r in catalog.top_products_per_year_approx(spark, data_dir).collect():
        got[r.year].append(r)
    for year, counts in exact.items():
        c10 = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
        rows = got[year]
        assert len(rows) <= 10
        names = {r.product_id for r in rows}
        for r in rows:
            assert counts[r.product_id] >= 0.99 * c10
            assert abs(r.review_count - counts[r.product_id]) <= 0.01 * counts[r.product_id]
        assert all(p in names for p, c in counts.items() if c > 1.01 * c10)
        ordered = sorted(rows, key=lambda r: (-r.review_count, r.product_id))
        assert [r.product_rank for r in ordered] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_pairs_are_exact_and_nearly_complete(spark, root, folder):
    data_dir = f"{root}/{folder}"
    exact = {(r.user_a, r.user_b): tuple(r.products) for r in catalog.affine_user_pairs(spark, data_dir).collect()}
    got = {(r.user_a, r.user_b): tuple(r.products) for r in catalog.affine_user_pairs_approx(spark, data_dir).collect()}
    assert all(exact.get(k) == v for k, v in got.items())
    assert len(got) >= 0.95 * len(exact)
