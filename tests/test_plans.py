"""Physical plans: no Python evaluation, no Cartesian products, top-k trimmed before the shuffle,
and scans reading only the columns an analysis needs."""

from __future__ import annotations

import pytest

from reviewscope.plans import catalog

PLAIN = ["yearly_top_product_words", "yearly_top_product_words_skip", "top_products_per_year",
         "top_words_per_product", "word_counts", "product_year_counts", "co_liking_pairs",
         "affine_user_pairs", "product_triple_groups", "user_neighbourhoods", "user_baskets",
         "review_utilities", "top_users", "parse_review_csv", "parse_reviews_by_header",
         "parse_vote_extract", "top_products_per_year_approx"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_or_cartesian(spark, root, name):
    plan = plan_of(getattr(catalog, name)(spark, f"{root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["top_products_per_year", "top_words_per_product"])
def test_top_k_is_trimmed_before_the_shuffle(spark, root, name):
    plan = plan_of(getattr(catalog, name)(spark, f"{root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_appreciation_scan_reads_three_columns(spark, root):
    plan = plan_of(catalog.review_utilities(spark, f"{root}/sf0.001"))
    assert "ReadSchema: struct<id:bigint,user_id:string,helpful_num:int,helpful_den:int>" in plan


def test_likes_filter_reaches_the_scan(spark, root):
    plan = plan_of(catalog.distinct_likes(spark, f"{root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(score), GreaterThanOrEqual(score,4)" in plan


def test_affine_pairs_are_complete_without_a_join(spark, root):
    plan = plan_of(catalog.affine_user_pairs(spark, f"{root}/sf0.001"))
    assert "Join" not in plan and plan.count("Exchange") == 1  # only the baskets are shuffled
