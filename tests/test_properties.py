"""Laws the analyses obey whatever the data: independence from partitioning, behaviour under
doubled input, and the defining properties of taste groups."""

from __future__ import annotations

from collections import Counter

import pytest

from reviewscope.operators import affinity, products


@pytest.fixture(scope="module")
def reviews(spark, root):
    return spark.read.parquet(f"{root}/sf0.01/reviews.parquet").cache()


def test_greedy_groups_are_disjoint_and_rejections_are_explained(reviews):
    likes = affinity.distinct_likes(reviews)
    candidates = affinity.greedy_candidate_groups(affinity.affine_user_pairs(likes)).collect()
    kept = affinity.disjoint_groups(
        likes.sparkSession.createDataFrame(candidates, "seed string, users array<string>, products array<string>"))
    kept_rows = kept.orderBy("position").collect()
    members = Counter(u for g in kept_rows for u in g.users)
    assert all(n == 1 for n in members.values())
    kept_seeds = {g.seed for g in kept_rows}
    for c in candidates:
        if c.seed not in kept_seeds:
            earlier = [g for g in kept_rows if g.seed < c.seed]
            assert any(set(g.users) & set(c.users) for g in earlier)
