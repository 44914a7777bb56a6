"""Recommendations and stored word weights beyond what the statements over the tables cover."""

from __future__ import annotations

import tempfile
from reviewscope.operators.wording import PRIOR, judge_reviews, liking_weights
from reviewscope.plans import jobs
from reviewscope.schema import REVIEW_SCHEMA
from support import assert_same_bag


def reviews(spark, rows):
    """Rows of user, product and score."""
    return spark.createDataFrame(rows, "user_id string, product_id string, score int")


def test_stored_weights_judge_later_reviews(spark):
    def table(rows):
        return spark.createDataFrame([(i, "P", "U", None, 0, 0, score, 0, None, text) for i, score, text in rows], REVIEW_SCHEMA)

    out = tempfile.mkdtemp(prefix="scores-")
    table([(1, 5, "good tea"), (2, 1, "bad tea"), (3, None, "good"), (3, None, "good"), (4, 5, None), (5, None, None)]).write.parquet(f"{out}/reviews")
    first = jobs.missing_score_job(spark, f"{out}/reviews", f"{out}/result").collect()
    assert [(r.id, r.liked) for r in first] == [(3, True)]
    later = table([(7, None, "bad \n unknown"), (8, None, ""), (9, None, "tea tea")])
    later.write.parquet(f"{out}/later")
    judged = {r.id: r for r in jobs.judge_new_reviews(spark, f"{out}/later", f"{out}/result/weights").collect()}
    assert {k: r.liked for k, r in judged.items()} == {7: False, 8: False, 9: False} and judged[8].log_odds == 0.0
    nothing = liking_weights(later)
    assert [r.word for r in nothing.collect()] == [PRIOR]
    assert_same_bag(judge_reviews(later, nothing).collect(), [(7, 0.0, False), (8, 0.0, False), (9, 0.0, False)])
