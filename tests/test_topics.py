"""Topics of made-up reviews that talk about either of two subjects."""

from __future__ import annotations

import random
import tempfile

import pytest
from reviewscope.plans import jobs
from reviewscope.schema import REVIEW_SCHEMA

TEA = ["leaves", "kettle", "aroma", "steep", "green", "Jasmine"]
DOG = ["puppy", "chews", "kibble", "collar", "barks", "treats"]


def table(spark, rows):
    return spark.createDataFrame([(i, p, "U", None, 0, 0, 5, 0, None, text) for i, p, text in rows], REVIEW_SCHEMA)


def test_no_words_give_no_topics(spark):
    out = tempfile.mkdtemp(prefix="topics-")
    table(spark, [(1, "P", None), (2, "P", "a b")]).write.parquet(f"{out}/reviews")
    assert jobs.review_topics_job(spark, f"{out}/reviews", f"{out}/result").collect() == []


@pytest.mark.parametrize("reviews", [2, 20])
def test_words_in_every_review_give_no_topics(spark, reviews):
    out = tempfile.mkdtemp(prefix="topics-")
    table(spark, [(i, "P", "green leaves") for i in range(reviews)]).write.parquet(f"{out}/reviews")
    assert jobs.review_topics_job(spark, f"{out}/reviews", f"{out}/result").collect() == []
