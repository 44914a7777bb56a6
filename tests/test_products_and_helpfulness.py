"""Yearly top products and words, and the appreciation ranking, on hand-sized inputs."""

from __future__ import annotations

import pytest

from reviewscope.functions.time import review_year
from reviewscope.operators import helpfulness, products
from reviewscope.operators.reports import yearly_report_lines

REVIEW_DDL = ("id BIGINT, product_id STRING, user_id STRING, profile_name STRING, helpful_num INT, "
              "helpful_den INT, score INT, time BIGINT, summary STRING, text STRING")
Y2011 = 1293840000  # first second of 2011 in UTC
Y2010 = 1262304000  # first second of 2010 in UTC


def review(rid, product, text, time=Y2011, user="U", num=0, den=0):
    return (rid, product, user, None, num, den, 5, time, None, text)


@pytest.fixture(scope="module")
def word_reviews(spark):
    # Made-up review texts for the test: a product without qualifying words, a double space, a
    # tab, accented letters, a review without product and one without time.
    rows = [
        review(1, "PA", "a b"), review(2, "PA", "ok"), review(3, "PA", "èéê"),
        review(4, "PB", "good  good Good tea"), review(5, "PB", "good. nice\ttaste"),
        review(6, "PC", "café"), review(7, "PC", "café"),
        review(8, "PB", "last second", time=Y2010),
        review(9, None, "orphan text", time=Y2010), review(10, "PD", "no time", time=None),
    ]
    return spark.createDataFrame(rows, REVIEW_DDL)


def flat(df):
    return sorted((r.year, r.product_id, r.product_rank, r.word, r.word_count, r.word_rank) for r in df.collect())


def test_wordless_drop(word_reviews):
    got = flat(products.yearly_top_product_words(word_reviews, n=2, k=2))
    assert got == [(2010, "PB", 1, "last", 1, 1), (2010, "PB", 1, "second", 1, 2),
                   (2011, "PB", 2, "Good", 1, 2), (2011, "PB", 2, "good", 2, 1)]


def test_wordless_keep(word_reviews):
    got = flat(products.yearly_top_product_words(word_reviews, n=2, k=2, wordless="keep"))
    assert (2011, "PA", 1, None, None, None) in got
    assert (2011, "PB", 2, "good", 2, 1) in got and len(got) == 5


def test_wordless_skip(word_reviews):
    got = flat(products.yearly_top_product_words(word_reviews, n=2, k=2, wordless="skip"))
    assert [r for r in got if r[0] == 2011] == [(2011, "PB", 1, "Good", 1, 2), (2011, "PB", 1, "good", 2, 1),
                                                (2011, "PC", 2, "café", 2, 1)]


def test_space_split_keeps_tabs_inside_words(word_reviews):
    counts = {(r.product_id, r.word): r.word_count
              for r in products.word_counts(products.keyed_reviews(word_reviews), split="space").collect()}
    assert counts[("PB", "nice\ttaste")] == 1
    whitespace = {(r.product_id, r.word) for r in products.word_counts(products.keyed_reviews(word_reviews)).collect()}
    assert ("PB", "nice") in whitespace and ("PB", "taste") in whitespace


def test_year_in_rome_differs_near_new_year(spark):
    df = spark.createDataFrame([(Y2011 - 1,), (Y2011,), (None,)], "time bigint")
    got = [(r.utc, r.rome) for r in df.select(review_year("time").alias("utc"),
                                               review_year("time", "Europe/Rome").alias("rome")).collect()]
    assert got == [(2010, 2011), (2011, 2011), (None, None)]


def test_year_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(Y2011,)], "time bigint")
        assert df.select(review_year("time")).first()[0] == 2011
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_report_lines(word_reviews):
    lines = yearly_report_lines(products.yearly_top_product_words(word_reviews, n=2, k=2, wordless="keep"))
    ordered = [r.line for r in lines.orderBy(lines.year.desc(), "product_rank", "word_rank").collect()]
    assert ordered == ["2011", "\tPA\t3\t", "\tPB\t2\t", "\tgood\t2", "\tGood\t1",
                       "2010", "\tPB\t1\t", "\tlast\t1", "\tsecond\t1"]


def test_nested_words_keep_rank_order(word_reviews):
    nested = products.nest_top_words(products.yearly_top_product_words(word_reviews, n=2, k=2)).collect()
    got = {(r.year, r.product_id): [(w.word, w.word_count) for w in r.words] for r in nested}
    assert got == {(2011, "PB"): [("good", 2), ("Good", 1)], (2010, "PB"): [("last", 1), ("second", 1)]}


@pytest.fixture(scope="module")
def vote_reviews(spark):
    # Made-up vote counts for the test, including missing numerators and denominators.
    votes = {"U1": [(1, 2), (3, 3)], "U2": [(0, 0)], "U3": [(1, 1), (0, 0)], "U4": [(1, 2)],
             "U5": [(3, 2)], "U6": [(None, 2), (1, 1)], "U7": [(None, 2)], "U8": [(1, None)]}
    rows = []
    for user, pairs in votes.items():
        for num, den in pairs:
            rows.append(review(len(rows), "P", "t", user=user, num=num, den=den))
    return spark.createDataFrame(rows, REVIEW_DDL)


def test_appreciation_counting_missing_votes(vote_reviews):
    ranking = helpfulness.user_appreciation_ranking(vote_reviews).orderBy("position").collect()
    assert [r.user_id for r in ranking] == ["U5", "U1", "U6", "U4", "U3", "U8", "U2", "U7"]
    assert [r.position for r in ranking] == list(range(1, 9))
    values = {r.user_id: r.appreciation for r in ranking}
    assert values["U6"] == pytest.approx(0.5) and values["U7"] is None and values["U8"] == 0.0


def test_appreciation_dropping_missing_votes(vote_reviews):
    ranking = helpfulness.user_appreciation_ranking(vote_reviews, nulls="drop").orderBy("position").collect()
    assert [r.user_id for r in ranking] == ["U5", "U6", "U1", "U4", "U3", "U2"]


def test_top_users_is_the_head_of_the_ranking(vote_reviews):
    head = helpfulness.top_users(vote_reviews, n=3).orderBy("position").collect()
    assert [(r.position, r.user_id) for r in head] == [(1, "U5"), (2, "U1"), (3, "U6")]


def test_ranking_is_the_same_after_repartitioning(vote_reviews):
    once = helpfulness.user_appreciation_ranking(vote_reviews).collect()
    spread = helpfulness.user_appreciation_ranking(vote_reviews.repartition(7)).collect()
    assert sorted(once) == sorted(spread)


def test_year_of_times_beyond_the_timestamp_range_is_null(spark):
    df = spark.createDataFrame([(9_223_372_036_854_775_807,), (-9_223_372_036_854_775_808,), (99_999_999_999,)],
                               "time bigint")
    got = [r[0] for r in df.select(review_year("time")).collect()]
    assert got == [None, None, 5138]
