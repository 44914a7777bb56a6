"""Whole jobs: what each writes equals the analysis it wraps, and reruns replace earlier output."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewscope.operators import affinity, helpfulness, products
from reviewscope.plans import jobs
from reviewscope.schema import REVIEW_SCHEMA
from reviewscope.sources import export_lines, extracts, sinks
from support import assert_same_bag


@pytest.fixture(scope="module")
def data(root):
    return f"{root}/sf0.01"


@pytest.fixture(scope="module")
def parsed(spark, data):
    return export_lines.parse_review_csv(spark.read.parquet(f"{data}/review_lines.parquet")).cache()


def out_dir(label):
    return os.path.join(tempfile.mkdtemp(prefix="jobs-"), label)


def test_top_words_csv_job(spark, data, parsed):
    path = out_dir("words")
    got = jobs.top_words_csv_job(spark, f"{data}/review_lines.parquet", path).collect()
    assert_same_bag(got, products.yearly_top_product_words(parsed).collect(), "csv job")
    again = jobs.top_words_csv_job(spark, f"{data}/review_lines.parquet", path).collect()
    assert_same_bag(again, got, "csv job rerun")


def test_top_words_extract_job(spark, data):
    got = jobs.top_words_extract_job(spark, f"{data}/word_extract_lines.parquet", out_dir("json"))
    rows = extracts.parse_word_extract(spark.read.parquet(f"{data}/word_extract_lines.parquet"))
    keyed = rows.where(F.col("year").isNotNull() & F.col("product_id").isNotNull())
    expected = products.nest_top_words(products.top_product_words(keyed)).drop("review_count")
    assert_same_bag(got.collect(), expected.collect(), "extract job")


def test_table_jobs_replace_tables_on_rerun(spark, data, parsed):
    spark.sql("CREATE DATABASE IF NOT EXISTS job_tests")
    first = jobs.top_words_table_job(spark, f"{data}/review_lines.parquet", "job_tests").collect()
    second = jobs.top_words_table_job(spark, f"{data}/review_lines.parquet", "job_tests").collect()
    expected = products.yearly_top_product_words(parsed, wordless="skip").collect()
    assert_same_bag(first, expected, "table job")
    assert_same_bag(second, expected, "table job rerun")
    assert spark.table("job_tests.word_job_records").count() == parsed.count()


def test_report_job_writes_report_order(spark, data):
    path = out_dir("report")
    lines = jobs.top_words_report_job(spark, f"{data}/review_lines.parquet", path)
    expected = [r.line for r in lines.orderBy(F.col("year").desc(), "product_rank", "word_rank").collect()]
    written = [r.value for r in spark.read.text(path).collect()]
    assert written == expected


def test_appreciation_jobs(spark, data, parsed):
    path = out_dir("appreciation")
    got = jobs.appreciation_csv_job(spark, f"{data}/review_lines.parquet", path)
    by_header = export_lines.parse_reviews_by_header(spark.read.parquet(f"{data}/review_lines.parquet"))
    assert_same_bag(got.collect(), helpfulness.user_appreciation_ranking(by_header).collect(), "csv job")
    written = sinks.read_csv(spark, path, "user_id STRING, appreciation DOUBLE").collect()
    ordered = [r.user_id for r in got.orderBy("position").collect()]
    assert [r.user_id for r in written] == ordered
    with pytest.raises(Exception):
        jobs.appreciation_csv_job(spark, f"{data}/review_lines.parquet", path)
    strict = jobs.appreciation_strict_job(spark, f"{data}/review_lines.parquet", out_dir("strict"))
    assert_same_bag(strict.collect(), helpfulness.user_appreciation_ranking(parsed, nulls="drop").collect(), "strict")


def test_appreciation_extract_job(spark, data):
    got = jobs.appreciation_extract_job(spark, f"{data}/vote_extract_lines.parquet", out_dir("votes"))
    votes = extracts.parse_vote_extract(spark.read.parquet(f"{data}/vote_extract_lines.parquet"))
    assert_same_bag(got.collect(), helpfulness.user_appreciation_ranking(votes).collect(), "extract job")


def test_affinity_jobs(spark, data, parsed):
    likes = affinity.distinct_likes(parsed)
    blocks = jobs.affinity_greedy_report_job(spark, f"{data}/review_lines.parquet", out_dir("blocks"))
    greedy = affinity.disjoint_groups(affinity.greedy_candidate_groups(affinity.affine_user_pairs(likes)))
    assert_same_bag(blocks.collect(), affinity.group_report_blocks(greedy).collect(), "greedy report")
    spark.sql("CREATE DATABASE IF NOT EXISTS job_tests")
    sig = jobs.affinity_signature_job(spark, f"{data}/review_lines.parquet", out_dir("sig"), "job_tests")
    assert_same_bag(sig.collect(), affinity.signature_groups(likes).collect(), "signature job")


def test_csv_round_trip_keeps_empty_and_null_apart(spark):
    rows = [(1, "P,1", ' U"1 ', "", None, 2, 5, 7, "multi\nline", "  spaced  ")]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    path = out_dir("csv")
    sinks.write_csv(df, path)
    assert sinks.read_csv(spark, path).collect() == df.collect()
    with pytest.raises(Exception):
        sinks.write_csv(df, path)


def test_vote_extract_round_trip_has_a_header_in_every_file(spark):
    rows = [("U\t1", 1, 2), (None, None, 0), ("", 3, None)]
    df = spark.createDataFrame(rows, "user_id string, helpful_num int, helpful_den int").repartition(2)
    path = out_dir("votes")
    sinks.write_tab_extract(df, path, "UserId\tHelpfulnessNumerator\tHelpfulnessDenominator")
    for part in [p for p in os.listdir(path) if p.startswith("part-")]:
        with open(os.path.join(path, part)) as f:
            assert f.readline() == "UserId\tHelpfulnessNumerator\tHelpfulnessDenominator\n"
    back = sinks.read_tab_extract(spark, path, [("user_id", "s"), ("helpful_num", "s"), ("helpful_den", "s")],
                                  "UserId\tHelpfulnessNumerator\tHelpfulnessDenominator")
    expected = [("U 1", "1", "2"), (None, None, "0"), (None, "3", None)]
    assert sorted((tuple(r) for r in back.collect()), key=repr) == sorted(expected, key=repr)


def test_all_jobs_from_one_parse(spark, data, parsed):
    out = out_dir("all")
    summary = {r.job: (r.output, r.rows) for r in jobs.review_jobs_all(spark, f"{data}/review_lines.parquet", out).collect()}
    assert set(summary) == {"words", "helpfulness", "scores"}
    assert summary["words"][1] == products.yearly_top_product_words(parsed).count()
    assert summary["helpfulness"][1] == helpfulness.user_appreciation_ranking(parsed).count()
    written = sinks.read_csv(spark, summary["helpfulness"][0], "user_id STRING, appreciation DOUBLE").collect()
    ranking = helpfulness.user_appreciation_ranking(parsed).orderBy("position").collect()
    assert [r.user_id for r in written] == [r.user_id for r in ranking]


def test_rows_with_line_breaks_count_once(spark):
    rows = [(i, "P\n1", f"U\n{i}", "n", 1, 2, 5, 1_200_000_000, "s", "many words\nhere") for i in range(3)]
    source = out_dir("breaks")
    sinks.write_csv(spark.createDataFrame(rows, REVIEW_SCHEMA), source, header=True)
    counts = {r.job: r.rows for r in jobs.review_jobs_all(spark, source, out_dir("all-breaks")).collect()}
    assert counts == {"words": 3, "helpfulness": 3, "scores": 0}
