"""The three review jobs end to end: read exports or extracts, compute, write the outputs.

Every job takes the input location and the output folder as arguments. Export inputs are folders of
raw CSV files, or line tables (file_name, line_no, line) stored as Parquet, the form such files take
once landed; they are parsed with the declared ten-column schema, header lines (including repeated
ones) are skipped. Extract inputs are folders or line tables of the tab-separated extracts. Each job
returns what it wrote, read back where the written form is the result. The jobs on stored reviews, at
the end, take the review table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators import affinity, fairness, helpfulness, product_sets, products, recommendations, topics, wording
from reviewscope.operators.merging import merge_reviews
from reviewscope.operators.reports import report_order, yearly_report_lines
from reviewscope.operators.ordering import materialize
from reviewscope.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from reviewscope.sources import export_lines, extracts, sinks
from reviewscope.sources.raw_files import read_any_lines
from reviewscope.sources.tables import read_review_table

FLAT_WORDS_SCHEMA = ("year INT, product_id STRING, review_count BIGINT, product_rank INT, word STRING, "
                     "word_count BIGINT, word_rank INT")
EXTRACT_WORDS_SCHEMA = "year INT, product_id STRING, words ARRAY<STRUCT<word: STRING, word_count: BIGINT>>"
RANKING_SCHEMA = "position BIGINT, user_id STRING, appreciation DOUBLE"
GROUPS_SCHEMA = "position BIGINT, users ARRAY<STRING>, products ARRAY<STRING>"


def _records(spark: SparkSession, input_path: str, mapping: str = "position", reused: bool = True) -> DataFrame:
    """Parsed export records. Jobs that read their records several times (counts, joins, size
    checks) get them checkpointed to the shared folder, so the export files are parsed once."""
    records = export_lines.parse_export_records(read_any_lines(spark, input_path), mapping)
    return materialize(records) if reused else records


def _reviews(spark: SparkSession, input_path: str, mapping: str = "position", reused: bool = True) -> DataFrame:
    return _records(spark, input_path, mapping, reused).drop("file_name", "line_no")


# ---- Job 1 -----------------------------------------------------------------------------------

def top_words_csv_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Yearly top products and their top words from the CSV exports, written as header-less CSV
    (replacing earlier output). Records without product or time are skipped."""
    result = products.yearly_top_product_words(_reviews(spark, input_path))
    sinks.write_csv(result, output_path, mode="overwrite")
    return sinks.read_csv(spark, output_path, FLAT_WORDS_SCHEMA)


def top_words_extract_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The word job on the tab-separated word extract (one line per review, year given), written
    as one JSON record per top product with its ranked words."""
    rows = extracts.parse_word_extract(read_any_lines(spark, input_path))
    keyed = rows.where(F.col("year").isNotNull() & F.col("product_id").isNotNull())
    nested = products.nest_top_words(products.top_product_words(keyed)).drop("review_count")
    sinks.write_json_lines(nested, output_path, mode="overwrite")
    return sinks.read_json_lines(spark, output_path, EXTRACT_WORDS_SCHEMA)


def top_words_table_job(spark: SparkSession, input_path: str, database: str) -> DataFrame:
    """The word job kept in named tables: ``<database>.word_job_records`` holds the parsed
    records and ``<database>.top_words`` the result, products without qualifying words left out
    of a year before ranking. A rerun replaces both tables."""
    stored = sinks.store_table(_reviews(spark, input_path, reused=False), f"{database}.word_job_records")
    result = products.yearly_top_product_words(stored, wordless="skip")
    return sinks.store_table(result, f"{database}.top_words")


def top_words_report_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The word job as an indented text report, newest year first, top products listed even
    without words. Records missing the job's fields are skipped first."""
    records = export_lines.records_for_job(_records(spark, input_path), "words")
    lines = yearly_report_lines(products.yearly_top_product_words(records, wordless="keep"))
    sinks.write_text_lines(lines, output_path, "line", report_order(), mode="overwrite")
    return lines


# ---- Job 2 -----------------------------------------------------------------------------------

def appreciation_csv_job(spark: SparkSession, input_path: str, output_path: str,
                         preview: int = 20) -> DataFrame:
    """Users ranked by appreciation from exports mapped by header names. The first ``preview``
    users are printed; all users are written as header-less CSV (user_id, appreciation) in rank
    order, and the write fails if the output folder exists."""
    ranking = helpfulness.user_appreciation_ranking(_reviews(spark, input_path, mapping="header", reused=False))
    ranking.where(F.col("position") <= preview).orderBy("position").show(preview, truncate=False)
    sinks.write_csv(ranking.orderBy("position").select("user_id", "appreciation"), output_path, mode="error")
    return ranking


def appreciation_extract_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Users ranked by appreciation from the vote extract (every header line dropped), written as
    one JSON record per line in rank order, replacing earlier output."""
    votes = extracts.parse_vote_extract(read_any_lines(spark, input_path))
    ranking = helpfulness.user_appreciation_ranking(votes)
    sinks.write_json_lines(ranking.orderBy("position"), output_path, mode="overwrite")
    return sinks.read_json_lines(spark, output_path, RANKING_SCHEMA)


def appreciation_table_job(spark: SparkSession, input_path: str, output_path: str, database: str) -> DataFrame:
    """The helpfulness job kept in named tables (``helpfulness_job_records``,
    ``user_appreciation``) and written as comma-separated lines user_id,appreciation in rank
    order. A rerun replaces the tables and the folder."""
    stored = sinks.store_table(_reviews(spark, input_path, reused=False), f"{database}.helpfulness_job_records")
    ranking = sinks.store_table(helpfulness.user_appreciation_ranking(stored), f"{database}.user_appreciation")
    sinks.write_csv(ranking.orderBy("position").select("user_id", "appreciation"), output_path, mode="overwrite")
    return ranking


def appreciation_strict_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Users ranked by appreciation after dropping records with a missing or non-integer vote
    count, written as lines user_id TAB appreciation in rank order."""
    ranking = helpfulness.user_appreciation_ranking(_reviews(spark, input_path, reused=False), nulls="drop")
    sinks.write_csv(ranking.orderBy("position").select("user_id", "appreciation"), output_path, mode="overwrite", sep="\t")
    return ranking


# ---- Job 3 -----------------------------------------------------------------------------------

def affinity_extract_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Taste groups from the score extract (repeated lines give one like), written as one JSON
    record per group in group order."""
    scores = extracts.parse_score_extract(read_any_lines(spark, input_path))
    groups = product_sets.taste_groups(scores, method="shared")
    sinks.write_json_lines(groups.orderBy("position"), output_path, mode="overwrite")
    return sinks.read_json_lines(spark, output_path, GROUPS_SCHEMA)


def affinity_signature_job(spark: SparkSession, input_path: str, output_path: str, database: str) -> DataFrame:
    """Users grouped by identical signatures, kept in named tables (``liked_reviews``,
    ``signature_groups``) and written as delimited lines; a rerun rebuilds the tables."""
    liked = sinks.store_table(affinity.liked_reviews(_reviews(spark, input_path, reused=False)),
                              f"{database}.liked_reviews")
    groups = sinks.store_table(affinity.signature_groups(affinity.distinct_likes(liked)),
                               f"{database}.signature_groups")
    sinks.write_delimited_arrays(groups, output_path, "users", "products", [F.col("position")], mode="overwrite")
    return groups


def affinity_greedy_report_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Greedy disjoint taste groups written as text blocks in first-member order. Records
    missing product, user or score are skipped."""
    records = export_lines.records_for_job(_records(spark, input_path), "scores")
    likes = affinity.distinct_likes(records)
    groups = affinity.disjoint_groups(affinity.greedy_candidate_groups(affinity.affine_user_pairs(likes, ordered=True), ordered=True))
    blocks = affinity.group_report_blocks(groups)
    sinks.write_text_lines(blocks, output_path, "block", [F.col("first_user")], mode="overwrite")
    return blocks


# ---- All three -------------------------------------------------------------------------------

def review_jobs_all(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Run the three jobs from one read of the exports.

    The exports are parsed once and the records checkpointed to the shared folder; the word job
    writes CSV to ``<output>/top_words``, the helpfulness job CSV to ``<output>/appreciation``
    and the taste job text blocks to ``<output>/taste_groups``. Returns one row per job with its
    output folder and the number of rows written.
    """
    records = _records(spark, input_path)
    reviews = records.drop("file_name", "line_no")
    out = output_path.rstrip("/")
    words = products.yearly_top_product_words(reviews)
    sinks.write_csv(words, f"{out}/top_words", mode="overwrite")
    ranking = helpfulness.user_appreciation_ranking(reviews)
    sinks.write_csv(ranking.orderBy("position").select("user_id", "appreciation"), f"{out}/appreciation", mode="overwrite")
    likes = affinity.distinct_likes(export_lines.records_for_job(records, "scores"))
    groups = affinity.disjoint_groups(affinity.greedy_candidate_groups(affinity.affine_user_pairs(likes, ordered=True), ordered=True))
    blocks = affinity.group_report_blocks(groups)
    sinks.write_text_lines(blocks, f"{out}/taste_groups", "block", [F.col("first_user")], mode="overwrite")
    written = [
        ("words", f"{out}/top_words", sinks.read_csv(spark, f"{out}/top_words", FLAT_WORDS_SCHEMA)),
        ("helpfulness", f"{out}/appreciation", sinks.read_csv(spark, f"{out}/appreciation", "user_id STRING, appreciation DOUBLE")),
        ("scores", f"{out}/taste_groups", blocks),
    ]
    summary = None
    for job, path, df in written:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(job).alias("job"), F.lit(path).alias("output"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary


# ---- Quality and storage of the exports ------------------------------------------------------

def quarantine_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Part the exports into sound and malformed records in one pass.

    Records that some job can't use go to ``<output>/accepted=false`` with the jobs they fail
    (``failed_jobs``), all others unchanged to ``<output>/accepted=true``. Returns all of them.
    """
    records = export_lines.with_failed_jobs(_records(spark, input_path, reused=False))
    judged = records.withColumn("accepted", F.size("failed_jobs") == 0)
    judged.write.mode("overwrite").partitionBy("accepted").parquet(output_path)
    return spark.read.schema(judged.schema).parquet(output_path)


def reviews_merge_job(spark: SparkSession, input_path: str, table: str) -> DataFrame:
    """Merge newly delivered exports into the stored review table ``table`` by record id.

    Records without an id are kept apart in ``<table>_without_id``. The merged rows are complete
    before the table points at them, so after a stopped run the job can simply run again; merging
    a delivery twice changes no review. Column ``change`` tells what the last merge did to a row.
    """
    delivery = _records(spark, input_path, mapping="header")
    stored = spark.table(table) if spark.catalog.tableExists(table) else spark.createDataFrame([], REVIEW_SCHEMA)
    sinks.store_table(delivery.where("id is null"), f"{table}_without_id")
    return sinks.store_table(merge_reviews(stored.select(*REVIEW_COLUMNS), delivery), table)


# ---- Jobs on stored reviews ------------------------------------------------------------------

def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def product_recommendations_job(spark: SparkSession, reviews_path: str, output_path: str) -> DataFrame:
    """Up to 10 products for every user that users of similar taste like, written to a folder."""
    return _stored(recommendations.recommend_products(read_review_table(spark, reviews_path)), output_path)


def related_products_job(spark: SparkSession, reviews_path: str, output_path: str) -> DataFrame:
    """Up to 10 products liked together with every product, written to a folder."""
    return _stored(recommendations.related_products(read_review_table(spark, reviews_path)), output_path)


def helpful_reviews_job(spark: SparkSession, reviews_path: str, output_path: str) -> DataFrame:
    """The 5 reviews to show first for every product, written to a folder."""
    return _stored(recommendations.helpful_reviews(read_review_table(spark, reviews_path)), output_path)


def fair_product_scores_job(spark: SparkSession, reviews_path: str, output_path: str) -> DataFrame:
    """Every product's score with the generosity of its reviewers taken out, written to a folder."""
    return _stored(fairness.fair_product_scores(read_review_table(spark, reviews_path)), output_path)


def review_topics_job(spark: SparkSession, reviews_path: str, output_path: str) -> DataFrame:
    """Learn the topics of all reviews and how much each product's reviews talk about each.

    ``<output>/topics`` holds each topic's heaviest words, ``<output>/products`` the result: one row
    per product and topic with the topic's share and words. Without any words both are empty.
    """
    reviews, out = read_review_table(spark, reviews_path), output_path.rstrip("/")
    learned = topics.learn_topics(reviews)
    if learned is None:
        found = spark.createDataFrame([], "topic int, words array<string>")
        shares = spark.createDataFrame([], "product_id string, topic int, share double")
    else:
        found, shares = topics.topic_words(*learned), topics.product_topics(reviews, *learned)
    found = _stored(found, f"{out}/topics")
    return _stored(shares.join(F.broadcast(found), "topic").select("product_id", "topic", "share", "words"), f"{out}/products")


def missing_score_job(spark: SparkSession, reviews_path: str, output_path: str) -> DataFrame:
    """Judge the reviews without a score by what the scored ones teach.

    ``<output>/weights`` holds the word weights, with which :func:`judge_new_reviews` judges later
    reviews; ``<output>/judgements`` the result.
    """
    reviews, out = read_review_table(spark, reviews_path), output_path.rstrip("/")
    weights = _stored(wording.liking_weights(reviews), f"{out}/weights")
    return _stored(wording.judge_reviews(reviews, weights), f"{out}/judgements")


def judge_new_reviews(spark: SparkSession, reviews_path: str, weights_path: str) -> DataFrame:
    """Judge reviews without a score by weights that an earlier :func:`missing_score_job` stored."""
    return wording.judge_reviews(read_review_table(spark, reviews_path), spark.read.parquet(weights_path))
