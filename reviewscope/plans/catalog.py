"""Ready-to-run analyses over a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` (one
``<name>.parquet`` per table: ``reviews``, ``review_lines``, ``word_extract_lines``,
``vote_extract_lines``, ``score_extract_lines``) and returns the result as a DataFrame. Analyses
that write files or tables put them in fresh folders below the shared work folder
(``spark.checkpoint.dir``) and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators import affinity, approx, copies, helpfulness, product_sets, products, trends, wording
from reviewscope.plans import jobs
from reviewscope.operators.reports import report_order, yearly_report_lines as _report_lines
from reviewscope.schema import (REVIEW_COLUMNS, REVIEW_SCHEMA, SCORE_EXTRACT, VOTE_EXTRACT,
                                VOTE_EXTRACT_HEADER, WORD_EXTRACT)
from reviewscope.session import new_work_path, shared_work_dir
from reviewscope.sources import export_lines, extracts, sinks
from reviewscope.sources.tables import read_lines, read_reviews, table_path

WORK_DATABASE = "reviewscope_work"


def work_database(spark: SparkSession) -> str:
    """A database whose tables live below the shared work folder."""
    sinks.ensure_database(spark, WORK_DATABASE, f"{shared_work_dir(spark).rstrip('/')}/tables")
    return WORK_DATABASE


# ---- Job 3: taste groups -------------------------------------------------------------------

def _likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.distinct_likes(read_reviews(spark, data_dir))


def liked_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews scored 4 or more, all columns."""
    return affinity.liked_reviews(read_reviews(spark, data_dir))


def distinct_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (user_id, product_id) edge per product a user scored 4 or more."""
    return _likes(spark, data_dir)


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sorted liked products, for users with at least 3."""
    return affinity.user_baskets(_likes(spark, data_dir))


def product_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each liked product's sorted fans."""
    return affinity.product_fans(_likes(spark, data_dir))


def co_liking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of fans of each product, once per product."""
    return affinity.co_liking_pairs(_likes(spark, data_dir))


def affine_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User pairs sharing at least 3 liked products, with the shared products."""
    return affinity.affine_user_pairs(_likes(spark, data_dir))


def product_triple_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product triples liked by two or more users, with every user liking all three."""
    return product_sets.product_set_groups(_likes(spark, data_dir))


def user_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the later users sharing a liked product and the products shared with them."""
    return affinity.user_neighbourhoods(_likes(spark, data_dir))


def affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fan groups of shared product triples, with every product all members like, numbered."""
    return product_sets.shared_taste_groups(_likes(spark, data_dir))


def affinity_groups_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by identical signatures (liked products some later user also likes), numbered."""
    return affinity.signature_groups(_likes(spark, data_dir))


def greedy_candidate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seed user, the group grown greedily from later users while 3 products stay common."""
    return affinity.greedy_candidate_groups(affinity.affine_user_pairs(_likes(spark, data_dir), ordered=True), ordered=True)


def _greedy_groups(likes: DataFrame) -> DataFrame:
    return affinity.disjoint_groups(affinity.greedy_candidate_groups(affinity.affine_user_pairs(likes, ordered=True), ordered=True))


def affinity_groups_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy candidate groups kept in seed order unless they overlap a group kept earlier."""
    return _greedy_groups(_likes(spark, data_dir))


def group_report_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint taste groups as text blocks, also written as a text file in first_user order."""
    blocks = affinity.group_report_blocks(_greedy_groups(_likes(spark, data_dir)))
    sinks.write_text_lines(blocks, new_work_path(spark, "group-blocks"), "block", [F.col("first_user")])
    return blocks


def affinity_groups_delimited_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taste groups written as lines 'members<U+0002>...,products<U+0002>...', read back."""
    groups = product_sets.shared_taste_groups(_likes(spark, data_dir))
    path = new_work_path(spark, "group-lines")
    lines = groups.select(sinks.delimited_array_line(F.col("users"), F.col("products")).alias("line"))
    sinks.write_text_lines(lines, path, "line", [F.col("line")], mode="overwrite")
    return spark.read.text(path).select(F.col("value").alias("line"))


# ---- Job 2: appreciation -------------------------------------------------------------------

def user_appreciation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users numbered by appreciation (mean helpfulness of their reviews)."""
    return helpfulness.user_appreciation_ranking(read_reviews(spark, data_dir))


def user_appreciation_ranking_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appreciation ranking after dropping reviews with a missing vote count."""
    return helpfulness.user_appreciation_ranking(read_reviews(spark, data_dir), nulls="drop")


def review_utilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's helpfulness ratio."""
    return helpfulness.review_utilities(read_reviews(spark, data_dir))


def product_appreciation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products numbered by the mean helpfulness of their reviews."""
    return helpfulness.product_appreciation_ranking(read_reviews(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most appreciated users."""
    return helpfulness.top_users(read_reviews(spark, data_dir))


# ---- Readers and writers -------------------------------------------------------------------

def reviews_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table written as header-less CSV into a new folder (refusing an existing one)
    and read back."""
    path = new_work_path(spark, "reviews-csv")
    sinks.write_csv(read_reviews(spark, data_dir), path, mode="error")
    return sinks.read_csv(spark, path, REVIEW_SCHEMA)


def parse_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review records from the raw export lines (quoted, multi-line CSV)."""
    return export_lines.parse_review_csv(read_lines(spark, data_dir, "review_lines"))


def parse_review_csv_single_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review records reading each physical export line as its own record."""
    return export_lines.parse_review_csv_single_line(read_lines(spark, data_dir, "review_lines"))


def parse_reviews_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review records mapping fields by each export file's header names."""
    return export_lines.parse_reviews_by_header(read_lines(spark, data_dir, "review_lines"))


def split_reviews_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows from plain comma splitting of every export line, quotes ignored."""
    return export_lines.split_reviews_unquoted(read_lines(spark, data_dir, "review_lines"))


def parse_word_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """(year, product_id, text) rows of the word extract."""
    return extracts.parse_word_extract(read_lines(spark, data_dir, "word_extract_lines"))


def parse_vote_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, helpful_num, helpful_den) rows of the vote extract, header lines removed."""
    return extracts.parse_vote_extract(read_lines(spark, data_dir, "vote_extract_lines"))


def parse_score_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """(product_id, user_id, score) rows of the score extract."""
    return extracts.parse_score_extract(read_lines(spark, data_dir, "score_extract_lines"))


def reject_malformed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, line_no, job) for each export record missing a field a job needs; these records
    and all others are written side by side."""
    judged = jobs.quarantine_job(spark, table_path(data_dir, "review_lines"), new_work_path(spark, "judged-records"))
    return judged.where("not accepted").select("file_name", "line_no", F.explode("failed_jobs").alias("job"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file and job, quarantined records out of all records."""
    records = export_lines.parse_export_records(read_lines(spark, data_dir, "review_lines"))
    return export_lines.quarantine_summary(records)


def reviews_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed exports stored as the named table ``<work database>.reviews`` (replaced on rerun)."""
    parsed = export_lines.parse_review_csv(read_lines(spark, data_dir, "review_lines"))
    return sinks.store_table(parsed, f"{work_database(spark)}.reviews")


def _extract_round_trip(spark: SparkSession, df: DataFrame, layout, header: str | None, label: str) -> DataFrame:
    path = new_work_path(spark, label)
    sinks.write_tab_extract(df, path, header, mode="overwrite")
    return sinks.read_tab_extract(spark, path, layout, header)


def export_word_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word job's extract (UTC year, product_id, text) written tab-separated and read back."""
    rows = extracts.job_input(read_reviews(spark, data_dir), "words")
    return _extract_round_trip(spark, rows, WORD_EXTRACT, None, "word-extract")


def export_vote_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The helpfulness job's extract (user_id, helpful_num, helpful_den) written tab-separated
    with a header in every file, and read back."""
    rows = extracts.job_input(read_reviews(spark, data_dir), "helpfulness")
    return _extract_round_trip(spark, rows, VOTE_EXTRACT, VOTE_EXTRACT_HEADER, "vote-extract")


def export_score_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taste job's extract (product_id, user_id, score) written tab-separated and read back."""
    rows = extracts.job_input(read_reviews(spark, data_dir), "scores")
    return _extract_round_trip(spark, rows, SCORE_EXTRACT, None, "score-extract")


# ---- Job 1: yearly top products and words --------------------------------------------------

def yearly_top_product_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC year the 10 most-reviewed products and each one's 5 most frequent words."""
    return products.yearly_top_product_words(read_reviews(spark, data_dir))


def yearly_top_product_words_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """As yearly_top_product_words, listing top products without qualifying words too."""
    return products.yearly_top_product_words(read_reviews(spark, data_dir), wordless="keep")


def yearly_top_product_words_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """As yearly_top_product_words, ranking only products with a qualifying word."""
    return products.yearly_top_product_words(read_reviews(spark, data_dir), wordless="skip")


def yearly_top_product_words_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """As yearly_top_product_words, with words split at single spaces only."""
    return products.yearly_top_product_words(read_reviews(spark, data_dir), split="space")


def yearly_top_product_words_rome(spark: SparkSession, data_dir: str) -> DataFrame:
    """As yearly_top_product_words, with years in the Europe/Rome time zone."""
    return products.yearly_top_product_words(read_reviews(spark, data_dir), tz="Europe/Rome")


def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per UTC calendar year."""
    return products.reviews_per_year(read_reviews(spark, data_dir))


def reviews_per_year_rome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per calendar year in Europe/Rome."""
    return products.reviews_per_year(read_reviews(spark, data_dir), tz="Europe/Rome")


def product_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per UTC year and product."""
    return products.product_year_counts(read_reviews(spark, data_dir))


def top_products_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most-reviewed products of each UTC year, ranked."""
    return products.top_products_per_year(products.product_year_counts(read_reviews(spark, data_dir)))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each qualifying word per UTC year and product."""
    return products.word_counts(products.keyed_reviews(read_reviews(spark, data_dir)))


def word_counts_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each qualifying word per year and product, split at spaces only."""
    return products.word_counts(products.keyed_reviews(read_reviews(spark, data_dir)), split="space")


def top_words_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 most frequent qualifying words of every product in every year."""
    counts = products.word_counts(products.keyed_reviews(read_reviews(spark, data_dir)))
    return products.top_words_per_product(counts)


def top_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review rows of each year's top-10 products, with the year."""
    return products.top_product_reviews(read_reviews(spark, data_dir)).select(*REVIEW_COLUMNS, "year")


def product_year_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's review texts of a year, sorted and joined with one space."""
    return products.product_year_text(read_reviews(spark, data_dir))


def product_word_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's yearly vocabulary and word counts as two aligned lists."""
    return products.product_word_profile(read_reviews(spark, data_dir))


def nested_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly top products with their top words nested as one ranked list."""
    return products.nest_top_words(products.yearly_top_product_words(read_reviews(spark, data_dir)))


def yearly_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly report lines, also written as a text file in report order."""
    flat = products.yearly_top_product_words(read_reviews(spark, data_dir), wordless="keep")
    lines = _report_lines(flat)
    sinks.write_text_lines(lines, new_work_path(spark, "yearly-report"), "line", report_order())
    return lines


NESTED_WORDS_SCHEMA = ("year INT, product_id STRING, review_count BIGINT, "
                       "words ARRAY<STRUCT<word: STRING, word_count: BIGINT>>")


def top_words_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested yearly top words written as JSON lines and read back."""
    nested = products.nest_top_words(products.yearly_top_product_words(read_reviews(spark, data_dir)))
    path = new_work_path(spark, "top-words-json")
    sinks.write_json_lines(nested, path, mode="overwrite")
    return sinks.read_json_lines(spark, path, NESTED_WORDS_SCHEMA)


# ---- Whole jobs ------------------------------------------------------------------------------

def top_words_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word job from the export lines, written as CSV and read back."""
    return jobs.top_words_csv_job(spark, table_path(data_dir, "review_lines"), new_work_path(spark, "top-words-csv"))


def top_words_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word job from the word extract, written as JSON lines and read back."""
    return jobs.top_words_extract_job(spark, table_path(data_dir, "word_extract_lines"),
                                      new_work_path(spark, "top-words-json"))


def top_words_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word job kept in named tables (products without words skipped)."""
    return jobs.top_words_table_job(spark, table_path(data_dir, "review_lines"), work_database(spark))


def top_words_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word job as an indented yearly text report."""
    return jobs.top_words_report_job(spark, table_path(data_dir, "review_lines"),
                                     new_work_path(spark, "top-words-report"))


def appreciation_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The helpfulness job from exports mapped by header, previewed and written as CSV."""
    return jobs.appreciation_csv_job(spark, table_path(data_dir, "review_lines"),
                                     new_work_path(spark, "appreciation-csv"))


def appreciation_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The helpfulness job from the vote extract, written as JSON lines and read back."""
    return jobs.appreciation_extract_job(spark, table_path(data_dir, "vote_extract_lines"),
                                         new_work_path(spark, "appreciation-json"))


def appreciation_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The helpfulness job kept in named tables and written as lines."""
    return jobs.appreciation_table_job(spark, table_path(data_dir, "review_lines"),
                                       new_work_path(spark, "appreciation-lines"), work_database(spark))


def appreciation_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The helpfulness job dropping records with bad vote counts, written as lines."""
    return jobs.appreciation_strict_job(spark, table_path(data_dir, "review_lines"),
                                        new_work_path(spark, "appreciation-tsv"))


def affinity_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taste job from the score extract, written as JSON lines and read back."""
    return jobs.affinity_extract_job(spark, table_path(data_dir, "score_extract_lines"),
                                     new_work_path(spark, "taste-groups-json"))


def affinity_signature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signature taste groups kept in named tables and written as delimited lines."""
    return jobs.affinity_signature_job(spark, table_path(data_dir, "review_lines"),
                                       new_work_path(spark, "signature-lines"), work_database(spark))


def affinity_greedy_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greedy taste groups from the exports, written as text blocks."""
    return jobs.affinity_greedy_report_job(spark, table_path(data_dir, "review_lines"),
                                           new_work_path(spark, "taste-blocks"))


def review_jobs_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three jobs from one parse of the exports; one summary row per job."""
    return jobs.review_jobs_all(spark, table_path(data_dir, "review_lines"), new_work_path(spark, "review-jobs"))


def reviews_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exports merged by record id into a stored copy of the review table."""
    table = f"{work_database(spark)}.merged_reviews"
    sinks.store_table(read_reviews(spark, data_dir).dropDuplicates(["id"]), table)
    return jobs.reviews_merge_job(spark, table_path(data_dir, "review_lines"), table)


# ---- Copies, trends and recommendations ------------------------------------------------------

def product_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's item: the listings that the same reviews stand under."""
    return copies.product_variant_groups(read_reviews(spark, data_dir))


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review actually written, with the products it was posted under."""
    return copies.distinct_reviews(read_reviews(spark, data_dir))


def product_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's mean score per year and its change since the year before."""
    return trends.product_score_trend(read_reviews(spark, data_dir))


def product_review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's 30 days with the most reviews, and their scores against the rest."""
    return trends.product_review_bursts(read_reviews(spark, data_dir))


def yearly_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's 10 busiest users and how many of their reviews readers found helpful."""
    return trends.yearly_top_users(read_reviews(spark, data_dir))


def distinctive_product_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 words that set each product's reviews apart from those of others."""
    return wording.distinctive_product_words(read_reviews(spark, data_dir))


def missing_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether reviews without a score sound as if the product was liked."""
    return jobs.missing_score_job(spark, table_path(data_dir, "reviews"), new_work_path(spark, "missing-scores"))


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 10 unreviewed products for each user that users of similar taste like."""
    return jobs.product_recommendations_job(spark, table_path(data_dir, "reviews"), new_work_path(spark, "recommendations"))


def related_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 10 products that the same users like, for each product."""
    return jobs.related_products_job(spark, table_path(data_dir, "reviews"), new_work_path(spark, "related-products"))


def helpful_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 reviews of each product that readers most surely found helpful."""
    return jobs.helpful_reviews_job(spark, table_path(data_dir, "reviews"), new_work_path(spark, "helpful-reviews"))


def fair_product_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's score with the generosity of its reviewers taken out."""
    return jobs.fair_product_scores_job(spark, table_path(data_dir, "reviews"), new_work_path(spark, "fair-scores"))


def review_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topics of the reviews, and how much each product's reviews talk about each."""
    return jobs.review_topics_job(spark, table_path(data_dir, "reviews"), new_work_path(spark, "review-topics"))


# ---- Approximate forms -----------------------------------------------------------------------

def top_products_per_year_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated yearly top-10 products from one frequent-items sketch per year."""
    return approx.top_products_per_year_approx(read_reviews(spark, data_dir))


def affine_user_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """User pairs sharing at least 3 liked products, each returned pair exact."""
    return approx.affine_user_pairs_approx(_likes(spark, data_dir))
