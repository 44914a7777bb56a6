"""The three tab-separated per-job extracts: words (year, product, text), votes (user, helpful
votes, total votes, with a header line that may recur) and scores (product, user, score)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.functions.numbers import empty_to_null, strict_int
from reviewscope.functions.time import review_year
from reviewscope.schema import SCORE_EXTRACT, VOTE_EXTRACT, VOTE_EXTRACT_HEADER, WORD_EXTRACT


def parse_tab_lines(lines: DataFrame, layout, header: str | None = None, line_col: str = "line") -> DataFrame:
    """Rows from tab-separated lines.

    One trailing carriage return is dropped and empty lines are skipped; when ``header`` is given,
    every line equal to it is removed wherever it stands. Each line is split at every tab; fields
    map by position, missing ones are NULL and extra ones dropped (so a text holding a tab ends
    at it). Empty fields are NULL; integer columns are NULL unless a plain integer in range.
    """
    line = F.regexp_replace(F.col(line_col), r"\r\z", "")
    rows = lines.select(line.alias("__line")).where(F.col("__line") != "")
    if header is not None:
        rows = rows.where(F.col("__line") != header)
    parts = F.split("__line", "\t", -1)
    out = []
    for i, (name, dtype) in enumerate(layout):
        raw = F.get(parts, i)
        if isinstance(dtype, T.IntegerType):
            out.append(strict_int(raw, "int").alias(name))
        else:
            out.append(empty_to_null(raw).alias(name))
    return rows.select(*out)


def parse_word_extract(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(year, product_id, text) rows of the word job's extract (no header)."""
    return parse_tab_lines(lines, WORD_EXTRACT, None, line_col)


def parse_vote_extract(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(user_id, helpful_num, helpful_den) rows of the helpfulness extract; every header line is
    removed, including those repeated inside concatenated files."""
    return parse_tab_lines(lines, VOTE_EXTRACT, VOTE_EXTRACT_HEADER, line_col)


def parse_score_extract(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(product_id, user_id, score) rows of the taste job's extract (no header)."""
    return parse_tab_lines(lines, SCORE_EXTRACT, None, line_col)


def job_input(reviews: DataFrame, job: str) -> DataFrame:
    """Narrow the review table to one job's three extract columns: ``words`` gives (UTC year,
    product_id, text), ``helpfulness`` (user_id, helpful_num, helpful_den) and ``scores``
    (product_id, user_id, score)."""
    if job == "words":
        return reviews.select(review_year("time").alias("year"), "product_id", "text")
    if job == "helpfulness":
        return reviews.select("user_id", "helpful_num", "helpful_den")
    if job == "scores":
        return reviews.select("product_id", "user_id", "score")
    raise ValueError("job must be 'words', 'helpfulness' or 'scores'")
