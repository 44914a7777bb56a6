"""Job 2: users ranked by appreciation, the mean helpfulness ratio of their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.numbers import utility
from reviewscope.operators.ordering import with_position

NULL_MODES = ("count", "drop")


def review_utilities(reviews: DataFrame) -> DataFrame:
    """One row per review: id, user_id and its utility (0 without votes, NULL if only the
    numerator is missing)."""
    return reviews.select("id", "user_id", utility("helpful_num", "helpful_den").alias("utility"))


def user_appreciation(reviews: DataFrame, nulls: str = "count", key: str = "user_id") -> DataFrame:
    """Per user: the mean of the utilities of their reviews (a mean of ratios, not a ratio of sums).

    ``nulls='count'`` keeps reviews with missing votes: they count in the denominator and add
    nothing, and a user whose utilities are all NULL gets NULL. ``nulls='drop'`` removes reviews
    with a missing numerator or denominator first. NULL user_id is one more user. ``key`` names
    the column reviews are grouped by (``product_id`` ranks products the same way).

    Besides ``appreciation`` (double), the result carries ``rank_key``: the same mean computed in
    exact decimal arithmetic and rounded to 6 places, so the ranking does not depend on the order
    in which partial sums meet.
    """
    if nulls not in NULL_MODES:
        raise ValueError(f"nulls must be one of {NULL_MODES}")
    rows = reviews.select(key, "helpful_num", "helpful_den")
    if nulls == "drop":
        rows = rows.where(F.col("helpful_num").isNotNull() & F.col("helpful_den").isNotNull())
    # decimal(10,0) / decimal(20,0) keeps 21 decimal places; sums of such values are exact.
    num = F.col("helpful_num").cast("decimal(10,0)")
    den = F.col("helpful_den").cast("decimal(20,0)")
    no_votes = F.col("helpful_den").isNull() | (F.col("helpful_den") == 0)
    exact = F.when(no_votes, F.lit(0).cast("decimal(31,21)")).otherwise(num / den)
    agg = rows.groupBy(key).agg(
        F.sum(utility("helpful_num", "helpful_den")).alias("__sum"),
        F.sum(exact).alias("__exact_sum"),
        F.count(F.lit(1)).alias("__rows"),
    )
    return agg.select(
        key,
        (F.col("__sum") / F.col("__rows")).alias("appreciation"),
        F.round(F.col("__exact_sum") / F.col("__rows"), 6).alias("rank_key"),
    )


def _ranking_order(key: str = "user_id"):
    return [F.col("rank_key").desc_nulls_last(), F.col(key).desc_nulls_last()]


def user_appreciation_ranking(reviews: DataFrame, nulls: str = "count") -> DataFrame:
    """All users numbered by appreciation (rounded to 6 places) descending, then user id
    descending; NULLs last in both."""
    ranked = with_position(user_appreciation(reviews, nulls), _ranking_order())
    return ranked.select("position", "user_id", "appreciation")


def product_appreciation_ranking(reviews: DataFrame, nulls: str = "count") -> DataFrame:
    """All products numbered by the mean helpfulness of their reviews, by the same rules as the
    user ranking (rounded mean descending, then product id descending, NULLs last)."""
    ranked = with_position(user_appreciation(reviews, nulls, key="product_id"), _ranking_order("product_id"))
    return ranked.select("position", "product_id", "appreciation")


def top_users(reviews: DataFrame, n: int = 20, nulls: str = "count") -> DataFrame:
    """The first ``n`` users of the ranking.

    ORDER BY + LIMIT plans as TakeOrderedAndProject: each partition keeps its best ``n`` rows and
    only those meet in the final task, so numbering the ``n`` survivors in one window is cheap.
    """
    head = user_appreciation(reviews, nulls).orderBy(*_ranking_order()).limit(n)
    position = F.row_number().over(Window.orderBy(*_ranking_order())).cast("bigint")
    return head.select(position.alias("position"), "user_id", "appreciation")
