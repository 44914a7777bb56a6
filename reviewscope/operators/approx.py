"""Approximate forms of two analyses, for data too large to count or pair exactly.

``top_products_per_year_approx`` replaces the exact per-(year, product) count, whose shuffle
carries every distinct product of every year, by one mergeable frequent-items sketch per year
(``approx_top_k``, built map-side and merged after the shuffle), so only compact sketches
travel. The sketches only nominate products; those few are then counted exactly. A top product is
missed only if it holds less than about 3.5 / ``max_tracked`` of its year's reviews.

``affine_user_pairs_approx`` may miss a few pairs but never returns a wrong one. It uses the
search of :func:`reviewscope.operators.affinity.affine_user_pairs`, which is exact and shuffles
baskets instead of pairs, so it already returns every pair while popular products are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.operators.affinity import DEFAULT_LIKE_BLOCK, affine_user_pairs
from reviewscope.operators.ordering import broadcast_if_small
from reviewscope.operators.products import keyed_reviews

DEFAULT_MAX_TRACKED = 100_000
# Up to this many nominated products are broadcast to the exact count; more are joined by shuffle.
MAX_NOMINATED = 1_000_000


def top_products_per_year_approx(reviews: DataFrame, n: int = 10, max_tracked: int = DEFAULT_MAX_TRACKED,
                                 tz: str = "UTC") -> DataFrame:
    """Estimated top ``n`` products per year with their exact counts, ranked by count then id."""
    fetch = max(2 * n, n + 10)
    sketches = (keyed_reviews(reviews, tz).groupBy("year")
                .agg(F.expr(f"approx_top_k(product_id, {fetch}, {max_tracked})").alias("__top")))
    nominated = sketches.select("year", F.explode("__top.item").alias("product_id"))
    # A sketch's counts are off by as much as the products it forgot; the few it names are counted.
    items = (keyed_reviews(reviews, tz).join(broadcast_if_small(nominated, MAX_NOMINATED, reuse=True), ["year", "product_id"], "left_semi")
             .groupBy("year", "product_id").agg(F.count(F.lit(1)).alias("review_count")))
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.col("review_count").desc(), "product_id"))
    ranked = items.select("year", "product_id", "review_count", rank.cast("int").alias("product_rank"))
    return ranked.where(F.col("product_rank") <= n)


def affine_user_pairs_approx(likes: DataFrame, min_common: int = 3, block: int = DEFAULT_LIKE_BLOCK) -> DataFrame:
    """User pairs sharing at least ``min_common`` liked products, each returned pair exact."""
    return affine_user_pairs(likes, min_common, block)
