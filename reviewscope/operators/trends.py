"""How products and users change over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.time import review_year
from reviewscope.operators.products import keyed_reviews


def product_score_trend(reviews: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each product's mean score per year, and its change since the last earlier year with scores.

    Reviews without product, time or score are left out. A product's window holds one row per
    year, however many reviews it has.
    """
    yearly = (keyed_reviews(reviews, tz).where("score is not null").groupBy("product_id", "year")
              .agg(F.count(F.lit(1)).alias("review_count"), F.avg("score").alias("mean_score")))
    in_order = Window.partitionBy("product_id").orderBy("year")
    return yearly.select("product_id", "year", "review_count", "mean_score", F.lag("year").over(in_order).alias("previous_year"),
                         (F.col("mean_score") - F.lag("mean_score").over(in_order)).alias("score_change"))


def yearly_top_users(reviews: DataFrame, n: int = 10, tz: str = "UTC") -> DataFrame:
    """Each year's ``n`` users with most reviews, and the share of those reviews that at least one
    reader found helpful. Equal counts rank by user id; reviews without votes count as not helpful."""
    counts = (reviews.where("user_id is not null and time is not null").groupBy(review_year("time", tz).alias("year"), "user_id")
              .agg(F.count(F.lit(1)).alias("review_count"), F.count_if(F.col("helpful_num") >= 1).alias("__helpful")))
    best = Window.partitionBy("year").orderBy(F.desc("review_count"), "user_id")
    return (counts.withColumn("user_rank", F.row_number().over(best)).where(F.col("user_rank") <= n)
            .select("year", "user_id", "review_count", "user_rank", (F.col("__helpful") / F.col("review_count")).alias("helpful_share")))


def product_review_bursts(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Each product's ``days`` days with the most reviews, the earliest of equals, and how their scores
    compare with those of its other reviews.

    A span starts at a review. Copies of a row count once, reviews without product or time not at
    all; missing scores count as reviews only. Time is cut into blocks as long as a span, so a span
    ends in the block after its own: each task compares two blocks of a product, one row per
    second at most, however many reviews the product has.
    """
    span = days * 86_400
    offset = F.pmod("time", F.lit(span))
    seconds = (reviews.where("product_id is not null and time is not null").select("id", "product_id", "time", "score").dropDuplicates(["id"])
               .groupBy("product_id", "time").agg(F.count(F.lit(1)).alias("__n"), F.count("score").alias("__scored"), F.sum("score").alias("__sum")))
    blocks = seconds.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("__next")).select(
        "*", ((F.col("time") - offset) / span - F.col("__next")).cast("bigint").alias("__block"), (offset + F.col("__next") * span).alias("__at"))
    ahead = Window.partitionBy("product_id", "__block").orderBy("__at").rangeBetween(0, span - 1)
    spans = blocks.select("*", F.struct(F.sum("__n").over(ahead).alias("n"), (-F.col("time")).alias("before"),
                                        F.sum("__scored").over(ahead).alias("scored"), F.sum("__sum").over(ahead).alias("sum")).alias("__span"))
    best = (spans.where("__next = 0").groupBy("product_id")
            .agg(F.sum("__n").alias("review_count"), F.sum("__scored").alias("__scored"), F.coalesce(F.sum("__sum"), F.lit(0)).alias("__sum"),
                 F.max("__span").alias("__best")))
    inside, outside = F.col("__best.scored"), F.col("__scored") - F.col("__best.scored")
    return best.select("product_id", "review_count", (-F.col("__best.before")).alias("burst_start"), F.col("__best.n").alias("burst_reviews"),
                       F.try_divide("__best.sum", inside).alias("burst_score"),
                       F.try_divide(F.col("__sum") - F.coalesce("__best.sum", F.lit(0)), outside).alias("other_score"))
