"""Scores of products with the generosity of their reviewers taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.operators.ordering import materialize


def _through_users(ratings: DataFrame, values: DataFrame) -> DataFrame:
    """(product_id, back): each product's ``value`` passed to its reviewers, averaged there, and returned."""
    users = (ratings.join(values, "product_id").groupBy("user_id")
             .agg((F.sum(F.col("n") * F.col("value")) / (F.first("user_n") + 1)).alias("__mean")))
    return ratings.join(users, "user_id").groupBy("product_id").agg(F.sum(F.col("n") * F.col("__mean")).alias("back"))


def fair_product_scores(reviews: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Each product's review count, mean score and fair score.

    A score is read as the overall mean plus the user's generosity plus the product's merit, and
    both are chosen to leave the least squared error, their own squares included. The fair score is
    the mean plus the merit. Reviews without product, user or score are left out; an empty table
    gives an empty result.

    With generosity expressed by merit, one equation per product is left. Conjugate gradients solve
    them: each step sends a number per product to the users and back, over one row per user and
    product, and writes the state to the shared folder. The equations' smallest eigenvalue is at
    least 1, so no score is further off than the length of the remaining error, which ends below
    ``tolerance``.
    """
    rated = reviews.where("product_id is not null and user_id is not null and score is not null")
    pairs = materialize(rated.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total")))
    mean = pairs.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
    users = pairs.groupBy("user_id").agg(F.sum("n").alias("user_n"), (F.sum("total") - mean * F.sum("n")).alias("user_rest"))
    ratings = materialize(pairs.join(users, "user_id"))
    products = ratings.groupBy("product_id").agg(
        F.sum("n").alias("review_count"), (F.sum("total") / F.sum("n")).alias("mean_score"),
        (F.sum("total") - mean * F.sum("n") - F.sum(F.col("n") * F.col("user_rest") / (F.col("user_n") + 1))).alias("rest"))
    ratings = ratings.select("user_id", "product_id", "n", "user_n")

    weight = F.col("review_count") + 1
    state = materialize(products.select("*", F.lit(0.0).alias("merit"), (F.col("rest") / weight).alias("value")))

    def lengths(df: DataFrame) -> tuple[float, float]:
        return tuple(x or 0.0 for x in df.agg(F.sum(F.col("rest") * F.col("rest") / weight), F.sum(F.col("rest") * F.col("rest"))).first())

    scaled, left = lengths(state)
    while left > tolerance * tolerance:
        step = materialize(state.join(_through_users(ratings, state.select("product_id", "value")), "product_id")
                           .withColumn("change", weight * F.col("value") - F.col("back")).drop("back"))
        size = scaled / step.agg(F.sum(F.col("value") * F.col("change"))).first()[0]
        moved = step.withColumns({"merit": F.col("merit") + size * F.col("value"), "rest": F.col("rest") - size * F.col("change")}).drop("change")
        before = scaled
        scaled, left = lengths(moved)
        state = moved.withColumn("value", F.col("rest") / weight + scaled / before * F.col("value"))
    return state.select("product_id", "review_count", "mean_score", (mean + F.col("merit")).alias("fair_score"))
