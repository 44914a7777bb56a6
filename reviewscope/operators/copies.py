"""Reviews posted more than once: under several variants of a product, or delivered again.

Shops show one written review under every variant of an item, each time with an id of its own.
Rows are such copies when user, time and text are all present and equal, compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.operators.components import connected_components
from reviewscope.operators.ordering import materialize
from reviewscope.schema import REVIEW_COLUMNS


def written_key() -> Column:
    """A digest of who wrote what and when; NULL where one of them is missing or the text is empty.

    The user's length stands before the name, so no two different reviews give the same input.
    """
    parts = F.concat_ws("\n", F.col("time").cast("string"), F.length("user_id").cast("string"), "user_id", "text")
    return F.when(F.col("time").isNotNull() & F.col("user_id").isNotNull() & (F.col("text") != ""), F.sha2(parts, 256))


def product_variant_groups(reviews: DataFrame) -> DataFrame:
    """Listings that are variants of one item: (product_id, item_id, listings) of every product.

    Two products belong together if a review stands under both, also through a chain of others.
    ``item_id`` is the smallest product of the item. A review's products are each linked to the
    smallest of them, so one under thousands of listings gives thousands of links, not millions.
    """
    posted = materialize(reviews.where("product_id is not null").select("product_id", written_key().alias("__key")).distinct())
    first = posted.where("__key is not null").groupBy("__key").agg(F.min("product_id").alias("a"))
    links = posted.join(first, "__key").where("product_id <> a").select("a", F.col("product_id").alias("b")).distinct()
    items = connected_components(links).select(F.col("node").alias("product_id"), F.col("component").alias("item_id"))
    listed = materialize(posted.select("product_id").distinct().join(items, "product_id", "left")
                         .select("product_id", F.coalesce("item_id", "product_id").alias("item_id")))
    sizes = listed.groupBy("item_id").agg(F.count(F.lit(1)).alias("listings"))
    return listed.join(sizes, "item_id").select("product_id", "item_id", "listings")


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per written review, with the sorted products it was posted under.

    Columns are those of the copy with the smallest id; ``copies`` counts the ids. Reviews without
    a :func:`written_key` are copies only of rows with their own id.
    """
    keyed = reviews.withColumn("__key", written_key())
    kept = [c for c in REVIEW_COLUMNS if c != "product_id"]  # id comes first, so the least struct has the least id
    grouped = (keyed.groupBy("__key", F.when(F.col("__key").isNull(), F.col("id")).alias("__own"))
               .agg(F.min(F.struct(*kept)).alias("__first"), F.array_sort(F.collect_set("product_id")).alias("product_ids"),
                    F.size(F.collect_set("id")).cast("bigint").alias("copies")))
    return grouped.select("__first.*", "product_ids", "copies")
