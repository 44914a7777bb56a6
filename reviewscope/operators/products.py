"""Job 1: each year's most-reviewed products and the words used most often about them.

Words are maximal runs of non-blank characters (or pieces between single spaces with
``split='space'``), kept exactly as written, that have at least ``min_len`` code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.text import qualifying_words, word_split_pattern
from reviewscope.functions.time import review_year
from reviewscope.operators.ordering import broadcast_if_small

WORDLESS_MODES = ("drop", "keep", "skip")
# Top-product tables hold at most n rows per year; above this many rows they are joined by
# shuffle instead of broadcast.
MAX_BROADCAST_TOP_ROWS = 200_000


def keyed_reviews(reviews: DataFrame, tz: str = "UTC") -> DataFrame:
    """Reviews that have a product and a time, with their calendar ``year`` in ``tz``."""
    return (reviews.where(F.col("product_id").isNotNull() & F.col("time").isNotNull())
            .withColumn("year", review_year("time", tz)))


def reviews_per_year(reviews: DataFrame, tz: str = "UTC") -> DataFrame:
    """Review rows per calendar year; rows without a time form the NULL year."""
    return (reviews.select(review_year("time", tz).alias("year"))
            .groupBy("year").agg(F.count(F.lit(1)).alias("review_count")))


def product_year_counts(reviews: DataFrame, tz: str = "UTC") -> DataFrame:
    """Reviews per (year, product_id). Partial aggregation runs before the shuffle, so a product
    holding a large share of all rows sends one partial count per map task."""
    return (keyed_reviews(reviews, tz).groupBy("year", "product_id")
            .agg(F.count(F.lit(1)).alias("review_count")))


def _rank(partition: list[str], order: list[Column], name: str) -> Column:
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order)).alias(name)


def top_products_per_year(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most reviews per year (count descending, then product id); ties
    never extend the list. The row_number filter plans as WindowGroupLimit on both sides of the
    shuffle, so at most ``n`` rows per year leave each map task."""
    order = [F.col("review_count").desc(), F.col("product_id").asc()]
    ranked = counts.select("year", "product_id", "review_count",
                           _rank(["year"], order, "product_rank"))
    return ranked.where(F.col("product_rank") <= n).withColumn("product_rank", F.col("product_rank").cast("int"))


def review_words(reviews: DataFrame, split: str = "whitespace", min_len: int = 4) -> DataFrame:
    """One row per qualifying word occurrence: year, product_id, word. The text is split and
    exploded, then short pieces (and the empty pieces around leading or trailing blanks) are
    filtered as rows, which keeps the filter in generated code."""
    pieces = F.split(F.col("text"), word_split_pattern(split))
    return (reviews.select("year", "product_id", F.explode(pieces).alias("word"))
            .where(F.length("word") >= min_len))


def word_counts(keyed: DataFrame, split: str = "whitespace", min_len: int = 4) -> DataFrame:
    """Occurrences of each qualifying word per (year, product_id), repeats all counting."""
    return (review_words(keyed, split, min_len).groupBy("year", "product_id", "word")
            .agg(F.count(F.lit(1)).alias("word_count")))


def top_words_per_product(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of every (year, product_id): count descending, then word in
    code point order. Filtered on row_number, so WindowGroupLimit trims before the shuffle."""
    order = [F.col("word_count").desc(), F.col("word").asc()]
    ranked = counts.select("year", "product_id", "word", "word_count",
                           _rank(["year", "product_id"], order, "word_rank"))
    return ranked.where(F.col("word_rank") <= k).withColumn("word_rank", F.col("word_rank").cast("int"))


def restrict_to_top_products(keyed: DataFrame, top: DataFrame) -> DataFrame:
    """Rows of ``keyed`` whose (year, product_id) is a top product (a semi-join). ``top`` should
    come from :func:`small_top_table` so it is broadcast only after its size was checked."""
    return keyed.join(top.select("year", "product_id"), ["year", "product_id"], "left_semi")


def small_top_table(top: DataFrame) -> DataFrame:
    """Checkpoint a top-product table (at most ``n`` rows per year) and broadcast it if its
    counted size is within :data:`MAX_BROADCAST_TOP_ROWS`."""
    return broadcast_if_small(top, MAX_BROADCAST_TOP_ROWS, reuse=True)


def top_product_reviews(reviews: DataFrame, n: int = 10, tz: str = "UTC") -> DataFrame:
    """Review rows of each year's top-``n`` products, all columns kept and ``year`` added."""
    keyed = keyed_reviews(reviews, tz)
    top = small_top_table(top_products_per_year(product_year_counts(reviews, tz), n))
    return restrict_to_top_products(keyed, top)


def top_product_words(keyed: DataFrame, n: int = 10, k: int = 5, min_len: int = 4,
                      split: str = "whitespace", wordless: str = "drop") -> DataFrame:
    """Per year the ``n`` most-reviewed products and each one's ``k`` most frequent words, from
    rows that already carry (year, product_id, text), one row per review.

    ``wordless`` says what happens to a top product with no qualifying word: ``drop`` gives it no
    row and does not pass its slot on; ``keep`` gives it one row with NULL word columns; ``skip``
    leaves such products out of the year before ranking, so the next product moves up.

    Only the reviews of top products are split into words: the top table (at most ``n`` rows per
    year) is computed first and semi-joined to the reviews.
    """
    if wordless not in WORDLESS_MODES:
        raise ValueError(f"wordless must be one of {WORDLESS_MODES}")
    if wordless == "skip":
        has_word = F.size(qualifying_words("text", split, min_len)) > 0
        counts = (keyed.groupBy("year", "product_id")
                  .agg(F.count(F.lit(1)).alias("review_count"), F.max(has_word).alias("__has_word"))
                  .where("__has_word").drop("__has_word"))
    else:
        counts = keyed.groupBy("year", "product_id").agg(F.count(F.lit(1)).alias("review_count"))
    top = small_top_table(top_products_per_year(counts, n))
    words = top_words_per_product(word_counts(restrict_to_top_products(keyed, top), split, min_len), k)
    how = "left" if wordless == "keep" else "inner"
    joined = top.join(words, ["year", "product_id"], how)
    return joined.select("year", "product_id", "review_count", "product_rank", "word", "word_count",
                         "word_rank")


def yearly_top_product_words(reviews: DataFrame, n: int = 10, k: int = 5, min_len: int = 4,
                             split: str = "whitespace", wordless: str = "drop",
                             tz: str = "UTC") -> DataFrame:
    """Job 1 on the review table: reviews with a product and a time, years taken in ``tz``,
    then :func:`top_product_words`."""
    return top_product_words(keyed_reviews(reviews, tz), n, k, min_len, split, wordless)


def nest_top_words(flat: DataFrame) -> DataFrame:
    """One row per top product with its words as a ranked list of (word, word_count). The list
    holds at most ``k`` entries, so collecting it is bounded."""
    item = F.struct(F.col("word_rank"), F.col("word"), F.col("word_count"))
    grouped = (flat.where(F.col("word").isNotNull())
               .groupBy("year", "product_id", "review_count")
               .agg(F.array_sort(F.collect_list(item)).alias("__ranked")))
    words = F.transform("__ranked", lambda x: F.struct(x["word"].alias("word"),
                                                        x["word_count"].alias("word_count")))
    return grouped.select("year", "product_id", "review_count", words.alias("words"))


def product_year_text(reviews: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each (year, product_id)'s non-NULL texts sorted by code points and joined with one space;
    NULL when all texts are NULL. The joined value grows with the group, like any concatenation."""
    keyed = keyed_reviews(reviews, tz)
    texts = F.array_sort(F.collect_list("text"))
    return (keyed.groupBy("year", "product_id").agg(texts.alias("__texts"))
            .select("year", "product_id",
                    F.when(F.size("__texts") > 0, F.array_join("__texts", " ")).alias("text")))


def product_word_profile(reviews: DataFrame, split: str = "whitespace", min_len: int = 4,
                         tz: str = "UTC") -> DataFrame:
    """Each (year, product_id)'s whole vocabulary as two aligned space-separated lists: distinct
    qualifying words in code point order and their occurrence counts, with the review count.
    Products without a qualifying word give no row."""
    keyed = keyed_reviews(reviews, tz)
    counts = word_counts(keyed, split, min_len)
    profile = (counts.groupBy("year", "product_id")
               .agg(F.array_sort(F.collect_list(F.struct("word", "word_count"))).alias("__vocab")))
    reviews_n = keyed.groupBy("year", "product_id").agg(F.count(F.lit(1)).alias("review_count"))
    return profile.join(reviews_n, ["year", "product_id"]).select(
        "year", "product_id", "review_count",
        F.array_join(F.transform("__vocab", lambda x: x["word"]), " ").alias("words"),
        F.array_join(F.transform("__vocab", lambda x: x["word_count"].cast("string")), " ").alias("counts"),
    )
