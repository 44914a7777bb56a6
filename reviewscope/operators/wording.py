"""What reviews say: the words that set a product apart, and those that go with liking one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.text import word_split_pattern

# The stored weights hold the first term of every judgement under this word, which no text has.
PRIOR = ""


def _words(reviews: DataFrame, key: str, min_len: int = 1) -> DataFrame:
    """(key, word): one row per word of at least ``min_len`` code points."""
    return reviews.select(key, F.explode(F.split("text", word_split_pattern("whitespace"))).alias("word")).where(F.length("word") >= min_len)


def distinctive_product_words(reviews: DataFrame, k: int = 5, min_len: int = 4) -> DataFrame:
    """Each product's ``k`` words with the highest weight: occurrences times ln(products / products using the word).

    Words used everywhere weigh nothing. Ranks follow the weight rounded to 6 places, then the
    word. Counts are combined before every shuffle, so neither a popular product nor a common
    word gathers its occurrences in one task.
    """
    counts = (_words(reviews.where("product_id is not null"), "product_id", min_len)
              .groupBy("product_id", "word").agg(F.count(F.lit(1)).alias("word_count")))
    used = counts.groupBy("word").agg(F.count(F.lit(1)).alias("product_count"))
    products = counts.agg(F.count_distinct("product_id").alias("__products"))
    weighed = (counts.join(used, "word").crossJoin(F.broadcast(products))  # one row
               .withColumn("weight", F.col("word_count") * F.log(F.col("__products") / F.col("product_count"))))
    best = Window.partitionBy("product_id").orderBy(F.round("weight", 6).desc(), "word")
    return (weighed.withColumn("word_rank", F.row_number().over(best)).where(F.col("word_rank") <= k)
            .select("product_id", "word", "word_count", "product_count", "weight", "word_rank"))


def _texts(reviews: DataFrame) -> DataFrame:
    """(id, score, text) of the rows with a text, each id once."""
    return reviews.where("text is not null").select("id", "score", "text").dropDuplicates(["id"])


def liking_weights(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """(word, weight) learned from scored reviews: how much a word speaks for a score of ``min_score`` or more.

    A weight is the log ratio of the word's share among all words of liking reviews and of the
    others, each count raised by one. The row of :data:`PRIOR` holds the log ratio of the reviews.
    """
    scored = _texts(reviews).where("score is not null").withColumn("__liked", F.col("score") >= min_score)
    counts = (scored.select("__liked", F.explode(F.split("text", word_split_pattern("whitespace"))).alias("word")).where("word <> ''")
              .groupBy("word").agg(F.count_if("__liked").alias("__l"), F.count_if(~F.col("__liked")).alias("__d")))
    totals = counts.agg(F.coalesce(F.sum("__l"), F.lit(0)).alias("__all_l"), F.coalesce(F.sum("__d"), F.lit(0)).alias("__all_d"),
                        F.count(F.lit(1)).alias("__words"))

    def share(n: str, total: str):
        return F.log((F.col(n) + 1) / (F.col(total) + F.col("__words")))

    weights = counts.crossJoin(F.broadcast(totals)).select("word", (share("__l", "__all_l") - share("__d", "__all_d")).alias("weight"))
    prior = scored.agg(F.log((F.count_if("__liked") + 1) / (F.count_if(~F.col("__liked")) + 1)).alias("weight"))
    return weights.unionByName(prior.select(F.lit(PRIOR).alias("word"), "weight"))


def judge_reviews(reviews: DataFrame, weights: DataFrame) -> DataFrame:
    """(id, log_odds, liked) of every review with a text but no score, by the weights of its words.

    Unknown words add nothing; an empty text is judged by the first term alone.
    """
    missing = _texts(reviews).where("score is null")
    known = weights.where(F.col("word") != PRIOR)
    sums = (_words(missing, "id").groupBy("id", "word").count().join(known, "word")
            .groupBy("id").agg(F.sum(F.col("count") * F.col("weight")).alias("__sum")))
    prior = weights.where(F.col("word") == PRIOR).select(F.col("weight").alias("__prior"))
    judged = (missing.select("id").join(sums, "id", "left").crossJoin(F.broadcast(prior))
              .select("id", (F.col("__prior") + F.coalesce("__sum", F.lit(0.0))).alias("log_odds")))
    return judged.withColumn("liked", F.col("log_odds") > 0)
