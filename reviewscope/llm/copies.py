"""Collapsing exact copies of documents before the costlier duplicate searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents without an id rank after all others, in an order fixed by their text.
_NO_ID = 1 << 62


def order_id(doc_id: str = "doc_id", text: str = "text") -> Column:
    """The id by which documents are ordered; never null."""
    by_text = F.shiftrightunsigned(F.xxhash64(text), 2).bitwiseOR(F.lit(_NO_ID))
    return F.coalesce(F.col(doc_id).cast("long"), by_text)


def keyed_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, order_id, text_key, text) of every row; a null text counts as empty."""
    rows = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return rows.select("doc_id", order_id().alias("order_id"), F.md5("text").alias("text_key"), "text")


def first_copies(documents: DataFrame) -> DataFrame:
    """One row (order_id, text_key, copies, node, text) per distinct text, with its smallest order_id.

    ``node`` is a number of the text's own: its order_id, or one drawn from its key where several
    texts share that id.

    Copies are counted on their short keys, combined before the shuffle, so a text that fills a
    third of the table costs no more than any other. Whole texts are shuffled once, by order_id;
    plans that use the result several times share that shuffle.
    """
    keyed = keyed_documents(documents)
    groups = keyed.groupBy("text_key").agg(F.min("order_id").alias("order_id"), F.count(F.lit(1)).alias("copies"))
    # Different texts may share an id; their keys stay together in one short list.
    wanted = groups.groupBy("order_id").agg(F.map_from_entries(F.collect_list(F.struct("text_key", "copies"))).alias("keys"))
    texts = (keyed.select("order_id", "text_key", "text").repartition("order_id")
             .groupBy("order_id", "text_key").agg(F.first("text").alias("text")))
    return (texts.join(wanted.hint("shuffle_hash"), "order_id")
            .select("order_id", "text_key", F.col("keys")[F.col("text_key")].alias("copies"),
                    F.when(F.size("keys") == 1, F.col("order_id"))
                    .otherwise(F.shiftrightunsigned(F.xxhash64("text_key"), 2).bitwiseOR(F.lit(_NO_ID))).alias("node"), "text")
            .where(F.col("copies").isNotNull()))
