"""Merging newly delivered records into stored reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.schema import REVIEW_COLUMNS


def merge_reviews(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """One row per id: the delivered record where there is one, else the stored row.

    ``delivery`` comes from :func:`reviewscope.sources.export_lines.parse_export_records`. Of several
    records with one id the last counts: greatest file name, then greatest line. A record replaces
    a row as a whole, missing fields included. Records without an id are ignored. ``change`` is
    kept, replaced or added.
    """
    last = (delivery.where("id is not null").groupBy("id").agg(F.max(F.struct("file_name", "line_no", *REVIEW_COLUMNS[1:])).alias("__new"))
            .withColumnRenamed("id", "__id"))
    once = stored.dropDuplicates(["id"])
    joined = once.join(last, F.col("id") == F.col("__id"), "full")
    delivered = F.col("__id").isNotNull()
    values = [F.when(delivered, F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) for c in REVIEW_COLUMNS[1:]]
    change = F.when(~delivered, "kept").when(F.col("id").isNull(), "added").otherwise("replaced")
    return joined.select(F.coalesce("id", "__id").alias("id"), *values, change.alias("change"))
