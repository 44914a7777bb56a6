"""Text renderings of the yearly top words and of taste groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.operators.affinity import group_report_blocks

def report_order() -> list:
    """Report order: year descending, then product rank, then word rank."""
    return [F.col("year").desc(), F.col("product_rank").asc(), F.col("word_rank").asc()]


def yearly_report_lines(flat: DataFrame) -> DataFrame:
    """Indented report lines from yearly top products and words (``wordless='keep'`` rows).

    Per year a heading holding the year's digits (ranks 0, 0); per product a line
    TAB product_id TAB review_count TAB (word_rank 0); per word a line TAB word TAB word_count.
    Sorting by year descending, product_rank, word_rank gives report order. Each input row
    yields its heading, product and word lines in one pass; repeated headings and product lines
    are then removed with one distinct.
    """
    def line(product_rank, word_rank, text):
        return F.struct(F.col("year").cast("int").alias("year"), product_rank.cast("int").alias("product_rank"),
                        word_rank.cast("int").alias("word_rank"), text.alias("line"))

    heading = line(F.lit(0), F.lit(0), F.col("year").cast("string"))
    product = line(F.col("product_rank"), F.lit(0), F.format_string("\t%s\t%d\t", "product_id", "review_count"))
    word = F.when(F.col("word").isNotNull(),
                  line(F.col("product_rank"), F.col("word_rank"), F.format_string("\t%s\t%d", "word", "word_count")))
    lines = flat.select(F.explode(F.array_compact(F.array(heading, product, word))).alias("__l"))
    return lines.select("__l.*").distinct()


__all__ = ["report_order", "yearly_report_lines", "group_report_blocks"]
