"""Reading the Parquet tables a data folder holds (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.schema import REVIEW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_reviews(spark: SparkSession, data_dir: str, name: str = "reviews") -> DataFrame:
    """The typed review table, with columns cast to the declared review schema."""
    return read_review_table(spark, table_path(data_dir, name))


def read_review_table(spark: SparkSession, path: str) -> DataFrame:
    """The typed review table stored as Parquet at ``path``."""
    return spark.read.parquet(path).select([F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields])


def line_columns() -> list[Column]:
    return [F.col("file_name").cast("string"), F.col("line_no").cast("bigint"), F.col("line").cast("string")]


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw line table: (file_name, line_no, line), one row per physical line of an export."""
    return read_table(spark, data_dir, name).select(*line_columns())
