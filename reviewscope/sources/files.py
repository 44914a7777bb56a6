"""Readers for review exports and extracts kept as plain files (rather than landed line tables).

Large files are read by many tasks, records with quoted line breaks included: the files become
numbered lines first (:mod:`reviewscope.sources.raw_files`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.functions.numbers import empty_to_null, strict_int
from reviewscope.schema import REVIEW_FIELDS, extract_schema
from reviewscope.sources.export_lines import parse_export_records
from reviewscope.sources.raw_files import read_raw_lines

_ALL_TEXT = T.StructType([T.StructField(name, T.StringType(), True) for _, name, _ in REVIEW_FIELDS])


def _typed_columns(df: DataFrame) -> DataFrame:
    out = []
    for _, name, dtype in REVIEW_FIELDS:
        if isinstance(dtype, (T.LongType, T.IntegerType)):
            out.append(strict_int(F.col(name), "bigint" if isinstance(dtype, T.LongType) else "int").alias(name))
        else:
            out.append(empty_to_null(F.col(name)).alias(name))
    return df.select(*out)


def read_exports(spark: SparkSession, path: str, mapping: str = "header", multiline: bool = True) -> DataFrame:
    """Typed review records of a folder of CSV exports, with their file and first line."""
    return parse_export_records(read_raw_lines(spark, path), mapping, multiline)


def read_reviews_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Quoted CSV exports with a header line, fields by position into the typed review schema.
    Unparsable integers become NULL; doubled quotes inside quoted fields are one quote."""
    return read_exports(spark, path, "position", multiline).drop("file_name", "line_no")


def read_csv_by_header(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Quoted CSV exports whose headers name the columns, so every file may order them its own way."""
    return read_exports(spark, path, "header", multiline).drop("file_name", "line_no")


def read_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Files split at every separator with quotes ignored; extra fields are dropped and a header
    line is read as data, as plain split-based loaders do."""
    raw = spark.read.schema(_ALL_TEXT).option("sep", sep).option("quote", "").csv(path)
    return _typed_columns(raw)


def read_job_tsv(spark: SparkSession, path: str, layout) -> DataFrame:
    """A tab-separated extract file read with its three-column layout (no header)."""
    return spark.read.schema(extract_schema(layout)).option("sep", "\t").option("quote", "").csv(path)


__all__ = ["read_exports", "read_reviews_csv", "read_csv_by_header", "read_delimited", "read_job_tsv"]
