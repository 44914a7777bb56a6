"""Writers (and matching readers) for the formats the review jobs exchange: quoted CSV,
tab-separated extracts, JSON lines, plain text reports, delimited array lines and named tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.schema import REVIEW_SCHEMA
from reviewscope.session import new_work_path
from reviewscope.sources.extracts import parse_tab_lines

# Separator placed between array items in delimited exports.
ITEM_SEPARATOR = "\u0002"


def write_csv(df: DataFrame, path: str, mode: str = "error", sep: str = ",", header: bool = False) -> None:
    """Write standard CSV: fields holding the separator, quotes or line breaks are quoted, quotes
    doubled; leading and trailing spaces kept; NULL as an empty field and the empty string as
    "". ``mode='error'`` refuses a folder that already exists and leaves it untouched."""
    (df.write.mode(mode)
     .option("escape", '"').option("sep", sep).option("header", header).option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType = REVIEW_SCHEMA, sep: str = ",",
             header: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv` (multi-line quoted fields allowed).

    The line separator is named, since a guess from the first file's first line break goes wrong
    where that stands inside a text. A null marker that no value can equal keeps an empty quoted
    field apart from an absent one.
    """
    return (spark.read.schema(schema)
            .option("multiLine", True).option("lineSep", "\n").option("escape", '"').option("sep", sep).option("header", header)
            .option("nullValue", uuid.uuid4().hex)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def _flat_text(c: Column) -> Column:
    """A value as extract text: tabs, carriage returns and line feeds each become one space."""
    return F.regexp_replace(c.cast("string"), r"[\t\r\n]", " ")


def write_tab_extract(df: DataFrame, path: str, header: str | None = None, mode: str = "error") -> None:
    """Write a tab-separated extract of ``df``'s columns in order, values flattened to one line,
    NULL and empty values as empty fields. With ``header`` (tab-separated names) every written
    file starts with that line."""
    names = header.split("\t") if header is not None else [f"c{i}" for i in range(len(df.columns))]
    flat = df.select([_flat_text(F.col(c)).alias(n) for c, n in zip(df.columns, names)])
    (flat.write.mode(mode)
     .option("sep", "\t").option("quote", "").option("header", header is not None)
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_tab_extract(spark: SparkSession, path: str, layout, header: str | None = None) -> DataFrame:
    """Read a tab-separated extract back, dropping header lines wherever they stand."""
    return parse_tab_lines(spark.read.text(path), layout, header, line_col="value")


def write_json_lines(df: DataFrame, path: str, mode: str = "error") -> None:
    """One JSON object per line. Writers refuse an existing folder unless ``mode`` says to
    replace it (``overwrite``), which jobs that replace earlier output pass explicitly."""
    df.write.mode(mode).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_text_lines(df: DataFrame, path: str, line: str, order: list[Column], mode: str = "error") -> None:
    """Write column ``line`` as text in ``order``: a global sort range-partitions the rows, and
    part files follow the ranges, so reading the files in name order gives the report order."""
    df.orderBy(*order).select(F.col(line).alias("value")).write.mode(mode).text(path)


def delimited_array_line(first: Column, second: Column, item_sep: str = ITEM_SEPARATOR, sep: str = ",") -> Column:
    """Two arrays as one text line: items joined by ``item_sep``, the arrays joined by ``sep``."""
    return F.concat(F.array_join(first, item_sep), F.lit(sep), F.array_join(second, item_sep))


def write_delimited_arrays(df: DataFrame, path: str, first: str, second: str, order: list[Column],
                           item_sep: str = ITEM_SEPARATOR, sep: str = ",", mode: str = "error") -> None:
    """Write two array columns as delimited text lines in ``order`` (a CSV writer cannot write
    arrays): items joined by ``item_sep``, the two arrays joined by ``sep``."""
    lines = df.select(delimited_array_line(F.col(first), F.col(second), item_sep, sep).alias("__line"), *order)
    write_text_lines(lines, path, "__line", order, mode)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if absent, optionally at ``location`` (a shared folder)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def store_table(df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Store ``df`` as the named table and return the stored table.

    ``overwrite`` replaces earlier contents (creating the table if absent), so rerunning, or
    running after a stopped run, leaves one copy; ``ignore`` keeps an existing table as it is
    (CREATE TABLE IF NOT EXISTS); ``error`` refuses an existing table.

    The rows go to a fresh folder below the shared work folder first, and the name is pointed at it
    once they are complete. So a failed write leaves the earlier table readable, and files that a
    stopped run left behind are never in the way. A table with the same columns only changes its
    folder, so there is no moment without a table.
    """
    spark = df.sparkSession
    if mode not in ("overwrite", "ignore", "error"):
        raise ValueError("mode must be overwrite, ignore or error")
    if spark.catalog.tableExists(name):
        if mode == "ignore":
            return spark.table(name)
        if mode == "error":
            raise ValueError(f"table {name} exists")
    path = new_work_path(spark, "table")
    df.write.parquet(path)
    if spark.catalog.tableExists(name) and _columns(spark.table(name)) == _columns(df):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return spark.table(name)
    drop_table(spark, name)
    return spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


__all__ = [
    "ITEM_SEPARATOR", "write_csv", "read_csv", "write_tab_extract", "read_tab_extract",
    "write_json_lines", "read_json_lines", "write_text_lines", "delimited_array_line",
    "write_delimited_arrays", "ensure_database", "store_table", "drop_table",
]
