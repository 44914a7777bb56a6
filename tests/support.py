"""Helpers for comparing Spark results with DuckDB statements and with plain Python."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["reviews", "review_lines", "word_extract_lines", "vote_extract_lines", "score_extract_lines"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows) -> Counter:
    return Counter(normalize(tuple(r)) for r in rows)


def assert_same_bag(actual_rows, expected_rows, label=""):
    actual, expected = as_bag(actual_rows), as_bag(expected_rows)
    if actual != expected:
        missing = list((expected - actual).items())[:5]
        extra = list((actual - expected).items())[:5]
        raise AssertionError(f"{label}: {sum((expected - actual).values())} rows missing, "
                             f"{sum((actual - expected).values())} unexpected\nmissing: {missing}\nextra: {extra}")
