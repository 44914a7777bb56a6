"""Raw files as numbered lines, whole exports from them, and jobs that start from folders."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from reviewscope.operators import helpfulness
from reviewscope.plans import jobs
from reviewscope.schema import EXPORT_HEADER_NAMES
from reviewscope.sources import files
from reviewscope.sources.raw_files import holds_parquet, read_any_lines, read_raw_lines
from support import assert_same_bag


def folder_of(contents: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="raw-")
    for name, text in contents.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    return folder


def test_lines_keep_their_numbers_across_parts(spark):
    texts = {"a.csv": "".join(f"line {i} é{'x' * (i % 50)}\n" for i in range(4000)), "deep/b c+d%.csv": "\n\none\r\n\nlast", "empty.csv": ""}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        found = read_raw_lines(spark, folder_of(texts)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = [(name, i, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text]
    assert sorted(map(tuple, found)) == sorted(expected)


@pytest.fixture(scope="module")
def exports():
    """Made-up exports: two column orders, line breaks and commas inside texts, a repeated header."""
    rows = [[str(i), f"P{i % 5}", f"U{i % 7}", "Ann, B", str(i % 3), "2", str(5 - i // 30), "1293840000", "ok", f"good\n\n\"tea\", {i}" + ", " * 50]
            for i in range(60)]
    contents = {}
    for name, order in {"one/x.csv": range(10), "two/x.csv": [9, 2, 1, 0, 5, 4, 3, 8, 7, 6]}.items():
        path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "x")
        with open(path, "w", newline="") as f:
            writer = csv.writer(f, lineterminator="\n")
            for k, row in enumerate([EXPORT_HEADER_NAMES, *rows[:30], EXPORT_HEADER_NAMES, *rows[30:]]):
                writer.writerow([row[i] for i in order])
        with open(path, newline="") as f:
            contents[name] = f.read()
    return folder_of(contents), rows


def test_folder_with_two_column_orders(spark, exports):
    folder, rows = exports
    loaded = files.read_exports(spark, folder).collect()
    expected = [(int(r[0]), r[1], r[2], r[3], int(r[4]), int(r[5]), int(r[6]), int(r[7]), r[8], r[9]) for r in rows]
    for name in ("one/x.csv", "two/x.csv"):
        assert sorted(tuple(r)[2:] for r in loaded if r.file_name == name) == sorted(expected)
    assert sorted(r.line_no for r in loaded if r.file_name == "one/x.csv")[:3] == [2, 5, 8]


def test_jobs_start_from_folders(spark, exports):
    folder, _ = exports
    out = tempfile.mkdtemp(prefix="out-")
    reviews = files.read_csv_by_header(spark, folder)
    got = jobs.appreciation_csv_job(spark, folder, f"{out}/ranking")
    assert_same_bag(got.collect(), helpfulness.user_appreciation_ranking(reviews).collect())
    one = os.path.join(folder, "one")
    assert jobs.top_words_csv_job(spark, one, f"{out}/words").count() > 0
    assert jobs.affinity_greedy_report_job(spark, one, f"{out}/groups").count() > 0
    votes = folder_of({"v.tsv": "UserId\tHelpfulnessNumerator\tHelpfulnessDenominator\nU1\t1\t2\nU2\t\t4\n"})
    assert [(r.user_id, r.appreciation) for r in jobs.appreciation_extract_job(spark, votes, f"{out}/votes").collect()] == [("U1", 0.5), ("U2", None)]
    scores = folder_of({"s.tsv": "".join(f"P{p}\tU{u}\t5\n" for p in range(3) for u in range(2))})
    assert [r.users for r in jobs.affinity_extract_job(spark, scores, f"{out}/scores").collect()] == [["U0", "U1"]]


def test_line_tables_are_told_from_raw_files(spark, exports):
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "lines")
    lines = read_raw_lines(spark, exports[0])
    lines.write.parquet(path)
    assert holds_parquet(spark, path) and not holds_parquet(spark, exports[0])
    assert_same_bag(read_any_lines(spark, path).collect(), lines.collect())
