"""Readers for exports kept as plain CSV files and for extract files."""

from __future__ import annotations

import os
import tempfile

import pytest

from reviewscope.schema import SCORE_EXTRACT
from reviewscope.sources import files

# A made-up export file for the test: quoted commas, doubled quotes, a bad integer, a short row.
EXPORT = """Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,Score,Time,Summary,Text
1,P1,U1,Ann,1,2,5,1293839999,ok,good good tea
2,P1,U2,"Lee, B",0,0,4,1293840000,ok,plain text
3,P2,U1,Ann,3,3,4,1293840000,ok,"rich, dark roast"
4,P2,U3,Cy,1,4,2,1293840000,ok,"said ""wow, nice"" twice"
5,P3,U3,Cy,x,2,5,1293840000,ok,bad numerator
6,P3,U4
7,P3,U5,Di,1,1,5,1293840000,"yes, really",body text
"""


@pytest.fixture(scope="module")
def export_path():
    folder = tempfile.mkdtemp(prefix="export-")
    with open(os.path.join(folder, "reviews.csv"), "w") as f:
        f.write(EXPORT)
    return folder


def test_quoted_reader(spark, export_path):
    rows = {r.id: r for r in files.read_reviews_csv(spark, export_path).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[2].profile_name == "Lee, B" and rows[2].score == 4
    assert rows[3].text == "rich, dark roast"
    assert rows[4].text == 'said "wow, nice" twice'
    assert rows[5].helpful_num is None and rows[5].helpful_den == 2
    assert rows[6].user_id == "U4" and rows[6].profile_name is None and rows[6].text is None
    assert rows[7].summary == "yes, really" and rows[7].text == "body text"


def test_header_reader_allows_any_column_order(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    with open(os.path.join(folder, "reordered.csv"), "w") as f:
        f.write("Text,Score,UserId,ProductId,Id,Time,Summary,ProfileName,HelpfulnessDenominator,HelpfulnessNumerator\n")
        f.write('"hello, world",4,U9,P9,10,1293840000,sum,Gil,3,1\n')
    row = files.read_csv_by_header(spark, folder).collect()[0]
    assert (row.id, row.product_id, row.user_id, row.helpful_num, row.helpful_den, row.text) == (
        10, "P9", "U9", 1, 3, "hello, world")


def test_unquoted_reader_splits_at_every_comma(spark, export_path):
    rows = files.read_delimited(spark, export_path).collect()
    header = [r for r in rows if r.product_id == "ProductId"]
    assert len(header) == 1 and header[0].id is None and header[0].score is None
    lee = [r for r in rows if r.id == 2][0]
    assert lee.profile_name == '"Lee' and lee.helpful_num is None and lee.score == 0 and lee.text == "ok"
    rich = [r for r in rows if r.id == 3][0]
    assert rich.text == '"rich'


def test_job_tsv_reader(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    with open(os.path.join(folder, "scores.tsv"), "w") as f:
        f.write("P1\tU1\t5\nP2\tU2\tfour\n")
    rows = [tuple(r) for r in files.read_job_tsv(spark, folder, SCORE_EXTRACT).collect()]
    assert sorted(rows, key=repr) == sorted([("P1", "U1", 5), ("P2", "U2", None)], key=repr)
