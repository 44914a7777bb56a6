"""Streams: results after several arrivals, stops and restarts equal the batch analyses."""

from __future__ import annotations

import os
import tempfile

from reviewscope.operators import helpfulness, products
from reviewscope.schema import LINES_SCHEMA, REVIEW_SCHEMA
from reviewscope.sources import export_lines
from reviewscope.streaming import ingest, running
from support import assert_same_bag

HEADER = "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,Score,Time,Summary,Text"
Y2011, Y2008 = 1293840000, 1199145600

# Made-up reviews for the test, landed in three arrivals.
BATCHES = [
    [(1, "P1", "U1", None, 1, 2, 5, Y2011, None, "a"), (2, "P1", "U2", None, 0, 0, 4, Y2011, None, "b")],
    [(3, "P2", "U1", None, 3, 3, 5, Y2011, None, "c"), (4, None, None, None, None, 2, 1, None, None, None)],
    # a review that arrives years late, a repeated row and a missing numerator
    [(5, "P1", "U3", None, 2, 2, 5, Y2008, None, "d"), (3, "P2", "U1", None, 3, 3, 5, Y2011, None, "c"),
     (6, "P3", "U2", None, None, 4, 5, Y2011, None, "e")],
]


def land(spark, rows, schema, folder, name):
    staging = tempfile.mkdtemp(prefix="staging-")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{staging}/out")
    part = [p for p in os.listdir(f"{staging}/out") if p.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(f"{staging}/out/{part}", f"{folder}/{name}.parquet")


def test_running_aggregates_survive_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{work}/landing"
    for i, rows in enumerate(BATCHES):
        land(spark, rows, REVIEW_SCHEMA, source, f"batch-{i}")
        running.start_appreciation_stream(spark, source, f"{work}/app", f"{work}/app-ckpt").awaitTermination()
        running.start_product_year_count_stream(spark, source, f"{work}/cnt", f"{work}/cnt-ckpt").awaitTermination()
        if i == 1:
            running.compact_appreciation(spark, f"{work}/app")
            running.compact_product_year_counts(spark, f"{work}/cnt")
    # a restart with nothing new changes nothing
    running.start_appreciation_stream(spark, source, f"{work}/app", f"{work}/app-ckpt").awaitTermination()
    everything = spark.createDataFrame([r for rows in BATCHES for r in rows], REVIEW_SCHEMA)
    expected = helpfulness.user_appreciation_ranking(everything).select("user_id", "appreciation")
    assert_same_bag(running.current_appreciation(spark, f"{work}/app").collect(), expected.collect(), "appreciation")
    counts = running.current_product_year_counts(spark, f"{work}/cnt").collect()
    assert_same_bag(counts, products.product_year_counts(everything).collect(), "counts")
    assert (2008, "P1", 1) in [tuple(r) for r in counts]


def test_export_ingest_takes_each_file_once(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    # Made-up export files for the test: a multi-line field and a repeated header.
    files = {
        "a.csv": [HEADER, '1,P1,U1,Ann,1,2,5,1293840000,ok,"two', 'lines"', "2,P2,U2,Bo,0,0,4,1293840000,s,t"],
        "b.csv": [HEADER, "3,P3,U3,Cy,1,1,5,1293840000,s,t"],
        "c.csv": [HEADER, "4,P4,U4,Di,1,1,5,1293840000,s,t", HEADER, "5,P5,U5,Ed,1,1,5,1293840000,s,t"],
    }
    all_lines = []
    for i, (name, lines) in enumerate(files.items()):
        rows = [(name, n + 1, line) for n, line in enumerate(lines)]
        all_lines.extend(rows)
        land(spark, rows, LINES_SCHEMA, f"{work}/landing", f"export-{i}")
        ingest.start_export_ingest(spark, f"{work}/landing", f"{work}/table", f"{work}/ckpt").awaitTermination()
        ingest.start_export_ingest(spark, f"{work}/landing", f"{work}/table", f"{work}/ckpt").awaitTermination()
    got = ingest.review_table(spark, f"{work}/table").collect()
    expected = export_lines.parse_review_csv(spark.createDataFrame(all_lines, LINES_SCHEMA)).collect()
    assert_same_bag(got, expected, "ingest")
    assert len(got) == 5


def test_many_small_exports_share_a_batch_of_limited_size(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="small-exports-")
    for i in range(6):  # made-up export files for the test
        land(spark, [(f"{i}.csv", 1, HEADER), (f"{i}.csv", 2, f"{i},P,U,Ann,1,2,5,1293840000,s,t")], LINES_SCHEMA, f"{work}/landing", f"export-{i}")
    size = os.path.getsize(f"{work}/landing/export-0.parquet")
    for name, limit, batches in (("together", ingest.MAX_BATCH_BYTES, 1), ("parted", 2 * size + size // 2, 3)):
        monkeypatch.setattr(ingest, "MAX_BATCH_BYTES", limit)
        ingest.start_export_ingest(spark, f"{work}/landing", f"{work}/{name}", f"{work}/{name}-ckpt").awaitTermination()
        assert len([d for d in os.listdir(f"{work}/{name}") if d.startswith("batch_id=")]) == batches
        assert sorted(r.id for r in ingest.review_table(spark, f"{work}/{name}").collect()) == list(range(6))


def test_streams_without_batches_give_empty_results(spark):
    work = tempfile.mkdtemp(prefix="empty-")
    assert running.current_appreciation(spark, f"{work}/none").count() == 0
    assert running.current_product_year_counts(spark, f"{work}/none").count() == 0
    assert ingest.review_table(spark, f"{work}/none").count() == 0
