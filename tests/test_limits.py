"""Values beyond ordinary sizes: long records, far times, odd line breaks, interrupted writes.

All rows are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from reviewscope.functions.time import review_year
from reviewscope.operators.approx import top_products_per_year_approx
from reviewscope.session import new_work_path
from reviewscope.sources.export_lines import assemble_records, clean_lines
from reviewscope.sources.sinks import drop_table, read_csv, store_table, write_csv
from reviewscope.streaming.running import APPRECIATION_UPDATES, compact_appreciation, latest_updates


def test_records_with_very_many_fields(spark):
    lines = ["Id,Text", "1," + "a," * 50_000, '2,"' + "b," * 50_000 + '"', "3," + '"c",' * 50_000, '4,"open', 'end"']
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    assert {r.line_no for r in assemble_records(clean_lines(df)).collect()} == {2, 3, 4, 5}


def test_far_times_have_years(spark):
    cycle = 12_622_780_800
    times = [0, -1, 9_500_000_000_000, 1_300_000_000_000_000, cycle * 5_000_000, -cycle * 5_000_000, 2**62, None]
    df = spark.createDataFrame([(t,) for t in times], "t long").select(review_year("t").alias("utc"), review_year("t", "Europe/Rome").alias("rome"))
    years = [r.utc for r in df.collect()]
    assert years[:2] == [1970, 1969] and years[4:] == [1970 + 400 * 5_000_000, 1970 - 400 * 5_000_000, None, None]
    assert abs(years[2] - (1970 + 9_500_000_000_000 / 31_556_952)) < 1 and abs(years[3] - (1970 + 1.3e15 / 31_556_952)) < 1


def test_csv_keeps_every_line_break(spark, tmp_path):
    rows = [("a\rb", 1), ("c\r\nd", 2), ("\u0000", 3), ("", 4), (None, 5), ("e\nf,\"", 6)]
    df = spark.createDataFrame(rows, "text string, n int").coalesce(1)
    write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), df.schema).collect()), key=lambda r: r[1]) == rows


def test_stored_table_survives_a_failed_write(spark):
    store_table(spark.range(3), "kept_numbers")
    with pytest.raises(Exception):
        store_table(spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), "kept_numbers")
    assert spark.table("kept_numbers").count() == 3
    assert store_table(spark.range(7), "kept_numbers").count() == 7
    assert store_table(spark.range(9), "kept_numbers", "ignore").count() == 7
    with pytest.raises(ValueError):
        store_table(spark.range(9), "kept_numbers", "error")
    drop_table(spark, "kept_numbers")


def test_flat_years_are_counted_exactly(spark):
    few = spark.range(4000).select(F.format_string("top%d", F.col("id") % 10).alias("product_id"))
    many = spark.range(500_000).select(F.format_string("p%d", F.col("id") % 100_000).alias("product_id"))
    reviews = few.unionByName(many).withColumn("time", F.lit(1_200_000_000).cast("long"))
    got = top_products_per_year_approx(reviews).collect()
    assert {(r.product_id, r.review_count) for r in got} == {(f"top{i}", 400) for i in range(10)}


def test_unfinished_snapshot_is_ignored_and_redone(spark):
    out = new_work_path(spark, "updates")
    names = [f.name for f in spark.createDataFrame([], APPRECIATION_UPDATES).schema]
    row = spark.range(1).select(*[F.lit("u" if n == "user_id" else 2).alias(n) for n in names])
    row = spark.createDataFrame([], APPRECIATION_UPDATES).unionByName(row.select(*[F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], APPRECIATION_UPDATES).schema]))
    row.write.parquet(f"{out}/batch_id=0")
    row.limit(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/_snapshots/through=0")
    assert latest_updates(spark, out, ["user_id"], APPRECIATION_UPDATES).count() == 1
    compact_appreciation(spark, out)
    assert latest_updates(spark, out, ["user_id"], APPRECIATION_UPDATES).count() == 1
