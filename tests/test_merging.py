"""Merging deliveries by id, against a plain dictionary; reruns; sound and malformed records side by side."""

from __future__ import annotations

import tempfile

import pytest

from reviewscope.plans import catalog, jobs
from reviewscope.schema import REVIEW_COLUMNS
from reviewscope.sources import export_lines
from support import assert_same_bag


def delivered(spark, data_dir):
    return export_lines.parse_export_records(spark.read.parquet(f"{data_dir}/review_lines.parquet"), "header").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_equals_a_dictionary(spark, root, folder):
    data_dir = f"{root}/{folder}"
    rows = {r.id: (*r, "kept") for r in spark.read.parquet(f"{data_dir}/reviews.parquet").select(*REVIEW_COLUMNS).collect()}
    stored = set(rows)
    for r in sorted((r for r in delivered(spark, data_dir) if r.id is not None), key=lambda r: (r.file_name, r.line_no)):
        rows[r.id] = (*tuple(r)[2:], "replaced" if r.id in stored else "added")
    merged = catalog.reviews_merge_job(spark, data_dir)
    assert_same_bag(merged.collect(), rows.values())
    table = f"{catalog.WORK_DATABASE}.merged_reviews"
    again = jobs.reviews_merge_job(spark, f"{data_dir}/review_lines.parquet", table)
    assert_same_bag([tuple(r)[:10] for r in again.collect()], [r[:10] for r in rows.values()])
    apart = spark.table(f"{table}_without_id").count()
    assert apart == sum(r.id is None for r in delivered(spark, data_dir))


def test_first_delivery_makes_the_table(spark, root):
    spark.sql("CREATE DATABASE IF NOT EXISTS merge_tests")
    rows = jobs.reviews_merge_job(spark, f"{root}/sf0.001/review_lines.parquet", "merge_tests.reviews").collect()
    assert {r.change for r in rows} == {"added"} and len({r.id for r in rows}) == len(rows)


def test_sound_and_malformed_records_lie_side_by_side(spark, root):
    path = f"{root}/sf0.01/review_lines.parquet"
    out = tempfile.mkdtemp(prefix="judged-")
    jobs.quarantine_job(spark, path, out)
    records = export_lines.parse_export_records(spark.read.parquet(path)).collect()
    needs = export_lines.JOB_REQUIREMENTS
    failed = {(r.file_name, r.line_no): [job for job, cols in needs.items() if any(r[c] is None for c in cols)] for r in records}
    accepted = spark.read.parquet(f"{out}/accepted=true").drop("failed_jobs").collect()
    rejected = spark.read.parquet(f"{out}/accepted=false").collect()
    assert_same_bag(accepted, [r for r in records if not failed[r.file_name, r.line_no]])
    assert {(r.file_name, r.line_no): r.failed_jobs for r in rejected} == {k: v for k, v in failed.items() if v}
