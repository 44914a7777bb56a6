"""The command-line launcher runs a job and refuses incomplete arguments."""

from __future__ import annotations

import os
import tempfile

import pytest

from reviewscope.plans import run_job


def test_lists_every_job():
    assert {"top_words_csv_job", "appreciation_table_job", "affinity_greedy_report_job",
            "review_jobs_all"} <= set(run_job.JOBS)


def test_missing_output_is_refused(spark, root):
    with pytest.raises(SystemExit):
        run_job.main(["top_words_csv_job", "--input", f"{root}/sf0.001/review_lines.parquet"])


def test_runs_a_job(spark, root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "votes")
    run_job.main(["appreciation_extract_job", "--input", f"{root}/sf0.001/vote_extract_lines.parquet",
                  "--output", out])
    assert os.path.isdir(out)
