"""The shared work folder and path checks."""

from __future__ import annotations

import os

from reviewscope.session import new_work_path, path_exists, shared_work_dir


def test_work_paths_live_below_the_checkpoint_folder(spark):
    base = shared_work_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    first, second = new_work_path(spark, "x"), new_work_path(spark, "x")
    assert first != second and first.startswith(base.rstrip("/") + "/x-")


def test_path_exists(spark, tmp_path):
    assert path_exists(spark, str(tmp_path))
    assert not path_exists(spark, os.path.join(str(tmp_path), "missing"))
