"""Shared fixtures: one local Spark session for the whole run and the test data folder.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and ``odd`` comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from reviewscope.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="reviewscope-tests-")
    session = build_session(
        app_name="reviewscope-tests", master="local[*]", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": f"{work}/warehouse", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()
