"""Every analysis that has a DuckDB statement returns the same rows as that statement, on a
regular scale folder and on the folder with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from reviewscope.plans import catalog
from reviewscope.plans.duckdb_statements import duckdb_statements
from support import assert_same_bag, duckdb_rows

STATEMENTS = duckdb_statements()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb_statement(spark, root, folder, name):
    data_dir = f"{root}/{folder}"
    actual = getattr(catalog, name)(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, STATEMENTS[name])
    assert_same_bag(actual, expected, f"{name} on {folder}")
