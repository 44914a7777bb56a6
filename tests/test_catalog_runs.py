"""Every ready-to-run analysis completes on the folder with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import inspect

import pytest

from reviewscope.plans import catalog

ANALYSES = sorted(name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
                  if fn.__module__ == catalog.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "data_dir"])


@pytest.mark.parametrize("name", ANALYSES)
def test_runs_on_odd_rows(spark, root, name):
    df = getattr(catalog, name)(spark, f"{root}/odd")
    assert df.count() >= 0
