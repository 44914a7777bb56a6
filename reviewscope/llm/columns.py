"""Column helpers for work inside one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


# Items per part in ``parts``.
_PART = 256


def parts(items: Column) -> Column:
    """A non-empty array cut into arrays of bounded size.

    Appending to an array copies it. Folds that build one, part by part, take linear time in practice.
    """
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / _PART).cast("int")), lambda i: F.slice(items, i * _PART + 1, _PART))


def whole_text(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))
