"""Strict integer parsing and the helpfulness ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field is an optional minus sign and ASCII digits, nothing else (no spaces, no '+',
# no decimals). \z anchors at the very end so a trailing line break never passes.
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """The value, or NULL when it is the empty string."""
    c = _col(c)
    return F.when(c != "", c)


def strict_int(c: Column | str, dtype: str = "int") -> Column:
    """Parse a text field as an integer of ``dtype``.

    NULL unless the field is digits with an optional minus sign and fits the type (try_cast turns
    an overflow into NULL instead of an error).
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(dtype))


def utility(num: Column | str, den: Column | str) -> Column:
    """Helpful votes over total votes; 0 when there are no votes (denominator 0 or NULL).

    A NULL numerator with votes gives NULL. Ratios above 1 are kept as they are.
    """
    num, den = _col(num), _col(den)
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))
