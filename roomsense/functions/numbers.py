"""Reading rule bounds from the text cells of the rule file.

A bound is the cell text with surrounding blanks removed, read as a double:
an optional sign, digits with an optional decimal point, an optional
exponent, or ``NaN``/``Infinity``/``-Infinity`` in any case. Anything else
(empty text, ``n/a``, a decimal comma such as ``0,5``) is null. ``-999`` is an
ordinary number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text accepted as a bound.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Special values accepted as a bound, case ignored.
SPECIAL_PATTERN = r"^(?i)(-?infinity|nan)$"


def trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def bound_value(text: Column) -> Column:
    """Double value of a bound cell, null when the text is not a number."""
    t = trimmed(text)
    return F.when(t.rlike(NUMBER_PATTERN) | t.rlike(SPECIAL_PATTERN), t.try_cast("double"))


def usable_band(lo: Column, hi: Column) -> Column:
    """True when the open interval (lo, hi) can hold a value.

    Spark orders NaN above every number, so NaN bounds are excluded
    explicitly rather than left to the comparison.
    """
    return (
        lo.isNotNull()
        & hi.isNotNull()
        & ~F.isnan(lo)
        & ~F.isnan(hi)
        & (lo < hi)
    )


def strictly_inside(value: Column, lo: Column, hi: Column) -> Column:
    """``lo < value < hi`` where NaN bounds and null values match nothing."""
    return F.coalesce(
        (value > lo) & (value < hi) & ~F.isnan(lo) & ~F.isnan(hi),
        F.lit(False),
    )
