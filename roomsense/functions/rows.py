"""Computing expensive per-row values exactly once.

Catalyst pushes a filter below the projection that defines the columns it
tests, replacing each column by its defining expression. For a column built
from ``from_json`` that means the JSON parser runs again for every use
in the pushed filter. Values produced by a generator are different: a filter
on them is not pushed below the generator. Emitting the values as the single
element of an array and ``inline``-ing it keeps the row count and whole-stage
code generation, and makes the parse happen once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_values_once(df: DataFrame, **values: Column) -> DataFrame:
    """``df`` with the named columns added, each evaluated once per row."""
    one_row = F.array(F.struct(*[expr.alias(name) for name, expr in values.items()]))
    return df.select("*", F.inline(one_row))
