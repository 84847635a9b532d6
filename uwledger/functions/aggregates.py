"""Aggregate expressions with the two summing rules the reports need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_sum(c: Column | str) -> Column:
    """Sum that skips nulls and gives 0 for a group with no values."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def strict_sum(c: Column | str) -> Column:
    """Sum that is null as soon as one summed value is null."""
    col = _col(c)
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def count_where(test: Column) -> Column:
    """Number of rows where the test is true (nulls do not count)."""
    return F.count_if(F.coalesce(test, F.lit(False)))
