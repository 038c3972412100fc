"""Column helpers of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def total(counts: Column) -> Column:
    """Sum of an array of longs."""
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
