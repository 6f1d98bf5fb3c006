"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mode_max(x: Column) -> Column:
    """Most frequent non-null value, the largest on ties, null if none.

    Spark's deterministic ``mode`` keeps the smallest of tied values, so the
    mode of the negated values is negated back.  ``mode`` merges partial
    counts, so a hot group is combined map-side like any other aggregate.
    """
    return F.negative(F.mode(F.negative(x), True))


def first_by_order(value: Column, order: Column) -> Column:
    """The value on the row with the smallest ``order`` among rows where value is set."""
    return F.min_by(value, F.when(value.isNotNull(), order))
