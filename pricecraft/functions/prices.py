"""Price parsing and the rounding policies used by the pricing steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_price_text(text: Column) -> Column:
    """An online price given as text: the trimmed number, else null.

    Blank, non-numeric, ``N/A``, NaN and zero all mean "no price".
    """
    value = F.trim(text).try_cast("double")
    return F.when(~F.isnan(value) & (value != 0), value)


def trunc_long(x: Column) -> Column:
    """Truncate toward zero to an integer, as the optimizer compares prices."""
    return F.when(~F.isnan(x), x).cast("long")


def half_even(x: Column) -> Column:
    """Round half to even to an integer (2.5 -> 2), as a long."""
    return F.rint(x).cast("long")


def round_places(x: Column, places: int) -> Column:
    """Round half to even at a number of decimals, on the binary value."""
    scale = 10.0**places
    return F.rint(x * scale) / scale


def ceil_non_negative(x: Column) -> Column:
    """Demand on a curve: the ceiling of a prediction, at least 0."""
    return F.greatest(F.ceil(x).cast("double"), F.lit(0.0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is zero or null."""
    return F.try_divide(num, F.when(den != 0, den))


def percent_diff(a: Column, b: Column) -> Column:
    """(a - b) / b * 100, null on a zero or null divisor."""
    return safe_ratio(a - b, b) * 100.0
