"""Series frames over rows in time order.

A series is one row per key and day; frames count rows.  A rolling value is
null when its frame reaches outside the series, which plain Spark frames do
not do on their own (they shrink at the edges), so each helper checks the row
count of the frame.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys, order: str = "ds") -> WindowSpec:
    keys = [keys] if isinstance(keys, str) else list(keys)
    return Window.partitionBy(*keys).orderBy(order)


def fill_forward_back(x: Column, w: WindowSpec) -> Column:
    """Last earlier non-null value, else the first later one.

    The back-fill only ever applies to leading nulls, so the first non-null of
    the whole partition is enough; no frame has to look ahead row by row.
    """
    forward = F.last(x, True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first_any = F.first(x, True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return F.coalesce(forward, first_any)


def first_value(x: Column, w: WindowSpec) -> Column:
    """Value on the first row of the partition."""
    return F.first(x).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))


def full_frame(agg: Column, x: Column, w: WindowSpec, lo: int, hi: int) -> Column:
    """``agg`` over rows lo..hi, null unless every row exists and x is non-null there."""
    frame = w.rowsBetween(lo, hi)
    return F.when(F.count(x).over(frame) == hi - lo + 1, agg.over(frame))


def partial_frame(agg: Column, w: WindowSpec, lo: int, hi: int) -> Column:
    """``agg`` over the rows of lo..hi that exist (null only when none do)."""
    return agg.over(w.rowsBetween(lo, hi))
