"""Day parsing and calendar attributes as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale day as exported: a date, optionally followed by one space and a time.
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_day(text: Column) -> Column:
    """The calendar day of a ``YYYY-MM-DD[ HH:MM:SS]`` text, else null.

    Text is trimmed first; impossible dates or times (``2024-02-30``,
    ``25:00:00``) give null.
    """
    t = F.trim(text)
    stamp = F.when(
        F.length(t) == 10, F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))
    ).otherwise(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
    return F.when(t.rlike(DAY_TEXT_PATTERN), F.to_date(stamp))


def week_of_month(ds: Column) -> Column:
    """1 for days 1-7 of the month, 2 for days 8-14, and so on."""
    return (F.floor((F.dayofmonth(ds) - 1) / 7) + 1).cast("int")


def calendar_columns(ds: Column) -> dict[str, Column]:
    """Month, year, ISO week, week of month, weekday (Monday = 0), weekend flag."""
    return {
        "month": F.month(ds),
        "year": F.year(ds),
        "iso_week": F.weekofyear(ds),
        "week_of_month": week_of_month(ds),
        "weekday": F.weekday(ds),
        "is_weekend": F.weekday(ds) >= 5,
    }
