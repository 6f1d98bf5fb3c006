"""Calendars: promotion flags, holiday proximity, decision days, pricing periods.

Calendar tables are keyed by date, so their size is bounded by the span of
days, not by the sales; they are safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecraft.config import CREDIT_DAY, DECISION_DATE, REGULAR_DAY, STORE_DAY, DecisionDays
from pricecraft.functions.dates import calendar_columns

# Holiday flags: name -> (first, last) offset in days from a day t to the
# holidays that set the flag, as in "holiday within t+first .. t+last".
HOLIDAY_WINDOWS = {
    "is_holiday": (0, 0),
    "before_1": (1, 1),
    "before_2": (2, 2),
    "after_1": (-1, -1),
    "after_2": (-2, -2),
    "next_week": (0, 7),
    "last_week": (-14, -7),
    "next_4": (0, 4),
    "last_4": (-8, -4),
}


def promotion_days(promotions: DataFrame) -> DataFrame:
    """``ds, promotion`` with one row per listed date."""
    return promotions.groupBy("ds").agg(F.max("promotion").alias("promotion"))


def with_calendar(series: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add calendar attributes and promotion flags to a daily series.

    A null or unlisted promotion is a regular day.
    """
    promo = F.broadcast(promotion_days(promotions))
    out = series.withColumns(calendar_columns(F.col("ds"))).join(promo, "ds", "left")
    promotion = F.coalesce(F.col("promotion"), F.lit(REGULAR_DAY))
    return out.withColumns(
        {
            "promotion": promotion,
            "store_day": promotion == F.lit(STORE_DAY),
            "credit_day": promotion == F.lit(CREDIT_DAY),
        }
    )


def holiday_flags(holidays: DataFrame) -> DataFrame:
    """Per calendar day, the holiday proximity flags that are true.

    Each holiday is spread to the days whose windows contain it, then days
    are combined; days absent from the result have all flags false.
    """
    days = holidays.where(F.col("is_holiday")).select("ds").distinct()
    windows = F.array(
        *[F.struct(F.lit(name).alias("flag"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for name, (lo, hi) in HOLIDAY_WINDOWS.items()]
    )
    # a holiday h falls in t+lo .. t+hi exactly when t is in h-hi .. h-lo
    marks = days.select("ds", F.explode(windows).alias("w")).select(
        F.explode(F.sequence(F.date_sub("ds", F.col("w.hi")), F.date_sub("ds", F.col("w.lo")))).alias("ds"),
        F.col("w.flag").alias("flag"),
    )
    return marks.groupBy("ds").agg(
        *[F.max(F.col("flag") == F.lit(name)).alias(name) for name in HOLIDAY_WINDOWS]
    )


def with_holiday_flags(series: DataFrame, holidays: DataFrame) -> DataFrame:
    flags = F.broadcast(holiday_flags(holidays))
    out = series.join(flags, "ds", "left")
    return out.withColumns({name: F.coalesce(F.col(name), F.lit(False)) for name in HOLIDAY_WINDOWS})


def decision_horizon(day: Column, days: DecisionDays = DecisionDays()) -> Column:
    """Days priced by a decision on ``day``; null if it is no decision day."""
    weekday = F.weekday(day)
    return F.when(weekday == 1, F.lit(days.tuesday_horizon)).when(weekday == 4, F.lit(days.friday_horizon))


def decision_days(bounds: DataFrame, end: dt.date = DECISION_DATE, days: DecisionDays = DecisionDays()) -> DataFrame:
    """Tuesdays and Fridays in ``[lo, max(hi, end)]`` of a one-row ``bounds``.

    Tuesdays price ``tuesday_horizon`` days (period_end = day + horizon - 1),
    Fridays ``friday_horizon`` days.
    """
    span = bounds.select(F.explode(F.sequence(F.col("lo"), F.greatest(F.col("hi"), F.lit(end)))).alias("decision_date"))
    return (
        span.withColumn("horizon", decision_horizon(F.col("decision_date"), days))
        .where(F.col("horizon").isNotNull())
        .select("decision_date", "horizon", F.date_add("decision_date", F.col("horizon") - 1).alias("period_end"))
    )


def period_days(periods: DataFrame) -> DataFrame:
    """``ds, pricing_date``: each day of each pricing period with the period's label.

    Fails if two periods share a day, since a day must have one label.
    """
    days = periods.select(
        F.explode(F.sequence("period_start", "period_end")).alias("ds"), F.col("label_day").alias("pricing_date")
    )
    return days.groupBy("ds").agg(
        F.when(F.count("*") > 1, F.raise_error(F.lit("pricing periods overlap")))
        .otherwise(F.first("pricing_date"))
        .alias("pricing_date")
    )


def with_pricing_date(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Label each row with its pricing period's label day, else its own day."""
    labelled = lines.join(F.broadcast(period_days(periods)), "ds", "left")
    return labelled.withColumn("pricing_date", F.coalesce("pricing_date", "ds"))
