"""What is known of a product on its decision days: prices, demand, cost and competitors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.config import DECISION_DATE
from pricecraft.functions.aggregates import mode_max
from pricecraft.functions.frames import fill_forward_back, series_window
from pricecraft.operators.calendars import decision_horizon
from pricecraft.operators.features import forward_targets
from pricecraft.operators.lines import cash_line
from pricecraft.operators.series import spread_daily


def _last_known(target: str) -> Column:
    """The target of a day or, where its days are not over yet, the latest complete one before."""
    return F.last(target, True).over(series_window("sku").rowsBetween(Window.unboundedPreceding, Window.currentRow))


def decision_contexts(lines: DataFrame, end: dt.date = DECISION_DATE) -> DataFrame:
    """One row per decision day and product with a pilot credit series on that day.

    Demand is the total of the days that the decision prices.  On the latest days these are
    not over, so the last complete total is carried forward and ``target_complete`` is false.
    The lines are aggregated once to one row per product and day.
    """
    credit = F.col("credit_units").isNotNull() & (F.col("credit_units") != 0)
    daily = (
        lines.where(F.col("cohort") == "pilot")
        .groupBy("sku", "ds")
        .agg(
            F.sum(F.when(credit, F.col("credit_units"))).alias("units"),
            F.avg(F.when(credit, F.col("credit_cost"))).alias("cost"),
            mode_max(F.when(credit, F.col("credit_price"))).alias("price"),
            mode_max(F.when(credit, F.col("rival_online_price"))).alias("rival"),
            mode_max(F.when(credit, F.col("own_online_price"))).alias("own"),
            mode_max(F.when(cash_line(), F.col("cash_price"))).alias("cash_price"),
            F.max(credit.cast("int")).alias("_credit_day"),
        )
    )
    w = series_window("sku")
    filled = {c: fill_forward_back(F.col(c), w) for c in ("price", "cost", "cash_price", "rival", "own")}
    series = spread_daily(daily, end, start=F.col("_credit_day") == 1)
    series = forward_targets(series.withColumns({"units": F.coalesce("units", F.lit(0)), **filled}))
    series = series.withColumns({"known_3": _last_known("target_3"), "known_4": _last_known("target_4")})
    before = {f"{c}_yesterday": F.lag(c).over(w) for c in ("price", "cost", "known_3", "known_4")}
    days = series.withColumns(before).withColumn("horizon", decision_horizon(F.col("ds"))).where(F.col("horizon").isNotNull())

    def by_horizon(three: str, four: str) -> Column:
        return F.when(F.col("horizon") == 3, F.col(three)).otherwise(F.col(four))

    days = days.withColumns(
        {"demand_yesterday": by_horizon("known_3_yesterday", "known_4_yesterday"), "demand_today": by_horizon("known_3", "known_4")}
    )
    return days.select(
        F.col("ds").alias("decision_date"),
        "sku",
        "horizon",
        "price_yesterday",
        F.col("price").alias("price_today"),
        F.col("cash_price").alias("cash_price_today"),
        "demand_yesterday",
        "demand_today",
        by_horizon("target_3", "target_4").isNotNull().alias("target_complete"),
        "cost_yesterday",
        F.col("cost").alias("cost_today"),
        (F.col("price_yesterday") * F.col("demand_yesterday")).alias("revenue_yesterday"),
        (F.col("price") * F.col("demand_today")).alias("revenue_today"),
        F.coalesce("rival", "own", "price").alias("competitor_price"),
    )
