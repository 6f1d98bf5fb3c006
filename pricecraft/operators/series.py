"""Dense daily pilot credit series: the base of every demand feature.

A series starts on a product's first pilot credit sale and runs, one row per
calendar day, to the decision day.  The lines are aggregated to one row per
product and day once; each daily row is then spread with
``posexplode(sequence(day, next_day - 1))`` over the days up to the next
row, so the row count is bounded by the calendar, whatever the number of
sale lines behind a product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.config import DECISION_DATE, INDEX_BASE
from pricecraft.functions.aggregates import mode_max
from pricecraft.functions.frames import fill_forward_back, first_value, series_window
from pricecraft.functions.prices import safe_ratio
from pricecraft.operators.lines import cash_line

SERIES_KEY = ("sku", "ds")


def pilot_credit_lines(lines: DataFrame) -> DataFrame:
    """Pilot lines with a non-zero credit unit count."""
    return lines.where(
        (F.col("cohort") == "pilot") & F.col("credit_units").isNotNull() & (F.col("credit_units") != 0)
    )


def dense_days(first_days: DataFrame, end: dt.date) -> DataFrame:
    """One row per (sku, day) from each product's first day to ``end``."""
    return first_days.select(
        "sku", F.explode(F.sequence(F.col("first_ds"), F.lit(end))).alias("ds")
    )


def spread_daily(daily: DataFrame, end: dt.date, start: Column | None = None) -> DataFrame:
    """Daily rows (one per sku and day) on every calendar day from each
    product's first row to ``end``; days without a row carry nulls.

    Each row covers its own day and the days up to the product's next row (or
    ``end``), so the grid comes from the rows themselves in one pass, without
    a second aggregate of the lines and a join back.  The window runs over a
    product's daily rows, bounded by the calendar.  ``start``, if given, is a
    per-row condition: rows before the first row meeting it are left out.
    Rows after ``end`` are left out.
    """
    values = [c for c in daily.columns if c not in SERIES_KEY]
    rows = daily.where(F.col("ds") <= F.lit(end))
    by_sku = Window.partitionBy("sku")
    if start is not None:
        first = F.min(F.when(start, F.col("ds"))).over(by_sku)
        rows = rows.withColumn("_first", first).where(F.col("ds") >= F.col("_first")).drop("_first")
    following = F.lead("ds").over(by_sku.orderBy("ds"))
    rows = rows.withColumn("_stop", F.coalesce(F.date_sub(following, 1), F.lit(end)))
    spread = rows.select("sku", *values, F.posexplode(F.sequence(F.col("ds"), F.col("_stop"))).alias("_k", "_day"))
    own_day = F.col("_k") == 0
    return spread.select("sku", F.col("_day").alias("ds"), *[F.when(own_day, F.col(c)).alias(c) for c in values])


def pilot_credit_series(lines: DataFrame, end: dt.date = DECISION_DATE) -> DataFrame:
    """``sku, ds, units, price, credit_index, age`` for every series day.

    units: credit units sold that day (0 on days without a sale); price: the
    day's modal credit price, filled forward then back; credit_index: price
    rescaled so the first day is 1000; age: days since the first day, from 0.
    """
    credit = pilot_credit_lines(lines)
    daily = credit.groupBy("sku", "ds").agg(
        F.sum("credit_units").alias("units"), mode_max(F.col("credit_price")).alias("price")
    )
    return daily_series(daily, end)


def requested_credit_series(lines: DataFrame, requests: DataFrame, end: dt.date = DECISION_DATE) -> DataFrame:
    """The same series for each request, over the lines of all its products together.

    ``requests (request_id, sku)`` may name a product under several requests; the request
    takes the place of the product in the result.  Lines are first counted per product, day
    and price; those counts are small and can be added up to any level, the price with the
    largest count being the most frequent one.
    """
    credit = pilot_credit_lines(lines)
    counts = credit.groupBy("sku", "ds", "credit_price").agg(F.sum("credit_units").alias("units"), F.count("*").alias("n"))
    by_price = (
        counts.join(requests.select("request_id", "sku").distinct(), "sku")
        .groupBy(F.col("request_id").alias("sku"), "ds", F.col("credit_price").alias("price"))
        .agg(F.sum("units").alias("units"), F.sum("n").alias("n"))
    )
    most = F.max(F.when(F.col("price").isNotNull(), F.struct("n", "price")))
    return daily_series(by_price.groupBy("sku", "ds").agg(F.sum("units").alias("units"), most["price"].alias("price")), end)


def daily_series(daily: DataFrame, end: dt.date = DECISION_DATE) -> DataFrame:
    """Gap-free series out of ``daily (sku, ds, units, price)``, as :func:`pilot_credit_series` describes."""
    series = spread_daily(daily, end)
    w = series_window("sku")
    series = series.withColumns(
        {"units": F.coalesce(F.col("units"), F.lit(0)), "price": fill_forward_back(F.col("price"), w)}
    )
    return series.select(
        "sku",
        "ds",
        "units",
        "price",
        (F.col("price") * safe_ratio(F.lit(INDEX_BASE), first_value(F.col("price"), w))).alias("credit_index"),
        F.datediff("ds", first_value(F.col("ds"), w)).alias("age"),
    )


def pilot_tender_series(lines: DataFrame, end: dt.date = DECISION_DATE) -> DataFrame:
    """Daily pilot credit and cash units per product over the credit series days.

    credit: units of lines with non-zero credit units; cash: cash units of
    lines with no credit units.  Both are 0 on days without such lines.
    """
    pilot = lines.where(F.col("cohort") == "pilot")
    is_credit = F.col("credit_units").isNotNull() & (F.col("credit_units") != 0)
    daily = pilot.groupBy("sku", "ds").agg(
        F.sum(F.when(is_credit, F.col("credit_units"))).alias("credit"),
        F.sum(F.when(cash_line(), F.col("cash_units"))).alias("cash"),
        F.max(is_credit.cast("int")).alias("_credit_day"),
    )
    series = spread_daily(daily, end, start=F.col("_credit_day") == 1).drop("_credit_day")
    return series.select(
        "sku", "ds", F.coalesce("credit", F.lit(0)).alias("credit"), F.coalesce("cash", F.lit(0)).alias("cash")
    )


def pilot_tender_prices(lines: DataFrame) -> DataFrame:
    """Per pilot (sku, ds): modal cash offer over cash lines and modal credit
    list price over credit lines."""
    credit = F.col("credit_units").isNotNull() & (F.col("credit_units") != 0)
    pilot = lines.where(F.col("cohort") == "pilot")
    return pilot.groupBy("sku", "ds").agg(
        mode_max(F.when(cash_line(), F.col("cash_price"))).alias("cash_price"),
        mode_max(F.when(credit, F.col("credit_list"))).alias("credit_list"),
    )


def pilot_wide_series(lines: DataFrame, end: dt.date = DECISION_DATE) -> DataFrame:
    """The pilot credit series with both tenders, from one daily aggregate.

    Columns: units (credit units, as in :func:`pilot_credit_series`), price,
    credit_index, age, cash (cash units of lines without credit units),
    cash_price and credit_list (modal, filled forward then back).
    """
    pilot = lines.where(F.col("cohort") == "pilot")
    credit = F.col("credit_units").isNotNull() & (F.col("credit_units") != 0)
    daily = pilot.groupBy("sku", "ds").agg(
        F.sum(F.when(credit, F.col("credit_units"))).alias("units"),
        mode_max(F.when(credit, F.col("credit_price"))).alias("price"),
        F.sum(F.when(cash_line(), F.col("cash_units"))).alias("cash"),
        mode_max(F.when(cash_line(), F.col("cash_price"))).alias("cash_price"),
        mode_max(F.when(credit, F.col("credit_list"))).alias("credit_list"),
        F.max(credit.cast("int")).alias("_credit_day"),
    )
    series = spread_daily(daily, end, start=F.col("_credit_day") == 1).drop("_credit_day")
    w = series_window("sku")
    series = series.withColumns(
        {
            "units": F.coalesce(F.col("units"), F.lit(0)),
            "cash": F.coalesce(F.col("cash"), F.lit(0)),
            **{c: fill_forward_back(F.col(c), w) for c in ("price", "cash_price", "credit_list")},
        }
    )
    base = first_value(F.col("price"), w)
    scale = safe_ratio(F.lit(INDEX_BASE), base)
    return series.select(
        "sku",
        "ds",
        "units",
        "price",
        (F.col("price") * scale).alias("credit_index"),
        F.datediff("ds", first_value(F.col("ds"), w)).alias("age"),
        "cash",
        "cash_price",
        "credit_list",
        (F.col("cash_price") * scale).alias("cash_index"),
        (F.col("credit_list") * scale).alias("list_index"),
    )
