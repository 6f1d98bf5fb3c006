"""Daily series grids: spreading daily rows equals a calendar grid joined to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricecraft.operators.series import dense_days, spread_daily

END = dt.date(2024, 7, 10)


def _daily(spark):
    d = dt.date
    # made-up daily rows: gaps, a single-row product, rows after END, a product
    # whose first rows are not credit days, and a product starting on END
    rows = [
        (1, d(2024, 7, 1), 3, 1),
        (1, d(2024, 7, 4), None, 1),
        (1, d(2024, 7, 5), 2, 0),
        (1, d(2024, 7, 12), 9, 1),
        (2, d(2024, 7, 8), 1, 1),
        (3, d(2024, 7, 2), 5, 0),
        (3, d(2024, 7, 3), 4, 0),
        (3, d(2024, 7, 6), 7, 1),
        (3, d(2024, 7, 9), 1, 0),
        (4, d(2024, 7, 10), 6, 1),
        (5, d(2024, 7, 11), 8, 1),
    ]
    return spark.createDataFrame(rows, "sku long, ds date, units long, credit_day int")


def _by_join(daily, start=None):
    """The same grid built the plain way: first day per product, every day to END, left join."""
    firsts_from = daily if start is None else daily.where(start)
    firsts = firsts_from.groupBy("sku").agg(F.min("ds").alias("first_ds")).where(F.col("first_ds") <= F.lit(END))
    return dense_days(firsts, END).join(daily, ["sku", "ds"], "left")


def _rows(df):
    return sorted(tuple(r) for r in df.select("sku", "ds", "units", "credit_day").collect())


def test_spread_equals_grid_join(spark):
    daily = _daily(spark)
    got = spread_daily(daily, END)
    assert _rows(got) == _rows(_by_join(daily))
    assert got.where(F.col("ds") > F.lit(END)).count() == 0
    assert got.where(F.col("sku") == 5).count() == 0


def test_spread_starts_at_first_row_meeting_condition(spark):
    daily = _daily(spark)
    start = F.col("credit_day") == 1
    got = spread_daily(daily, END, start=start)
    assert _rows(got) == _rows(_by_join(daily, start))
    firsts = {r.sku: r.first for r in got.groupBy("sku").agg(F.min("ds").alias("first")).collect()}
    assert firsts[3] == dt.date(2024, 7, 6) and firsts[4] == END


def test_panel_prices_are_sorted_in_as_many_parts_as_asked_for(spark):
    from pricecraft.operators.panel import fill_in_order

    rows = [(1, dt.date(2024, 7, d), "f", d, 5.0 if d == 2 else None) for d in range(1, 5)]  # made-up lines
    lines = spark.createDataFrame(rows, "sku long, ds date, file_name string, line_no long, price double")
    filled = fill_in_order(lines, ["sku"], ["price"], partitions=23)
    assert [r.price for r in filled.collect()] == [5.0] * 4
    assert "REPARTITION_BY_NUM, " in (plan := filled._jdf.queryExecution().toString()) and ", 23)" in plan
