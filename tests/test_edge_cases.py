"""Hand-worked edge cases on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricecraft.config import PricingRules
from pricecraft.functions.aggregates import mode_max
from pricecraft.functions.dates import parse_day
from pricecraft.functions.frames import fill_forward_back, series_window
from pricecraft.functions.prices import ceil_non_negative, half_even, parse_price_text, trunc_long
from pricecraft.operators import calendars, features, mart
from pricecraft.operators.lines import usable_lines
from pricecraft.operators.price_list import fallback_prices, with_segments
from pricecraft.sources import schemas

D0 = dt.date(2024, 1, 1)


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def test_mode_prefers_largest_on_ties(spark):
    df = spark.createDataFrame([(1, v) for v in (1.0, 1.0, 3.0, 3.0, 2.0, None, None, None)], "k int, x double")
    assert df.groupBy("k").agg(mode_max(F.col("x")).alias("m")).first()["m"] == 3.0
    nulls = spark.createDataFrame([(1, None)], "k int, x double")
    assert nulls.groupBy("k").agg(mode_max(F.col("x")).alias("m")).first()["m"] is None


def test_day_text_parsing(spark):
    texts = ["2024-07-01", "2024-07-01 13:00:00", "bad", " 2024-07-02 ", "2024-02-30", "2024-07-01 25:00:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day(F.col("t"))).collect()]
    assert got == [dt.date(2024, 7, 1), dt.date(2024, 7, 1), None, dt.date(2024, 7, 2), None, None, None, None]


def test_online_price_text(spark):
    df = spark.createDataFrame([(t,) for t in (" ", "0", "12.5", "N/A", "", None, " 7 ")], "t string")
    assert [r[0] for r in df.select(parse_price_text(F.col("t"))).collect()] == [None, None, 12.5, None, None, None, 7.0]


def test_rounding_policies(spark):
    row = spark.range(1).select(
        ceil_non_negative(F.lit(2.5)).alias("curve"),
        half_even(F.lit(2.5)).alias("backtest"),
        trunc_long(F.lit(2.5)).alias("solver"),
        ceil_non_negative(F.lit(-3.2)).alias("negative"),
    ).first()
    assert (row.curve, row.backtest, row.solver, row.negative) == (3.0, 2, 2, 0.0)


def test_fill_forward_then_back(spark):
    rows = [(1, day(i), v) for i, v in enumerate([None, 5.0, None, 7.0, None])]
    df = spark.createDataFrame(rows, "sku long, ds date, x double")
    out = df.select("ds", fill_forward_back(F.col("x"), series_window("sku")).alias("f")).orderBy("ds")
    assert [r.f for r in out.collect()] == [5.0, 5.0, 5.0, 7.0, 7.0]


def _raw(spark, rows):
    """Raw drop rows; fields not given are null."""
    names = [f.name for f in schemas.POS_RECORDS.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schemas.POS_RECORDS)


def test_unit_total_filters(spark):
    totals = [(0, 0), (-1, 0), (-2, 0), (1, 0), (None, 0)]
    rows = []
    for i, (cu, ku) in enumerate(totals):
        for store in ("PILOTO", "DIGITAL"):
            rows.append(dict(file_name="f", line_no=i * 2 + (store == "DIGITAL"), day_text=f"2024-07-0{i + 1}", sku=1,
                             store_type=store, credit_units=cu, cash_units=ku, credit_price=100.0))
    lines = usable_lines(_raw(spark, rows))
    phys = mart.daily_mart_physical(lines).orderBy("ds").collect()
    digi = mart.daily_mart_digital(lines).orderBy("ds").collect()
    # physical keeps totals -1, -2, 1 and null; digital keeps -2, 1 and null
    assert [r.ds.day for r in phys] == [2, 3, 4, 5]
    assert [r.ds.day for r in digi] == [3, 4, 5]


def test_cash_only_day(spark):
    rows = [
        dict(file_name="f", line_no=1, day_text="2024-07-01", sku=1, store_type="PILOTO", credit_units=2, cash_units=0, credit_price=100.0),
        dict(file_name="f", line_no=2, day_text="2024-07-02", sku=1, store_type="PILOTO", credit_units=0, cash_units=3, cash_price=95.0),
        dict(file_name="f", line_no=3, day_text="2024-07-01", sku=1, store_type="DIGITAL", credit_units=2, cash_units=0, credit_price=100.0),
        dict(file_name="f", line_no=4, day_text="2024-07-02", sku=1, store_type="DIGITAL", credit_units=0, cash_units=3, cash_price=95.0),
        # a re-delivered copy of line 2 counts once
        dict(file_name="f", line_no=2, day_text="2024-07-02", sku=1, store_type="PILOTO", credit_units=0, cash_units=3, cash_price=95.0),
    ]
    lines = usable_lines(_raw(spark, rows))
    phys = mart.daily_mart_physical(lines).orderBy("ds").collect()
    assert [(r.credit_units, r.cash_units, r.credit_price) for r in phys] == [(2, 0, 100.0), (0, 3, 100.0)]
    assert [r.age_days for r in phys] == [1, 2]
    assert mart.daily_mart_digital(lines).count() == 1


def test_price_index_and_targets(spark):
    prices = [200.0, 250.0, 100.0, 100.0, 100.0]
    rows = [(1, day(i), i + 1, p, None) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "sku long, ds date, units long, price double, credit_index double")
    df = df.withColumn("credit_index", F.col("price") * 1000.0 / F.first("price").over(series_window("sku").rowsBetween(-100, 100)))
    out = features.forward_targets(df).orderBy("ds").collect()
    assert [r.credit_index for r in out][:3] == [1000.0, 1250.0, 500.0]
    assert [r.target_3 for r in out] == [6, 9, 12, None, None]


def test_holiday_proximity(spark):
    holidays = spark.createDataFrame([(day(20), True, "h"), (day(20), True, "h2"), (day(40), False, None)], schemas.HOLIDAYS)
    series = spark.createDataFrame([(1, day(i)) for i in range(60)], "sku long, ds date")
    out = {r.ds: r for r in calendars.with_holiday_flags(series, holidays).collect()}
    next_week = sorted((d - D0).days for d, r in out.items() if r.next_week)
    last_week = sorted((d - D0).days for d, r in out.items() if r.last_week)
    assert next_week == list(range(13, 21)) and last_week == list(range(27, 35))
    assert out[day(19)].before_1 and out[day(22)].after_2 and not out[day(40)].is_holiday


def test_lifecycle_stages(spark):
    rows = [(1, day(i), u, 31 + i) for i, u in enumerate([10, 16, 16, 20, 0, 0, 5])]
    df = spark.createDataFrame(rows, "sku long, ds date, units long, age int")
    got = [r.stage for r in features.lifecycle_stage(df).orderBy("ds").collect()]
    assert got == ["Decline", "Growth", "Maturity", "Decline", "Decline", "Maturity", "Growth"]


def test_decomposition_restores_series_and_rejects_short(spark):
    import math

    ys = [10 + (i % 7) * 2 + (i // 7) for i in range(30)]
    rows = [(1, day(i), y) for i, y in enumerate(ys)] + [(2, day(i), 5) for i in range(13)]
    df = spark.createDataFrame(rows, "sku long, ds date, target_3 long")
    out = features.seasonal_decompose(df).collect()
    assert {r.sku for r in out} == {1}
    for r in out:
        if r.trend is not None:
            assert math.isclose(r.trend + r.seasonal + r.residual, r.y, abs_tol=1e-9)


def _curves(spark, pts):
    return spark.createDataFrame(
        [("m", D0, 1, i, c, k, d, c * d, None) for i, (c, k, d) in enumerate(pts)],
        "model_name string, decision_date date, sku long, option int, credit_price double, cash_price double, demand double, revenue double, cost double",
    )


def test_fallback_price(spark):
    national = spark.createDataFrame([(1, 999.0, 999.0, 1200.0, 500.0), (2, None, None, None, None)],
                                     "sku long, national_credit double, national_cash double, national_list double, unit_cost double")
    got = {r.sku: r for r in fallback_prices(national).collect()}
    assert got[1].credit_price == 969 and got[1].credit_list == 1200 and got[2].credit_price is None


def test_equal_decile_edges_fail(spark):
    national = spark.createDataFrame([(i, 100.0) for i in range(20)], "sku long, national_credit double")
    with pytest.raises(Exception, match="decile edges"):
        with_segments(national).collect()


def test_rules_are_parameters():
    rules = PricingRules(top_band=(80, 100))
    assert rules.top_band == (80, 100) and rules.options == 100
