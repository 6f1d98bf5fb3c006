"""Forecasts at the level of a request, what is known on decision days, and required price columns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricecraft.models.frame import inputs_complete
from pricecraft.operators.decisions import decision_contexts
from pricecraft.operators.series import pilot_credit_series, requested_credit_series
from pricecraft.plans import common, model_jobs, pricing_jobs
from pricecraft.sources.tables import table_path

LINES = (
    "sku long, ds date, cohort string, credit_units long, credit_price double, cash_price double,"
    " credit_cost double, rival_online_price double, own_online_price double"
)


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat("2024-07-" + text)


def test_request_series_add_up_their_products(spark):
    rows = [
        (1, "24", 2, 10.0), (1, "24", 1, 10.0), (1, "24", 1, 12.0), (2, "24", 5, 12.0), (2, "24", 1, 12.0), (2, "26", 4, None), (3, "25", 9, 7.0),
    ]
    lines = spark.createDataFrame([(s, _day(d), "pilot", u, p, None, None, None, None) for s, d, u, p in rows], LINES)
    requests = spark.createDataFrame([("1", 1), ("brand", 1), ("brand", 2), ("model", 2), ("brand", 2)], "request_id string, sku long")
    found = requested_credit_series(lines, requests, _day("26")).orderBy("sku", "ds").select("sku", "ds", "units", "price").collect()
    assert [tuple(r) for r in found] == [
        ("1", _day("24"), 4, 10.0), ("1", _day("25"), 0, 10.0), ("1", _day("26"), 0, 10.0),
        ("brand", _day("24"), 10, 12.0), ("brand", _day("25"), 0, 12.0), ("brand", _day("26"), 4, 12.0),
        ("model", _day("24"), 6, 12.0), ("model", _day("25"), 0, 12.0), ("model", _day("26"), 4, 12.0),
    ]


def test_request_series_of_single_products_equal_product_series(spark, sf0001):
    lines = common.pilot_lines(spark, sf0001)
    each = lines.select(F.col("sku").cast("string").alias("request_id"), "sku").distinct()
    found = requested_credit_series(lines, each).withColumn("sku", F.col("sku").cast("long"))
    expected = pilot_credit_series(lines)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_requested_products_beat_the_mean(spark, sf001):
    found = model_jobs.forecast_requested_products(spark, sf001).toPandas()
    assert not found.duplicated(["request_id", "ds"]).any() and set(found["level"]) <= {"sku", "model", "brand"}
    known = found.dropna(subset=["actual"])
    assert (known["predicted"] - known["actual"]).abs().mean() < (known["actual"].mean() - known["actual"]).abs().mean()


def test_decision_day_carries_the_last_complete_demand(spark):
    # Tuesday the 23rd has three whole days ahead, Friday the 26th is the last day.
    rows = [("22", 1, 10.0, 6.0, None), ("23", 2, 11.0, None, 9.0), ("24", 3, 12.0, 8.0, None), ("26", 5, 13.0, 7.0, None)]
    lines = spark.createDataFrame([(1, _day(d), "pilot", u, p, None, c, r, None) for d, u, p, c, r in rows], LINES)
    tuesday, friday = decision_contexts(lines, _day("26")).orderBy("decision_date").collect()
    assert tuesday.asDict() == {
        "decision_date": _day("23"), "sku": 1, "horizon": 3, "price_yesterday": 10.0, "price_today": 11.0, "cash_price_today": None,
        "demand_yesterday": 6, "demand_today": 5, "target_complete": True, "cost_yesterday": 6.0, "cost_today": 6.0,
        "revenue_yesterday": 60.0, "revenue_today": 55.0, "competitor_price": 9.0,
    }
    # four days from the 23rd are the last complete total: 2 + 3 + 0 + 5
    assert (friday["demand_yesterday"], friday["demand_today"], friday["target_complete"]) == (10, 10, False)
    assert (friday["price_yesterday"], friday["revenue_today"], friday["cost_today"]) == (12.0, 130.0, 7.0)


def test_decision_day_rows_have_all_inputs(spark, sf0001):
    rows = model_jobs.model_frame_split(spark, sf0001)
    assert rows.where("split = 'score'").count() > 0 and rows.where(~inputs_complete()).isEmpty()
    assert rows.where("split = 'train' and target_4 is null").isEmpty()


def test_price_list_without_its_price_column_fails(spark, sf0001, tmp_path):
    spark.read.parquet(table_path(sf0001, "price_list")).drop("credit_offer_price").write.parquet(table_path(str(tmp_path), "price_list"))
    with pytest.raises(ValueError, match="credit_offer_price"):
        pricing_jobs.price_list_segments(spark, str(tmp_path))
