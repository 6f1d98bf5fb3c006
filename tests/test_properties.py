"""Brute-force and property checks for operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from pricecraft.operators import panel, products
from pricecraft.plans import pricing_jobs

D0 = dt.date(2024, 3, 1)


def test_panel_fill_equals_ordered_fill(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        sku = rng.choice([1, 2])
        ds = D0 + dt.timedelta(days=rng.randint(0, 12))
        price = rng.choice([None, None, 10.0, 11.0, 12.0])
        rows.append((f"f{rng.randint(0, 3)}", i, ds, sku, 1, 0, 1.0, 0.0, price, price))
    lines = spark.createDataFrame(rows, "file_name string, line_no long, ds date, sku long, credit_units long, cash_units long, credit_amount double, cash_amount double, credit_price double, cash_price double")
    got = panel.fill_in_order(lines, ["sku"], ["credit_price"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["file_name", "line_no", "ds", "sku", "cu", "ku", "ca", "ka", "credit_price", "cash_price"])
    pdf = pdf.sort_values(["sku", "ds", "file_name", "line_no"])
    pdf["want"] = pdf.groupby("sku")["credit_price"].transform(lambda s: s.ffill().bfill())
    merged = got.merge(pdf[["file_name", "line_no", "want"]], on=["file_name", "line_no"])
    assert len(merged) == len(rows)
    assert ((merged["credit_price"] == merged["want"]) | (merged["credit_price"].isna() & merged["want"].isna())).all()


def test_request_resolution_odd_ids(spark):
    prods = spark.createDataFrame(
        [(5, "Acme One 64GB", "Acme"), (6, "Acme One 64GB", "Acme"), (7, "Beta X", "Beta")], "sku long, model string, brand string"
    )
    # made-up request ids: padded, repeated, lower-case, and unknown ones
    reqs = spark.createDataFrame([(" 5 ",), ("5",), ("Acme One 64GB",), ("acme",), ("Beta",), ("999",), ("007",)], "request_id string")
    got = sorted((r.request_id, r.level, r.sku) for r in products.resolve_requests(reqs, prods).collect())
    assert got == [
        ("007", "sku", 7),
        ("5", "sku", 5),
        ("999", "unknown", None),
        ("Acme One 64GB", "model", 5),
        ("Acme One 64GB", "model", 6),
        ("Beta", "brand", 7),
        ("acme", "unknown", None),
    ]


def test_every_listed_sku_priced_once(spark, sf001):
    sheet = pricing_jobs.recommend_prices(spark, sf001)
    dup = sheet.groupBy("decision_date", "sku").count().where(F.col("count") > 1).count()
    assert dup == 0 and sheet.where(F.col("price_source").isNull()).count() == 0
    chosen = pricing_jobs.max_revenue_price(spark, sf001, ["gbt_weighted"])
    bands = pricing_jobs.margin_tiers(spark, sf001)
    joined = chosen.join(bands, ["model_name", "decision_date", "sku"])
    bad = joined.where(
        (F.col("credit_price") * 100 < F.col("band_lo") * F.col("national_credit"))
        | (F.col("credit_price") * 100 > F.col("band_hi") * F.col("national_credit"))
        | (F.col("credit_price") >= F.col("national_list"))
    )
    assert bad.count() == 0


def test_approx_segments_stay_near_exact(spark):
    from pricecraft.operators.price_list import decile_edges, with_segments

    rng = random.Random(11)
    rows = [(i, float(rng.randint(100, 100000))) for i in range(5000)]
    prices = spark.createDataFrame(rows, "sku long, national_credit double")
    exact = {r.sku: r.segment for r in with_segments(prices).collect()}
    approx = with_segments(prices, approx_accuracy=10000).collect()
    edges = decile_edges(prices).first().edges
    aedges = decile_edges(prices, approx_accuracy=10000).first().edges
    values = sorted(v for _, v in rows)
    for e, a in zip(edges, aedges):
        # rank error of an approximate edge is within 1% of the count
        rank_e = sum(v < e for v in values)
        rank_a = sum(v < a for v in values)
        assert abs(rank_e - rank_a) <= 0.01 * len(values) + 1
    by_price = sorted(((r.national_credit, r.segment) for r in approx))
    assert all(1 <= s <= 10 for _, s in by_price)
    assert all(a[1] <= b[1] for a, b in zip(by_price, by_price[1:]))
    for r in approx:
        if r.segment != exact[r.sku]:
            lo, hi = sorted((edges[min(r.segment, exact[r.sku]) - 1], aedges[min(r.segment, exact[r.sku]) - 1]))
            assert lo <= r.national_credit <= hi


def test_inline_decomposition_equals_standalone(spark, sf001):
    from pricecraft.operators import features
    from pricecraft.plans import common

    targets = features.forward_targets(common.series(spark, sf001))
    alone = features.seasonal_decompose(targets).drop("y")
    inline = features.with_seasonal_parts(targets).where(F.col("trend").isNotNull() | F.col("seasonal").isNotNull())
    cols = ["sku", "ds", "trend", "seasonal", "residual", "trend_lag5", "seasonal_lag5"]
    a = alone.where(F.col("seasonal").isNotNull()).select(*cols).toPandas().sort_values(["sku", "ds"]).reset_index(drop=True)
    b = inline.where(F.col("seasonal").isNotNull()).select(*cols).toPandas().sort_values(["sku", "ds"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-9)


def test_wide_series_agrees_with_credit_series(spark, sf001):
    from pricecraft.operators.series import pilot_wide_series
    from pricecraft.plans import common

    cols = ["ds", "sku", "cohort", "credit_units", "cash_units", "credit_price", "cash_price", "credit_list"]
    wide = pilot_wide_series(common.lines(spark, sf001, ["pilot"], cols)).select("sku", "ds", "units", "price", "credit_index", "age")
    narrow = common.series(spark, sf001)
    assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0
