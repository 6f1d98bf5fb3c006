"""Models recover planted parameters or beat a mean forecast on held-out rows."""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pricecraft.models import linear, per_series
from pricecraft.models.frame import scoring_rows, training_rows
from pricecraft.plans import model_jobs

INPUTS = ("a", "b", "c")


def _planted(spark, n=400, noise=0.1, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 2.0 + x @ np.array([1.5, -2.0, 0.0]) + rng.normal(scale=noise, size=n)
    pdf = pd.DataFrame(x, columns=list(INPUTS)).assign(y=y, sku=np.repeat([1, 2], n // 2))
    return spark.createDataFrame(pdf)


def test_gram_solvers_recover_planted_coefficients(spark, tmp_path):
    df = _planted(spark)
    grams = linear.gram_sums(df, ["sku"], INPUTS, "y")
    for method in ("least_squares", "bayesian_ridge", "ard"):
        coefs = linear.fit_per_key(grams, "sku", method, INPUTS).orderBy("sku").collect()
        assert len(coefs) == 2
        for r in coefs:
            assert abs(r.intercept - 2.0) < 0.05 and abs(r.w_a - 1.5) < 0.05 and abs(r.w_b + 2.0) < 0.05 and abs(r.w_c) < 0.05


def test_least_squares_equals_numpy(spark):
    df = _planted(spark, noise=1.0)
    grams = linear.gram_sums(df, ["sku"], INPUTS, "y")
    got = linear.fit_per_key(grams, "sku", "least_squares", INPUTS).where("sku = 1").first()
    pdf = df.where("sku = 1").toPandas()
    z = np.column_stack([np.ones(len(pdf)), pdf[list(INPUTS)].to_numpy()])
    want = np.linalg.lstsq(z, pdf["y"].to_numpy(), rcond=None)[0]
    assert np.allclose([got.intercept, got.w_a, got.w_b, got.w_c], want, atol=1e-8)


def test_elastic_net_without_penalty_is_least_squares():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = x @ np.array([1.0, 2.0, -1.0])
    xc, yc = x - x.mean(0), y - y.mean()
    w = linear.elastic_net(xc.T @ xc, xc.T @ yc, 200, alpha=1e-12, l1_ratio=0.5, max_iter=5000, tol=1e-12)
    assert np.allclose(w, [1.0, 2.0, -1.0], atol=1e-6)


def test_negative_binomial_recovers_planted_coefficients():
    rng = np.random.default_rng(4)
    x = np.column_stack([np.ones(3000), rng.normal(size=3000)])
    mu = np.exp(x @ np.array([1.0, 0.5]))
    y = rng.negative_binomial(1.0, 1.0 / (1.0 + mu))  # alpha = 1
    beta = per_series.negative_binomial_fit(x, y.astype(float))
    assert np.allclose(beta, [1.0, 0.5], atol=0.1)


def test_seasonal_forecast_beats_naive_on_planted_series():
    rng = np.random.default_rng(5)
    n, h = 120, 14
    t = np.arange(n + h)
    x = rng.normal(size=(n + h, 1))
    y = 50 + 0.2 * t + 5 * np.sin(2 * np.pi * t / 7) + 3 * x[:, 0] + rng.normal(scale=0.5, size=n + h)
    pred = per_series.sarimax_forecast(y[:n], x[:n], x[n:], period=7)
    err = np.mean(np.abs(pred - y[n:]))
    naive = np.mean(np.abs(y[n - 1] - y[n:]))
    assert err < naive


def test_production_model_beats_the_training_mean(spark, sf001):
    f = model_jobs.frame(spark, sf001)
    out = model_jobs.demand_forecast(spark, sf001).where(F.col("actual").isNotNull())
    mean = training_rows(f).agg(F.avg("target_4")).first()[0]
    r = out.agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("m"), F.avg(F.abs(F.lit(mean) - F.col("actual"))).alias("b")).first()
    assert r.m < r.b
    assert out.count() == scoring_rows(f).where(F.col("target_4").isNotNull()).count()


def test_curve_bands_are_ordered(spark, sf0001):
    bands = model_jobs.curve_bands(spark, sf0001)
    bad = bands.where((F.col("demand_lo") > F.col("demand_mid")) | (F.col("demand_mid") > F.col("demand_hi")))
    assert bands.count() > 0 and bad.count() == 0


def test_backtest_uses_only_earlier_rows(spark, sf0001):
    f = model_jobs.frame(spark, sf0001)
    cutoffs = model_jobs.backtest_cutoffs(dt.date(2024, 7, 24))
    assert all(c.weekday() in (1, 4) for c, _ in cutoffs) and len(cutoffs) == 9
    out = model_jobs.walk_forward(f, cutoffs[:2], workers=2)
    assert set(r.cutoff for r in out.select("cutoff").distinct().collect()) <= {c for c, _ in cutoffs[:2]}


def test_user_model_through_registry(spark, sf0001):
    from pricecraft.models import registry

    # a made-up per-product model for the test: the product's mean training target
    registry.register_series_model("product_mean", lambda train, score: [train["y"].mean()] * len(score))
    f = model_jobs.frame(spark, sf0001)
    out = registry.forecast(training_rows(f), scoring_rows(f), "product_mean")
    means = {r.sku: r.m for r in training_rows(f).groupBy("sku").agg(F.avg("target_4").alias("m")).collect()}
    rows = out.collect()
    assert rows and all(abs(r.predicted - means[r.sku]) < 1e-9 for r in rows)


def test_unknown_model_is_an_error():
    from pricecraft.models import registry

    with pytest.raises(KeyError):
        registry.forecaster("no_such_model")


def test_seasonal_model_recovers_planted_coefficients():
    rng = np.random.default_rng(8)
    n, s, (ar, ma, sar, sma) = 1500, 7, (0.5, 0.3, 0.4, -0.6)
    e, u = rng.normal(size=n), np.zeros(n)
    for t in range(s + 1, n):
        u[t] = ar * u[t - 1] + sar * u[t - s] - ar * sar * u[t - s - 1] + e[t] + ma * e[t - 1] + sma * e[t - s] + ma * sma * e[t - s - 1]
    x = rng.normal(size=(n, 2))
    found, beta = per_series.seasonal_fit(u + x @ [2.0, -1.0], x, s)
    assert found == pytest.approx([ar, ma, sar, sma], abs=0.1)
    assert beta == pytest.approx([2.0, -1.0], abs=0.1)


def test_seasonal_filter_equals_the_recursion_day_by_day():
    rng = np.random.default_rng(2)
    x, factor = rng.normal(size=(2, 3, 50)), np.array([0.9, -0.4]).reshape(2, 1, 1)
    for lag in (1, 7):
        want = x.copy()
        for t in range(lag, 50):
            want[..., t] += factor[..., 0] * want[..., t - lag]
        assert per_series._recursion(x.copy(), factor, lag) == pytest.approx(want)


def test_partitions_grow_with_the_rows(spark):
    from pricecraft.session import partitions_for, task_slots

    assert partitions_for(spark, 10) == task_slots(spark)
    assert partitions_for(spark, 500_000_001) == 1001


def test_fit_partitions_hold_a_bounded_share(spark):
    from pricecraft.session import fit_partitions

    assert fit_partitions(spark, 10) == spark.sparkContext.defaultParallelism
    assert fit_partitions(spark, 50_000_000) == 500


def test_every_core_gets_as_many_partitions_of_a_fit(spark):
    from pricecraft.session import fit_partitions

    cores = spark.sparkContext.defaultParallelism
    assert fit_partitions(spark, 100_000 * cores) == cores
    assert fit_partitions(spark, 100_000 * cores + 1) == 2 * cores
