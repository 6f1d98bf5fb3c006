"""The price experiment's effects against a plain least-squares fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pricecraft.operators.experiment import brand_effects

LINE = "sku long, ds date, cohort string, credit_units long, cash_units long, credit_amount double, cash_amount double, contribution double, credit_price double"


def test_brand_effects_equal_a_plain_fit(spark):
    # Made-up sales: 3 products of one brand over 20 weeks, one alone in its brand, one not in the catalogue.
    rng = np.random.default_rng(4)
    monday, rows, x, y = dt.date(2024, 1, 1), [], {}, {}
    for sku in (1, 2, 3, 4, 5):
        for week in range(20):
            price, units = float(rng.integers(80, 120)), int(rng.integers(50, 150))
            x[sku, week], y[sku, week] = np.log(price / 100), np.log(units / 100)
            day = monday + dt.timedelta(days=7 * week + sku)
            rows.append((sku, day, "pilot", units, None, 1.0, None, None, price))
            rows.append((sku, day, "control", 60, 40, 1.0, None, None, 100.0))
    products = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "b")], "sku long, brand string")
    found = {r.sku: r for r in brand_effects(spark.createDataFrame(rows, LINE), products).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert (found[4].weeks, found[4].own_effect, found[4].cross_error) == (0, None, None)
    for sku in (1, 2, 3):
        others = [np.mean([x[o, w] for o in (1, 2, 3) if o != sku]) for w in range(20)]
        design = np.column_stack([np.ones(20), [x[sku, w] for w in range(20)], others])
        target = np.array([y[sku, w] for w in range(20)])
        beta, left = np.linalg.lstsq(design, target, rcond=None)[:2]
        error = np.sqrt(left[0] / 17 * np.linalg.inv(design.T @ design)[2, 2])
        r = found[sku]
        assert (r.weeks, r.own_effect, r.cross_effect, r.cross_error) == (20, *(pytest.approx(v) for v in (beta[1], beta[2], error)))
