"""Model registry: pick a demand model by name and get per-product forecasts.

Every entry maps (train, score, target) to ``sku, ds, predicted``.  Pooled
MLlib presets learn across products; linear entries solve one model per
product from its Gram matrix; series entries fit each product's daily
series in ``applyInPandas``.  Users may add their own per-product pandas
function with :func:`register_series_model`.  An unknown name is an error.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.config import MODEL_INPUTS
from pricecraft.models import linear, per_series

Forecaster = Callable[[DataFrame, DataFrame, str], DataFrame]
_USER: dict[str, Callable[[pd.DataFrame, pd.DataFrame], pd.Series]] = {}


def _linear(method: str, min_rows: int = 1) -> Forecaster:
    def run(train: DataFrame, score: DataFrame, target: str) -> DataFrame:
        grams = linear.gram_sums(train, ["sku"], MODEL_INPUTS, target)
        coefs = linear.fit_per_key(grams, "sku", method, MODEL_INPUTS, min_rows)
        return linear.apply_coefficients(score, coefs).select("sku", "ds", "predicted")

    return run


def _series(kind: str) -> Forecaster:
    def run(train: DataFrame, score: DataFrame, target: str) -> DataFrame:
        return per_series.forecast_per_series(train, score, kind, MODEL_INPUTS, target)

    return run


BUILT_IN: dict[str, Forecaster] = {
    "least_squares": _linear("least_squares", min_rows=len(MODEL_INPUTS) + 1),
    "bayesian_ridge": _linear("bayesian_ridge"),
    "ard": _linear("ard"),
    "negative_binomial": _series("negative_binomial"),
    "sarimax": _series("sarimax"),
}


def register_series_model(name: str, fit_predict: Callable[[pd.DataFrame, pd.DataFrame], pd.Series]) -> None:
    """Add a per-product model: ``fit_predict(train_pdf, score_pdf)`` returns
    one prediction per score row.  It runs on the executors, one product per call."""
    if name in BUILT_IN:
        raise ValueError(f"{name!r} is a built-in model")
    _USER[name] = fit_predict


def _user(name: str) -> Forecaster:
    fn = _USER[name]

    def run(train: DataFrame, score: DataFrame, target: str) -> DataFrame:
        cols = ["sku", "ds", *MODEL_INPUTS]
        rows = train.select(*cols, F.col(target).cast("double").alias("y"), F.lit("train").alias("_role")).unionByName(
            score.select(*cols, F.lit(None).cast("double").alias("y"), F.lit("score").alias("_role"))
        )

        def per_product(pdf: pd.DataFrame) -> pd.DataFrame:
            tr, sc = pdf[pdf["_role"] == "train"], pdf[pdf["_role"] == "score"]
            if tr.empty or sc.empty:
                return pd.DataFrame({"sku": [], "ds": [], "predicted": []})
            pred = pd.Series(fn(tr.drop(columns="_role"), sc.drop(columns=["_role", "y"]))).to_numpy(dtype=float)
            return pd.DataFrame({"sku": sc["sku"].to_numpy(), "ds": sc["ds"].to_numpy(), "predicted": pred})

        from pricecraft.session import ship_package

        ship_package(rows.sparkSession)
        return rows.groupBy("sku").applyInPandas(per_product, schema=per_series.PREDICTION_SCHEMA)

    return run


def forecaster(name: str) -> Forecaster:
    if name in BUILT_IN:
        return BUILT_IN[name]
    if name in _USER:
        return _user(name)
    raise KeyError(f"unknown demand model {name!r}; known: {sorted(BUILT_IN) + sorted(_USER)}")


def forecast(train: DataFrame, score: DataFrame, name: str, target: str = "target_4") -> DataFrame:
    """Forecasts of model ``name`` for the score rows, with the actual target beside them."""
    preds = forecaster(name)(train, score, target)
    actual = score.select("sku", "ds", F.col(target).cast("long").alias("actual"))
    return actual.join(preds, ["sku", "ds"]).select("sku", "ds", "actual", "predicted")
