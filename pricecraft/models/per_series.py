"""Per-product models that need the series itself: negative binomial GLM and
seasonal ARIMA with regressors.

Each product's training and scoring rows go to one ``applyInPandas`` group.
A group is one product's *daily* series (one row per day, so bounded by the
calendar whatever the number of sale lines), fitted with numpy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecraft.config import MODEL_INPUTS

PREDICTION_SCHEMA = T.StructType(
    [T.StructField("sku", T.LongType()), T.StructField("ds", T.DateType()), T.StructField("predicted", T.DoubleType())]
)


def negative_binomial_fit(x: np.ndarray, y: np.ndarray, alpha: float = 1.0, max_iter: int = 100, tol: float = 1e-8) -> np.ndarray:
    """Log-link negative binomial GLM (variance mu + alpha mu^2), no intercept,
    by iteratively reweighted least squares.  Raises on failure."""
    y = np.clip(y, 0.0, None)
    mu = (y + y.mean()) / 2.0 + 1e-3
    eta = np.log(mu)
    beta = np.zeros(x.shape[1])
    dev_old = np.inf
    for _ in range(max_iter):
        w = mu / (1.0 + alpha * mu)
        z = eta + (y - mu) / mu
        xw = x * w[:, None]
        beta = np.linalg.lstsq(xw.T @ x, xw.T @ z, rcond=None)[0]
        eta = np.clip(x @ beta, -30, 30)
        mu = np.exp(eta)
        with np.errstate(divide="ignore", invalid="ignore"):
            term = np.where(y > 0, y * np.log(y / mu), 0.0)
        dev = 2 * np.sum(term - (y + 1 / alpha) * np.log((1 + alpha * y) / (1 + alpha * mu)))
        if abs(dev - dev_old) <= tol * (abs(dev) + 0.1):
            break
        dev_old = dev
    if not np.all(np.isfinite(beta)):
        raise FloatingPointError("negative binomial fit diverged")
    return beta


def _filter(u: np.ndarray, params: np.ndarray, period: int) -> np.ndarray:
    """Innovations of columns ``u`` (time, column) under each parameter set.

    A set is (ar, ma, seasonal ar, seasonal ma); the two autoregressive factors are
    multiplied, and so are the two moving-average ones.  Values before the start are 0.
    Returns (time, set, column).
    """
    ar, ma, sar, sma = params.T[:, :, None, None]
    s, n = period, len(u)
    past = np.concatenate([np.zeros((s + 1, u.shape[1])), u]).T.copy()
    shaped = past[:, s + 1 :] - ar * past[:, s:-1] - sar * past[:, 1 : n + 1] + ar * sar * past[:, :n]
    return _recursion(_recursion(shaped, -sma, s), -ma, 1).transpose(2, 0, 1)


def _recursion(x: np.ndarray, factor: np.ndarray, lag: int) -> np.ndarray:
    """``out[t] = x[t] + factor * out[t - lag]`` along the last axis, 0 before the start; changes ``x``.

    1 / (1 - f B^lag) is the product of (1 + f^k B^(k lag)) over k = 1, 2, 4, ..., so a few
    whole-series steps do the work of one step per day.  Powers below the precision of a
    double add nothing and end it early.
    """
    while lag < x.shape[-1] and np.abs(factor).max() > 1e-18:
        x[..., lag:] += factor * x[..., :-lag]
        factor, lag = factor * factor, 2 * lag
    return x


def seasonal_fit(dy: np.ndarray, dx: np.ndarray, period: int, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """(ar, ma, seasonal ar, seasonal ma) and regression coefficients of differenced series.

    Minimizes the conditional sum of squared innovations, which is the Gaussian likelihood
    given the values before the start.  For fixed parameters the regression coefficients
    are a least-squares fit on the filtered series, so only four numbers are searched, by
    damped Gauss-Newton steps; ``tanh`` keeps each of them inside (-1, 1).  The search needs
    only what the regressors leave over, so it runs on an orthogonal basis of them.
    """
    basis, sizes, _ = np.linalg.svd(dx, full_matrices=False)
    basis = basis[:, sizes > np.finfo(float).eps * max(dx.shape) * sizes.max(initial=0.0)]
    both = np.column_stack([dy, basis])

    def innovations(z: np.ndarray) -> np.ndarray:
        filtered = _filter(both, 0.98 * np.tanh(z), period).transpose(1, 0, 2)
        y, q = filtered[:, :, :1], np.linalg.qr(filtered[:, :, 1:])[0]
        return (y - q @ (q.transpose(0, 2, 1) @ y))[:, :, 0]

    step, damping = 1e-4, 1e-2
    z = np.array([0.1, -0.1, 0.1, -0.5])
    for _ in range(rounds):
        e = innovations(np.vstack([z, z + step * np.eye(4)]))
        slope = (e[1:] - e[0]) / step
        square = slope @ slope.T
        tries = damping * np.array([0.1, 1.0, 10.0, 100.0, 1e4])
        moves = np.array([-np.linalg.solve(square + d * (np.diag(np.diag(square)) + 1e-9 * np.eye(4)), slope @ e[0]) for d in tries])
        candidates = np.clip(z + moves, -4.0, 4.0)
        sums = np.sum(innovations(candidates) ** 2, axis=1)
        best, now = int(np.argmin(sums)), float(e[0] @ e[0])
        if not sums[best] < now:
            break
        z, damping = candidates[best], max(tries[best], 1e-8)
        if now - sums[best] <= 1e-8 * now:
            break
    found = 0.98 * np.tanh(z)
    filtered = _filter(np.column_stack([dy, dx]), found[None, :], period)[:, 0]
    return found, np.linalg.lstsq(filtered[:, 1:], filtered[:, 0], rcond=None)[0]


def sarimax_forecast(y: np.ndarray, x: np.ndarray, x_future: np.ndarray, period: int = 7) -> np.ndarray:
    """Forecast ``len(x_future)`` steps of a (1,1,1)x(1,1,1,period) model with regressors.

    Both series are differenced by (1-B)(1-B^s) and fitted by :func:`seasonal_fit`.
    Forecasts run the recursion with future innovations 0 and undo the differences.
    """
    s = period
    if len(y) < 3 * s + 12:
        raise ValueError("series too short for a seasonal model")

    def diff(a):
        d1 = a[1:] - a[:-1]
        return d1[s:] - d1[:-s]

    dy, dx = diff(y), diff(x)
    keep = np.std(dx, axis=0) > 1e-12
    (ar, ma, sar, sma), beta = seasonal_fit(dy, dx[:, keep], s)
    u = dy - dx[:, keep] @ beta
    e = list(_filter(u[:, None], np.array([[ar, ma, sar, sma]]), s)[:, 0, 0])
    u = list(u)
    h = len(x_future)
    for _ in range(h):
        u.append(ar * u[-1] + sar * u[-s] - ar * sar * u[-s - 1] + ma * e[-1] + sma * e[-s] + ma * sma * e[-s - 1])
        e.append(0.0)
    dy_future = diff(np.vstack([x, x_future]))[-h:, keep] @ beta + np.array(u[-h:])
    path = list(y)
    for t in range(h):
        path.append(dy_future[t] + path[-1] + path[-s] - path[-s - 1])
    out = np.array(path[-h:])
    if not np.all(np.isfinite(out)):
        raise FloatingPointError("seasonal forecast diverged")
    return out


def _series_model(kind: str, inputs, target: str, min_rows: int, period: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    cols = list(inputs)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"sku": pd.Series(dtype="int64"), "ds": pd.Series(dtype="object"), "predicted": pd.Series(dtype="float64")})
        pdf = pdf.sort_values("ds")
        train = pdf[pdf["_role"] == "train"]
        score = pdf[pdf["_role"] == "score"]
        if len(train) < min_rows or score.empty:
            return empty
        x = train[cols].to_numpy(dtype=float)
        y = train[target].to_numpy(dtype=float)
        xs = score[cols].to_numpy(dtype=float)
        try:
            if kind == "negative_binomial":
                beta = negative_binomial_fit(x, y)
                pred = np.exp(np.clip(xs @ beta, -30, 30))
            elif kind == "sarimax":
                last = pd.Timestamp(train["ds"].max())
                days = pd.date_range(last + pd.Timedelta(days=1), pd.Timestamp(score["ds"].max()), freq="D")
                future = score.assign(_d=pd.to_datetime(score["ds"])).set_index("_d").reindex(days)
                future[cols] = future[cols].ffill().bfill()
                path = sarimax_forecast(y, x, future[cols].to_numpy(dtype=float), period)
                by_day = dict(zip(days.date, path))
                pred = np.array([by_day[pd.Timestamp(d).date()] for d in score["ds"]])
            else:
                raise ValueError(kind)
        except (np.linalg.LinAlgError, ValueError, FloatingPointError):
            return empty
        if not np.all(np.isfinite(pred)):
            return empty
        return pd.DataFrame({"sku": score["sku"].astype("int64").to_numpy(), "ds": score["ds"].to_numpy(), "predicted": pred})

    return run


def forecast_per_series(
    train: DataFrame,
    score: DataFrame,
    kind: str,
    inputs=MODEL_INPUTS,
    target: str = "target_4",
    min_rows: int = 14,
    period: int = 7,
) -> DataFrame:
    """Fit ``kind`` per product on ``train`` and predict its ``score`` rows."""
    cols = ["sku", "ds", *inputs]
    rows = train.select(*cols, F.col(target).cast("double").alias(target), F.lit("train").alias("_role")).unionByName(
        score.select(*cols, F.lit(None).cast("double").alias(target), F.lit("score").alias("_role"))
    )
    from pricecraft.session import ship_package

    ship_package(rows.sparkSession)
    return rows.groupBy("sku").applyInPandas(_series_model(kind, inputs, target, min_rows, period), schema=PREDICTION_SCHEMA)
