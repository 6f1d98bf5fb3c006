"""Linear demand models fitted from sufficient statistics.

A least-squares style fit only needs X'X, X'y, y'y and n.  Spark computes
those per key (product, or cross-validation fold) in one aggregation with
partial sums, so every row is read once and only a (p+1)^2 matrix per key
leaves the aggregation.  The small systems are then solved per key on the
executors (``applyInPandas`` over one row per key); nothing whole passes
through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecraft.config import MODEL_INPUTS

EPS = np.finfo(np.float64).eps


def gram_sums(rows: DataFrame, keys: Sequence[str], inputs=MODEL_INPUTS, target: str = "y") -> DataFrame:
    """Per key: n, sums of x, y, x_i*x_j, x_i*y and y*y (z = [1, x])."""
    z = ["_one", *inputs]
    rows = rows.withColumn("_one", F.lit(1.0))
    y = F.col(target).cast("double")
    aggs = []
    for i in range(len(z)):
        for j in range(i, len(z)):
            aggs.append(F.sum(F.col(z[i]) * F.col(z[j])).alias(f"g_{i}_{j}"))
        aggs.append(F.sum(F.col(z[i]) * y).alias(f"b_{i}"))
    aggs.append(F.sum(y * y).alias("yy"))
    return rows.groupBy(*keys).agg(*aggs)


def unpack_gram(row: pd.Series, p: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Rebuild Z'Z (p+1 square), Z'y and y'y from one gram row."""
    m = p + 1
    zz = np.zeros((m, m))
    zy = np.zeros(m)
    for i in range(m):
        for j in range(i, m):
            zz[i, j] = zz[j, i] = row[f"g_{i}_{j}"]
        zy[i] = row[f"b_{i}"]
    return zz, zy, float(row["yy"])


def centred(zz: np.ndarray, zy: np.ndarray, yy: float):
    """Centred X'X, X'y, y'y plus the means, from raw sums with an intercept column."""
    n = zz[0, 0]
    mx = zz[0, 1:] / n
    my = zy[0] / n
    xx = zz[1:, 1:] - n * np.outer(mx, mx)
    xy = zy[1:] - n * mx * my
    cyy = yy - n * my * my
    return n, mx, my, xx, xy, cyy


def least_squares(xx: np.ndarray, xy: np.ndarray, ridge: float = 0.0) -> np.ndarray:
    a = xx + ridge * np.eye(len(xy))
    return np.linalg.lstsq(a, xy, rcond=None)[0]


def bayesian_ridge(xx, xy, cyy, n, max_iter=300, tol=1e-3, alpha_1=1e-6, alpha_2=1e-6, lambda_1=1e-6, lambda_2=1e-6):
    """Evidence maximization with one shared weight precision (MacKay 1992).

    Works on the centred Gram matrix; its eigen decomposition stands in for
    the SVD of X.  Returns the coefficients of the centred inputs.
    """
    eig, v = np.linalg.eigh(xx)
    eig = np.clip(eig, 0.0, None)
    vty = v.T @ xy
    alpha = 1.0 / (cyy / n + EPS)
    lam = 1.0
    coef_old = None

    def solve(alpha, lam):
        coef = v @ (vty / (eig + lam / alpha))
        rss = cyy - 2 * coef @ xy + coef @ xx @ coef
        return coef, max(rss, 0.0)

    for it in range(max_iter):
        coef, rss = solve(alpha, lam)
        gamma = np.sum((alpha * eig) / (lam + alpha * eig))
        lam = (gamma + 2 * lambda_1) / (np.sum(coef**2) + 2 * lambda_2)
        alpha = (n - gamma + 2 * alpha_1) / (rss + 2 * alpha_2)
        if coef_old is not None and np.sum(np.abs(coef_old - coef)) < tol:
            break
        coef_old = coef.copy()
    coef, _ = solve(alpha, lam)
    return coef


def ard(xx, xy, cyy, n, max_iter=300, tol=1e-3, alpha_1=1e-6, alpha_2=1e-6, lambda_1=1e-6, lambda_2=1e-6, threshold=1e4):
    """Automatic relevance determination: one precision per input (Tipping 2001).

    Inputs whose precision exceeds ``threshold`` are pruned (coefficient 0).
    """
    p = len(xy)
    coef = np.zeros(p)
    keep = np.ones(p, dtype=bool)
    alpha = 1.0 / (cyy / n + EPS)
    lam = np.ones(p)
    coef_old = None

    def sigma_of(alpha, lam, keep):
        g = xx[np.ix_(keep, keep)]
        return np.linalg.pinv(np.diag(lam[keep]) + alpha * g, hermitian=True)

    for it in range(max_iter):
        sigma = sigma_of(alpha, lam, keep)
        coef[keep] = alpha * sigma @ xy[keep]
        coef[~keep] = 0.0
        rss = max(cyy - 2 * coef @ xy + coef @ xx @ coef, 0.0)
        gamma = 1.0 - lam[keep] * np.diag(sigma)
        lam[keep] = (gamma + 2 * lambda_1) / (coef[keep] ** 2 + 2 * lambda_2)
        alpha = (n - gamma.sum() + 2 * alpha_1) / (rss + 2 * alpha_2)
        keep = lam < threshold
        coef[~keep] = 0.0
        if coef_old is not None and np.sum(np.abs(coef_old - coef)) < tol:
            break
        coef_old = coef.copy()
        if not keep.any():
            break
    if keep.any():
        sigma = sigma_of(alpha, lam, keep)
        coef[keep] = alpha * sigma @ xy[keep]
        coef[~keep] = 0.0
    return coef


def elastic_net(xx, xy, n, alpha, l1_ratio, max_iter=1000, tol=1e-4):
    """Coordinate descent on the centred Gram matrix.

    Minimizes 1/(2n)|y - Xw|^2 + alpha*l1*|w|_1 + alpha*(1-l1)/2*|w|^2.
    """
    p = len(xy)
    w = np.zeros(p)
    l1 = n * alpha * l1_ratio
    l2 = n * alpha * (1.0 - l1_ratio)
    scale = max(np.max(np.abs(xy)), EPS)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(p):
            if xx[j, j] <= 0:
                continue
            rho = xy[j] - xx[j] @ w + xx[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (xx[j, j] + l2)
            biggest = max(biggest, abs(new - w[j]) * xx[j, j])
            w[j] = new
        if biggest < tol * scale:
            break
    return w


SOLVERS = {
    "least_squares": lambda xx, xy, cyy, n: least_squares(xx, xy),
    "bayesian_ridge": bayesian_ridge,
    "ard": ard,
}


def coefficient_schema(key: str, inputs=MODEL_INPUTS) -> T.StructType:
    fields = [T.StructField(key, T.LongType()), T.StructField("intercept", T.DoubleType())]
    fields += [T.StructField(f"w_{c}", T.DoubleType()) for c in inputs]
    return T.StructType(fields)


def fit_per_key(grams: DataFrame, key: str, method: str, inputs=MODEL_INPUTS, min_rows: int = 0) -> DataFrame:
    """Solve one linear model per key from its gram row; returns coefficients.

    Keys with fewer than ``min_rows`` rows or a failed solve get no row.
    """
    if method not in SOLVERS:
        raise KeyError(f"unknown linear method {method!r}; known: {sorted(SOLVERS)}")
    solver = SOLVERS[method]
    p = len(inputs)
    names = [f"w_{c}" for c in inputs]

    def solve(batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in batch.iterrows():
            zz, zy, yy = unpack_gram(row, p)
            n = zz[0, 0]
            if not np.isfinite(n) or n < max(min_rows, 1):
                continue
            try:
                n, mx, my, xx, xy, cyy = centred(zz, zy, yy)
                w = solver(xx, xy, cyy, n)
            except (np.linalg.LinAlgError, ValueError, FloatingPointError):
                continue
            if not np.all(np.isfinite(w)):
                continue
            out.append({key: int(row[key]), "intercept": float(my - mx @ w), **dict(zip(names, map(float, w)))})
        return pd.DataFrame(out, columns=[key, "intercept", *names])

    from pricecraft.session import ship_package

    ship_package(grams.sparkSession)
    return grams.groupBy(key).applyInPandas(solve, schema=coefficient_schema(key, inputs))


def apply_coefficients(rows: DataFrame, coefs: DataFrame, key: str = "sku", inputs=MODEL_INPUTS) -> DataFrame:
    """predicted = intercept + sum of w * x, joined on the key."""
    pred = F.col("intercept")
    for c in inputs:
        pred = pred + F.col(f"w_{c}") * F.col(c)
    out = rows.join(coefs, key)
    return out.withColumn("predicted", pred).drop("intercept", *[f"w_{c}" for c in inputs])


def fold_grams(rows: DataFrame, folds: int, inputs=MODEL_INPUTS, target: str = "y") -> DataFrame:
    """Gram sums per contiguous fold in ds order.

    Fold edges come from the per-day row counts (one row per calendar day),
    so the assignment needs no global sort of the rows.
    """
    from pyspark.sql import Window

    days = rows.groupBy("ds").agg(F.count("*").alias("_c"))
    w = Window.orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumns({"_cum": F.sum("_c").over(w) - F.col("_c"), "_total": F.sum("_c").over(Window.partitionBy())})
    days = days.select("ds", F.least(F.floor(F.col("_cum") * folds / F.col("_total")), F.lit(folds - 1)).cast("int").alias("fold"))
    with_fold = rows.join(F.broadcast(days), "ds")
    return gram_sums(with_fold, ["fold"], inputs, target)


def cv_search(gram_pdf: pd.DataFrame, grid: Sequence[tuple[float, float, int]], inputs=MODEL_INPUTS) -> list[tuple]:
    """Mean R^2 over folds of each (alpha, l1_ratio, max_iter), from per-fold grams.

    The fold grams are k small matrices; each candidate is fitted on the sum
    of the other folds' sums and scored on the held-out fold's sums.
    """
    p = len(inputs)
    mats = {int(r["fold"]): unpack_gram(r, p) for _, r in gram_pdf.iterrows()}
    results = []
    for alpha, l1_ratio, max_iter in grid:
        scores = []
        for k, (tzz, tzy, tyy) in mats.items():
            zz = sum(m[0] for f, m in mats.items() if f != k)
            zy = sum(m[1] for f, m in mats.items() if f != k)
            yy = sum(m[2] for f, m in mats.items() if f != k)
            n, mx, my, xx, xy, _ = centred(zz, zy, yy)
            w = elastic_net(xx, xy, n, alpha, l1_ratio, max_iter)
            beta = np.concatenate([[my - mx @ w], w])
            rss = tyy - 2 * beta @ tzy + beta @ tzz @ beta
            nt = tzz[0, 0]
            tss = tyy - tzy[0] ** 2 / nt
            scores.append(1.0 - rss / tss if tss > 0 else float("nan"))
        results.append((alpha, l1_ratio, max_iter, float(np.nanmean(scores))))
    return results
