"""Logistic models: exact L2 fits by distributed Newton steps, and
one-step-per-batch gradient descent.

The Newton solver fits many independent problems at once (one per key, for
example per batch). Each iteration joins the current weights to the rows,
computes per-partition gradient and Hessian partial sums with NumPy, adds
them per key in Spark, and solves the small (d+1) x (d+1) system per key.
Only one row of statistics per key ever meets in one place, so a key that
holds a third of the rows is still spread over every task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.functions.sizing import broadcast_if_small
from spamsift.functions.vectors import WIDTH, dot, sigmoid, vector_sum

ALPHA = 1e-4
ETA = 0.1
# Rows of a group that a single task fits at most.
TASK_ROWS = 20_000


def _partials(width: int, key: str):
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            for k, grp in pdf.groupby(key, sort=False):
                x = np.hstack([np.stack(grp["features"].to_numpy()), np.ones((len(grp), 1))])
                w = np.asarray(grp["_w"].iloc[0], dtype=float)
                y = grp["label"].to_numpy(dtype=float)
                p = 1.0 / (1.0 + np.exp(-(x @ w)))
                g = x.T @ (p - y)
                h = (x * (p * (1 - p))[:, None]).T @ x
                yield pd.DataFrame({key: [k], "_n": [len(grp)],
                                    "_stats": [np.concatenate([g, h.ravel()])]})
    return run


def _solver(width: int, key: str, reg: float):
    dim = width + 1

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        stats = np.asarray(pdf["_stats"].iloc[0], dtype=float)
        w = np.asarray(pdf["_w"].iloc[0], dtype=float)
        g, h = stats[:dim].copy(), stats[dim:].reshape(dim, dim).copy()
        pen = np.full(dim, reg)
        pen[-1] = 0.0  # the intercept is not penalised
        g += pen * w
        h[np.diag_indices(dim)] += pen
        try:
            step = np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(h, g, rcond=None)[0]
        new = w - step
        return pd.DataFrame({key: [pdf[key].iloc[0]], "_w": [new],
                             "_step": [float(np.max(np.abs(step)))]})
    return solve


def newton_logistic(rows: DataFrame, key: str, init: DataFrame | None = None,
                    reg: float = 1.0, width: int = WIDTH, max_iter: int = 50,
                    tol: float = 1e-9) -> DataFrame:
    """Minimise reg/2 ||w||^2 + sum log(1 + exp(-s (w.x + b))) per `key`.

    rows: key, features (array of `width` doubles), label (0/1). init:
    optional (key, _w) starting weights with the intercept last. Returns key,
    n, coefficients, intercept. The optimum is unique, so the result does not
    depend on partitioning.
    """
    data = rows.select(key, "features", "label").checkpoint()
    counts = data.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    zero = F.array_repeat(F.lit(0.0), width + 1)
    weights = counts.select(key, zero.alias("_w"))
    if init is not None:
        weights = (weights.join(init.select(key, F.col("_w").alias("_i")), key, "left")
                   .select(key, F.coalesce("_i", "_w").alias("_w")))
    weights = weights.checkpoint()
    stat_schema = f"{key} {data.schema[key].dataType.simpleString()}, _n bigint, _stats array<double>"
    for _ in range(max_iter):
        joined = data.join(broadcast_if_small(weights), key)
        part = joined.mapInPandas(_partials(width, key), stat_schema)
        summed = (part.withColumn("_v", array_to_vector("_stats")).groupBy(key)
                  .agg(Summarizer.sum(F.col("_v")).alias("_v"))
                  .select(key, vector_to_array("_v").alias("_stats")))
        step_in = summed.join(weights, key)
        weights = (step_in.groupBy(key).applyInPandas(
            _solver(width, key, reg),
            f"{key} {data.schema[key].dataType.simpleString()}, _w array<double>, _step double")
            .checkpoint())
        largest = weights.agg(F.max("_step")).first()[0]
        if largest is None or largest < tol:
            break
    else:
        raise RuntimeError(f"the logistic fits did not converge in {max_iter} steps")
    out = weights.join(counts, key)
    return out.select(key, "n", F.slice("_w", 1, width).alias("coefficients"),
                      F.element_at("_w", width + 1).alias("intercept"))


def fit_groups(rows: DataFrame, key: str, reg: float = 1.0, width: int = WIDTH) -> DataFrame:
    """An exact L2 logistic fit per `key`, as newton_logistic returns it.

    A group of up to TASK_ROWS rows is fitted inside the task that holds it, so its
    rows move once and not at every step. Larger groups are spread over all tasks.
    """
    data = rows.select(key, "features", "label").checkpoint()
    large = data.groupBy(key).count().where(F.col("count") > TASK_ROWS).select(key).checkpoint()
    kind = data.schema[key].dataType.simpleString()

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        w = fit_exact(np.stack(group["features"].to_numpy()).astype(float), group["label"].to_numpy(dtype=float), reg)
        return pd.DataFrame({key: [group[key].iloc[0]], "n": [len(group)], "coefficients": [w[:-1]], "intercept": [w[-1]]})

    schema = f"{key} {kind}, n bigint, coefficients array<double>, intercept double"
    if large.isEmpty():
        return data.groupBy(key).applyInPandas(fit, schema).checkpoint()
    large = broadcast_if_small(large)
    fitted = data.join(large, key, "left_anti").groupBy(key).applyInPandas(fit, schema).checkpoint()
    return fitted.unionByName(newton_logistic(data.join(large, key, "left_semi"), key, reg=reg, width=width))


def margin(x, coef: list[float], intercept: float):
    return dot(x, coef) + F.lit(intercept)


def gradient_step_stats(rows: DataFrame, coef: list[float], intercept: float,
                        width: int = WIDTH) -> tuple[int, list[float], float] | None:
    """Sum over rows of (p - y) x and (p - y), with p from the given weights:
    one aggregate, partial sums per task; only the totals reach the driver."""
    r = sigmoid(margin(F.col("features"), coef, intercept)) - F.col("label")
    resid = rows.select("features", r.alias("_r"))
    row = resid.agg(F.count(F.lit(1)).alias("n"), F.sum("_r").alias("b"),
                    vector_sum(F.transform("features", lambda e: e * F.col("_r"))).alias("g")).first()
    if row is None or row.n == 0:
        return None
    return row.n, row.g.toArray().tolist(), row.b


def sgd_update(coef: list[float], intercept: float, stats, eta: float = ETA,
               alpha: float = ALPHA) -> tuple[list[float], float]:
    """w <- w - eta (mean((p - y) x) + alpha w); b <- b - eta mean(p - y)."""
    n, g, gb = stats
    w = np.asarray(coef)
    new = w - eta * (np.asarray(g) / n + alpha * w)
    return new.tolist(), intercept - eta * gb / n


def gradient(w: np.ndarray, xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Sum over rows of (p - y) x, then of (p - y), under weights with the intercept last."""
    r = 1.0 / (1.0 + np.exp(-(xs @ w[:-1] + w[-1]))) - ys
    return np.append(xs.T @ r, r.sum())


def curvature(w: np.ndarray, xs: np.ndarray) -> np.ndarray:
    """Second derivative of the summed logistic loss at weights with the intercept last."""
    x = np.hstack([xs, np.ones((len(xs), 1))])
    p = 1.0 / (1.0 + np.exp(-(x @ w)))
    return (x * (p * (1.0 - p))[:, None]).T @ x


def penalty(width: int, reg: float = 1.0) -> np.ndarray:
    """Second derivative of the L2 penalty, which leaves out the intercept."""
    return np.diag(np.append(np.full(width, reg), 0.0))


def sgd_pass(w: np.ndarray, xs: np.ndarray, ys: np.ndarray, seen: int, eta: float = 1.0,
             alpha: float = ALPHA) -> np.ndarray:
    """One update of the L2 logistic loss for every row, in the order given.
    The step is eta / (1 + eta alpha t) at update t, counted over all batches
    (`seen` rows came before)."""
    coef, b = w[:-1].copy(), float(w[-1])
    for t, (x, y) in enumerate(zip(xs, ys), seen):
        step = eta / (1.0 + eta * alpha * t)
        z = min(max(float(x @ coef) + b, -500.0), 500.0)
        r = 1.0 / (1.0 + math.exp(-z)) - y
        coef *= 1.0 - step * alpha
        coef -= step * r * x
        b -= step * r
    return np.append(coef, b)


def fit_exact(xs: np.ndarray, ys: np.ndarray, reg: float = 1.0, max_iter: int = 100, tol: float = 1e-10) -> np.ndarray:
    """The exact L2 logistic fit of a batch that fits in one task, by damped
    Newton steps; weights with the intercept last."""
    x = np.hstack([xs, np.ones((len(xs), 1))])
    ridge = penalty(xs.shape[1], reg)

    def loss(w):
        z = x @ w
        return np.logaddexp(0.0, z).sum() - ys @ z + 0.5 * w @ ridge @ w

    w = np.zeros(x.shape[1])
    for _ in range(max_iter):
        p = 1.0 / (1.0 + np.exp(-(x @ w)))
        step = np.linalg.solve(curvature(w, xs) + ridge, x.T @ (p - ys) + ridge @ w)
        if np.abs(step).max() < tol:
            return w - step
        size, now = 1.0, loss(w)
        while loss(w - size * step) > now + 1e-9 * abs(now) and size > 1e-6:
            size /= 2
        w = w - size * step
    raise RuntimeError(f"the logistic fit did not converge in {max_iter} steps")


def fit_vectors(rows: DataFrame, vectors: str = "vectors", reg: float = 1.0, tol: float = 1e-12,
                max_iter: int = 1000) -> tuple[int, LogisticRegressionModel]:
    """One exact L2 logistic fit with Spark ML's distributed L-BFGS, on dense or
    sparse ML vectors; the number of rows and the model.

    Spark minimises mean log-loss + regParam/2 ||w||^2 with the intercept
    unpenalised; regParam = reg / n makes that the summed objective with
    strength `reg`, and standardization=False keeps the penalty on the raw
    features.
    """
    n = rows.count()
    if n == 0:
        raise ValueError("no rows to fit")
    return n, LogisticRegression(featuresCol=vectors, labelCol="label", regParam=reg / n, elasticNetParam=0.0, standardization=False,
                                 fitIntercept=True, tol=tol, maxIter=max_iter, family="binomial").fit(rows)


def fit_logistic(rows: DataFrame, reg: float = 1.0, tol: float = 1e-12,
                 max_iter: int = 1000) -> tuple[int, list[float], float]:
    """fit_vectors on `features` arrays: rows, coefficients and intercept."""
    n, model = fit_vectors(rows.select(array_to_vector("features").alias("vectors"), "label"), reg=reg, tol=tol, max_iter=max_iter)
    return n, model.coefficients.toArray().tolist(), float(model.intercept)
