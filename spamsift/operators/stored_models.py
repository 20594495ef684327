"""Scoring with stored models kept as parameter blocks.

The parameter table has one row per (model, batch_size, component, slot)
block. A model is a few hundred numbers, so it is read to the driver (after a
size check) and applied as column expressions; the rows being scored never
leave their partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.functions.vectors import WIDTH, dot, literal, sigmoid, squared_distance, total
from spamsift.operators import features

CLASSIFIERS = ("gaussian_nb", "logistic", "sgd", "mlp")
# Largest block count of one stored model: the network's 100 hidden units
# plus its three other blocks.
MAX_BLOCKS = 1024


class Params(dict):
    """(component, slot) -> list of floats, for one model and batch size."""

    def vec(self, component: str, slot: int = 0) -> list[float]:
        return self[(component, slot)]

    def scalar(self, component: str, slot: int = 0) -> float:
        return float(self[(component, slot)][0])

    def slots(self, component: str) -> list[int]:
        return sorted(s for (c, s) in self if c == component)


def load(weights: DataFrame, model: str, batch_size: int) -> Params:
    sel = (weights.where((F.col("model") == model) & (F.col("batch_size") == batch_size))
           .select("component", "slot", "weights"))
    rows = sel.limit(MAX_BLOCKS + 1).collect()
    if len(rows) > MAX_BLOCKS:
        raise ValueError(f"{model} at batch size {batch_size} has over {MAX_BLOCKS} blocks")
    if not rows:
        raise ValueError(f"no stored {model} model at batch size {batch_size}")
    return Params({(r.component, int(r.slot)): [float(v) for v in r.weights] for r in rows})


def load_all(weights: DataFrame, batch_size: int, models=CLASSIFIERS) -> dict[str, Params]:
    return {m: load(weights, m, batch_size) for m in models}


# Linear models ------------------------------------------------------------

def linear_margin(x: Column, p: Params) -> Column:
    return dot(x, p.vec("coef")) + F.lit(p.scalar("intercept"))


# Gaussian naive Bayes -----------------------------------------------------

def nb_log_joint(x: Column, mean: list[float], var: list[float], prior: float) -> Column:
    """ln prior - 1/2 sum_d [ln(2 pi var_d) + (x_d - mean_d)^2 / var_d]."""
    const = math.log(prior) - 0.5 * sum(math.log(2 * math.pi * v) for v in var)
    inv = literal([1.0 / v for v in var])
    diff = F.zip_with(x, literal(mean), lambda a, m: a - m)
    quad = total(F.zip_with(diff, inv, lambda d, w: d * d * w))
    return F.lit(const) - F.lit(0.5) * quad


def nb_log_joints(x: Column, p: Params) -> tuple[Column, Column]:
    return tuple(nb_log_joint(x, p.vec("mean", c), p.vec("variance", c), p.scalar("prior", c))
                 for c in (0, 1))


# One-hidden-layer network ---------------------------------------------------

def mlp_arrays(p: Params) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    units = p.slots("hidden_weight")
    w1 = np.array([p.vec("hidden_weight", j) for j in units])
    return w1, np.array(p.vec("hidden_bias")), np.array(p.vec("output_weight")), p.scalar("output_bias")


def network_logits(xs: np.ndarray, w1: np.ndarray, b1: np.ndarray, w2: np.ndarray, b2: float) -> np.ndarray:
    return np.maximum(0.0, xs @ w1.T + b1) @ w2 + b2


def mlp_logit(x: Column, p: Params) -> Column:
    """Output logit of a ReLU hidden layer and one linear output unit.

    A dense 100 x 100 layer is a matrix product, so it runs as an
    Arrow-batched pandas UDF: one BLAS call per batch of rows.
    """
    weights = mlp_arrays(p)

    @F.pandas_udf("double")
    def logit(col: pd.Series) -> pd.Series:
        if len(col) == 0:
            return pd.Series([], dtype="float64")
        return pd.Series(network_logits(np.stack(col.to_numpy()), *weights))

    return logit(x)


# All four -------------------------------------------------------------------

def score_columns(x: Column, models: dict[str, Params]) -> dict[str, Column]:
    """Decision values: positive means spam (1.0) for each classifier."""
    out = {}
    if "gaussian_nb" in models:
        j0, j1 = nb_log_joints(x, models["gaussian_nb"])
        out["gaussian_nb"] = j1 - j0
    for m in ("logistic", "sgd"):
        if m in models:
            out[m] = linear_margin(x, models[m])
    if "mlp" in models:
        out["mlp"] = mlp_logit(x, models["mlp"])
    return out


def with_decisions(df: DataFrame, models: dict[str, Params], x: str = "features") -> DataFrame:
    """Adds one `z_<model>` decision column per model."""
    cols = score_columns(F.col(x), models)
    return df.select("*", *[c.alias(f"z_{m}") for m, c in cols.items()])


def predictions_long(df: DataFrame, models, keep: list[str]) -> DataFrame:
    """One row per input row and model: `keep`, model, prediction."""
    return stacked(with_decisions(df, models), models, keep)


def stacked(wide: DataFrame, models, keep: list[str]) -> DataFrame:
    """One row per model from the decision columns of `with_decisions`."""
    names = list(models)
    stack = ", ".join(f"'{m}', cast(z_{m} > 0 as double)" for m in names)
    return wide.select(*keep, F.expr(f"stack({len(names)}, {stack}) as (model, prediction)"))


def decisions_of_embedded(models: dict[str, Params]) -> Callable[[Column], Column]:
    """A function of embedded texts (see `features.EMBEDDED`) to the decision
    values of all models, as `score_columns` gives them for feature columns."""
    def joint(xs: np.ndarray, p: Params, c: int) -> np.ndarray:
        mean, var = np.array(p.vec("mean", c)), np.array(p.vec("variance", c))
        return math.log(p.scalar("prior", c)) - 0.5 * (np.log(2 * np.pi * var).sum() + (xs - mean) ** 2 @ (1 / var))

    @F.pandas_udf(", ".join(f"z_{m} double" for m in models))
    def decisions(embedded: pd.DataFrame) -> pd.DataFrame:
        xs = np.stack(embedded["vector"].to_numpy()) if len(embedded) else np.zeros((0, WIDTH))
        out = {}
        for name, p in models.items():
            if name == "gaussian_nb":
                z = joint(xs, p, 1) - joint(xs, p, 0)
            elif name == "mlp":
                z = network_logits(xs, *mlp_arrays(p))
            else:
                z = xs @ np.array(p.vec("coef")) + p.scalar("intercept")
            out[f"z_{name}"] = z
        return pd.DataFrame(out)
    return decisions


def predictions_of_words(df: DataFrame, word_vectors: DataFrame, models: dict[str, Params], keys: list[str], keep: list[str]) -> DataFrame:
    """`predictions_long` of texts given as `filtered_words`; `keys` tell the rows apart.

    With a vocabulary that every task can hold, one Python worker embeds a text and
    judges it, and only the decisions leave it. As steps of their own, the two
    would take two workers for each task.
    """
    if not features.is_held(word_vectors):
        return predictions_long(features.embed(df, word_vectors, keys).withColumnRenamed("vector", "features"), models, keep)
    embedded = features.mean_of_held_vectors(word_vectors, WIDTH)(F.col("filtered_words"))
    return stacked(df.select(*keep, decisions_of_embedded(models)(embedded).alias("_z")).select(*keep, "_z.*"), models, keep)


def spam_probability(decision: Column) -> Column:
    return sigmoid(decision)


# k-means -------------------------------------------------------------------

def nearest_centre(x: Column, centres: list[list[float]]) -> Column:
    """struct(distance2, cluster) of the nearest centre; ties go to the lower slot."""
    cands = [F.struct(squared_distance(x, c).alias("d2"), F.lit(i).alias("cluster"))
             for i, c in enumerate(centres)]
    return F.least(*cands) if len(cands) > 1 else cands[0]


def kmeans_centres(p: Params) -> list[list[float]]:
    return [p.vec("centre", s) for s in p.slots("centre")]
