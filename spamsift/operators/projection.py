"""Per-dimension min-max scaling and two-component PCA."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.functions.vectors import WIDTH, dot, literal


def minmax_scale(rows: DataFrame, x: str = "features", width: int = WIDTH) -> DataFrame:
    """(x - min) / (max - min) per dimension, 0.5 where the dimension is constant.
    Bounds come from one aggregate; scaling is a per-row expression."""
    v = F.col(x)
    b = rows.agg(*[F.min(v[i]).alias(f"lo{i}") for i in range(width)],
                 *[F.max(v[i]).alias(f"hi{i}") for i in range(width)]).first()
    if b is None or b["lo0"] is None:
        return rows.withColumn("scaled", F.lit(None).cast("array<double>"))
    lo = [float(b[f"lo{i}"]) for i in range(width)]
    span = [float(b[f"hi{i}"]) - lo[i] for i in range(width)]
    lo_c, span_c = literal(lo), literal(span)
    scaled = F.transform(v, lambda e, i: F.when(F.element_at(span_c, i + 1) == 0, F.lit(0.5))
                         .otherwise((e - F.element_at(lo_c, i + 1)) / F.element_at(span_c, i + 1)))
    return rows.withColumn("scaled", scaled)


def principal_components(rows: DataFrame, k: int = 2, x: str = "features", width: int = WIDTH):
    """Mean, the k leading unit eigenvectors of the covariance (largest
    loading made positive) and their shares of the total variance.

    The covariance is accumulated by Spark ML's PCA across partitions; only
    the width x width result reaches the driver.
    """
    data = rows.select(array_to_vector(x).alias("_v"))
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(data)
    comps = model.pc.toArray().T
    fixed = []
    for c in comps:
        c = np.asarray(c, dtype=float)
        if c[np.argmax(np.abs(c))] < 0:
            c = -c
        fixed.append(c.tolist())
    v = F.col(x)
    means = rows.agg(*[F.avg(v[i]).alias(f"m{i}") for i in range(width)]).first()
    mean = [float(means[f"m{i}"]) for i in range(width)]
    return mean, fixed, [float(r) for r in model.explainedVariance.toArray()]


def project(rows: DataFrame, mean: list[float], comps: list[list[float]], x: str = "features") -> DataFrame:
    centred = F.zip_with(F.col(x), literal(mean), lambda a, m: a - m)
    return rows.select("*", *[dot(centred, c).alias(f"pc{i + 1}") for i, c in enumerate(comps)])
