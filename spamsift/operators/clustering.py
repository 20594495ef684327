"""Two-centre k-means: mini-batch centre updates, seeding, assignment."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.functions.vectors import WIDTH, vector_sum
from spamsift.operators.stored_models import nearest_centre


def assign(rows: DataFrame, centres: list[list[float]], x: str = "features") -> DataFrame:
    near = nearest_centre(F.col(x), centres)
    return rows.withColumn("cluster", near.cluster.cast("int")).withColumn("distance", F.sqrt(near.d2))


def batch_update(rows: DataFrame, centres: list[list[float]], counts: list[float],
                 width: int = WIDTH) -> tuple[list[list[float]], list[float], list[int]]:
    """One mini-batch step: assign to the nearest centre (ties to the lower
    slot), then c <- (n c + s) / (n + m) for each cluster with m > 0 rows.
    Only per-cluster sums (one row per cluster) reach the driver."""
    sums = (assign(rows, centres).groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("m"), vector_sum(F.col("features")).alias("s")).collect())
    centres = [list(c) for c in centres]
    counts = list(counts)
    assigned = [0] * len(centres)
    for r in sums:
        k, m = r.cluster, r.m
        s = r.s.toArray().tolist()
        n = counts[k]
        centres[k] = [(n * c + si) / (n + m) for c, si in zip(centres[k], s)]
        counts[k] = n + m
        assigned[k] = m
    return centres, counts, assigned


def seed_centres(xs: np.ndarray, seed: int = 0, iterations: int = 50) -> np.ndarray:
    """Two starting centres from a batch that fits in one task: a random row and
    one drawn by squared distance from it, moved by Lloyd's iterations."""
    rng = np.random.default_rng(seed)
    first = xs[rng.integers(len(xs))]
    far = ((xs - first) ** 2).sum(axis=1)
    second = xs[rng.choice(len(xs), p=far / far.sum())] if far.sum() > 0 else first
    centres = np.stack([first, second])
    for _ in range(iterations):
        near = ((xs[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.stack([xs[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in (0, 1)])
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def seed_fit(rows: DataFrame, k: int = 2, seed: int = 0, max_iter: int = 50) -> DataFrame:
    """Fresh k-means: k-means|| seeding (distance-weighted sampling) under a
    fixed seed, Lloyd iterations to a local optimum, then each row assigned
    to its nearest final centre."""
    data = rows.withColumn("_v", array_to_vector("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, featuresCol="_v",
                   predictionCol="cluster").fit(data)
    centres = [c.tolist() for c in model.clusterCenters()]
    return assign(rows, centres), centres
