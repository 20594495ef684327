"""Whitening of embeddings along the leading axes of their covariance.

Entries are taken in steps of 1/256, as whole numbers, so that counts, sums and
deviations are exact. The fit list holds each different vector once: copies
don't pull the axes towards themselves. Spark sums up the covariance; its
leading eigenvalues are found by spectrum slicing on one small matrix: the signs
of the pivots of an LDL^T factorisation of the covariance less a shift tell how
many eigenvalues lie above the shift, which isolates each of them, Rayleigh
quotient iteration then converges within a few steps, and further counts certify
that the k-th found is the k-th largest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import replace_columns, stored
from spamsift.sources.tables import read

STEPS = 256
COMPONENTS = 4
# Eigenvalues closer than this, relative to the largest, count as equal, and
# smaller ones as zero.
RESOLUTION = 1e-12
# Pivots of one row are stable down to this share of the largest entry.
PIVOT_SHARE = (1 + 17 ** 0.5) / 8


@dataclass(frozen=True)
class Whitening:
    """n different vectors with their exact sums; unit axes as rows, by falling
    variance, with the share of the total variance that each explains; and how
    far the covariance of the whitened fit list is from the identity."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: the positive
    pivots of an LDL^T factorisation with symmetric pivoting."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while size := len(rest):
        column = np.abs(rest[:-1, -1])
        other = int(column.argmax()) if size > 1 else 0
        beside = column.max(initial=0)
        chosen = [size - 1]
        if abs(rest[-1, -1]) < PIVOT_SHARE * beside:
            row = np.abs(rest[other])
            row[other] = 0
            if abs(rest[-1, -1]) * row.max() < PIVOT_SHARE * beside ** 2:
                chosen = [other] if abs(rest[other, other]) >= PIVOT_SHARE * row.max() else [other, size - 1]
        # Rows of the pivot go to the end, where they are cut off.
        for place, k in zip(range(size - len(chosen), size), chosen):
            rest[[k, place]] = rest[[place, k]]
            rest[:, [k, place]] = rest[:, [place, k]]
        left = size - len(chosen)
        pivot, side = rest[left:, left:], rest[:left, left:]
        # The determinant of a pair is negative, so it has one eigenvalue of each sign.
        above += int(pivot[0, 0] > 0) if len(chosen) == 1 else 1
        if side.any():
            rest[:left, :left] -= side @ np.linalg.solve(pivot, side.T)
        rest = rest[:left, :left]
    return above


def refined(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near `shift` and its unit vector, orthogonal to those found."""
    def solved(shift: float, vector: np.ndarray) -> np.ndarray:
        # A shift that is an eigenvalue to the last digit is moved by that digit.
        for moved in (shift, shift + 4 * np.finfo(float).eps * scale):
            try:
                out = np.linalg.solve(matrix - moved * np.eye(len(matrix)), vector)
            except np.linalg.LinAlgError:
                continue
            if np.isfinite(out).all():
                break
        out = out / np.linalg.norm(out)
        out = out - found.T @ (found @ out)
        return out / np.linalg.norm(out)

    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    for _ in range(3):
        vector = solved(shift, vector)
    value, error = vector @ matrix @ vector, np.inf
    while (now := np.linalg.norm(matrix @ vector - value * vector)) < error / 2 and now > 0:
        error, best = now, (value, vector)
        vector = solved(value, vector)
        value = vector @ matrix @ vector
    return best if now >= error else (value, vector)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a covariance, falling, and their unit
    vectors as rows; fewer if the others are zero."""
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    near = RESOLUTION * scale
    values, vectors = [], np.zeros((0, len(matrix)))
    positive = eigenvalues_above(matrix, near)
    while len(values) < min(count, positive):
        wanted = len(values) + 1
        low, above_low, high, above_high = near, positive, scale * (1 + RESOLUTION), 0
        while True:
            middle = (low + high) / 2
            if above_low == wanted == above_high + 1 or high - low <= near:
                value, vector = refined(matrix, middle, vectors, scale)
                if eigenvalues_above(matrix, value - near) >= wanted > eigenvalues_above(matrix, value + near):
                    break
                if high - low <= near / 4:
                    raise ArithmeticError(f"eigenvalue {wanted} can't be told from its neighbours")
            above = eigenvalues_above(matrix, middle)
            if above >= wanted:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def whole_numbers(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have `length` finite entries, and those as rows of whole
    steps, held at the ends of the 64-bit range."""
    fits = vectors.is_valid().to_numpy(zero_copy_only=False) & (vectors.value_lengths().fill_null(-1).to_numpy() == length)
    entries = vectors.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
    finite = np.isfinite(entries).all(axis=1)
    fits[fits] = finite
    with np.errstate(over="ignore"):
        steps = np.floor(entries[finite] * STEPS)
    end = 2.0 ** 63
    whole = np.where(steps < end, np.maximum(steps, -end), 0).astype(np.int64)
    whole[steps >= end] = np.iinfo(np.int64).max
    return fits, whole


def list_array(rows: np.ndarray, fits: np.ndarray) -> pa.Array:
    """Rows as lists at the places that fit, null at the others."""
    ends = np.concatenate([[0], np.cumsum(fits * rows.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()), mask=pa.array(~fits))


def summed(fit: DataFrame, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Sum of the outer products of the centred fit list, seen along `axes`."""
    length, size = len(centre), len(axes)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = (batch["steps"].flatten().to_numpy().reshape(-1, length) - centre) @ axes.T
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "total"])

    cells = fit.mapInArrow(products, "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    out = np.zeros(size * size)
    for row in cells:
        out[row["cell"]] = row["total"]
    return out.reshape(size, size)


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learns the leading axes of the different vectors of `df`.

    Vectors that are null, hold null or non-finite entries, or have another
    length than most take no part. Axes without variance are left out; an empty
    table has none. Only sums and one covariance matrix reach the driver.
    """
    lengths = df.groupBy(F.size(vector).alias("length")).count().where("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0

    @F.arrow_udf("array<bigint>")
    def steps(vectors: pa.Array) -> pa.Array:
        fits, rows = whole_numbers(vectors, length)
        return list_array(rows, fits)

    fit = stored(df.select(steps(vector).alias("steps")).where("steps is not null").distinct(), "whitening/fit")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The sums are made of whole numbers of any size, and travel as text.
        n, total = 0, np.zeros(length, object)
        for batch in batches:
            rows = batch["steps"].flatten().to_numpy().reshape(-1, length)
            safe = not len(rows) or max(int(rows.max()), -int(rows.min())) < 2 ** 62 // len(rows)
            n, total = n + len(rows), total + rows.sum(axis=0, dtype=None if safe else object).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *range(length)], pa.int32()), pa.array([str(x) for x in (n, *total)])], ["place", "total"])

    totals = (fit.mapInArrow(sums, "place int, total string").groupBy("place")
              .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()) if length else []
    exact = {row["place"]: int(row["total"]) for row in totals}
    n, totals = exact.get(-1, 0), [exact.get(k, 0) for k in range(length)]
    if not n:
        return Whitening(0, totals, np.zeros((0, length)), np.zeros(0), np.zeros(0), 0.0)
    centre = np.array([total / n for total in totals])
    covariance = summed(fit, centre, np.eye(length)) / n
    variances, axes = leading_eigenpairs(covariance, components)
    own = summed(fit, centre, axes / np.sqrt(variances)[:, None]) / n - np.eye(len(axes)) if len(axes) else np.zeros((1, 1))
    return Whitening(n, totals, axes, variances, variances / np.trace(covariance) if len(axes) else variances, float(np.abs(own).max()))


def whiten(df: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Adds `whitened`, the vector's coordinates on the axes, each of variance 1
    over the fit list, and `deviation`, the exact sum of (n * x - sums)^2.

    Both are null for vectors that can't take part; `deviation` also beyond 38
    digits. Input columns of these names are replaced.
    """
    length = len(model.sums)
    scaled = model.axes / np.sqrt(model.variances)[:, None]
    centre = np.array([total / max(model.n, 1) for total in model.sums])
    reach = max(map(abs, model.sums), default=0)

    @F.arrow_udf("struct<whitened: array<double>, deviation: string>")
    def coordinates(vectors: pa.Array) -> pa.Array:
        fits, rows = whole_numbers(vectors, length)
        largest = model.n * max(int(rows.max(initial=0)), -int(rows.min(initial=0))) + reach
        exact = np.int64 if largest ** 2 * length < 2 ** 63 else object
        apart = rows.astype(exact) * model.n - np.array(model.sums, exact)
        deviation = np.full(len(vectors), None, object)
        deviation[fits] = [str(x) for x in (apart * apart).sum(axis=1)]
        return pa.StructArray.from_arrays([list_array((rows - centre) @ scaled.T, fits), pa.array(deviation, pa.string())], ["whitened", "deviation"])

    out = replace_columns(df, __whitened=coordinates(df[vector]) if length and model.n else F.lit(None).cast("struct<whitened: array<double>, deviation: string>"))
    return replace_columns(out, whitened=F.col("__whitened.whitened"), deviation=F.expr("try_cast(__whitened.deviation as decimal(38,0))")).drop("__whitened")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every embedding on the four leading axes, one row each,
    with the quality of the fit. A deviation too large for a long is null there
    and whole in exact_deviation."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (whiten(vectors, model).where("whitened is not null")
            .select("vec_id", F.col("deviation").alias("exact_deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
                    F.expr("try_cast(exact_deviation as bigint)").alias("deviation"), "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error"), "exact_deviation"))
