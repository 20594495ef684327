"""Dense-vector arithmetic on `array<double>` columns.

Model parameters enter as literal arrays, so scoring is a per-row column
expression with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 100


def doubles(col: Column) -> Column:
    return F.transform(col, lambda v: v.cast("double"))


def literal(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def total(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def dot(x: Column, weights: Sequence[float] | Column) -> Column:
    w = weights if isinstance(weights, Column) else literal(weights)
    return total(F.zip_with(x, w, lambda a, b: a * b))


def squared_distance(x: Column, centre: Sequence[float] | Column) -> Column:
    c = centre if isinstance(centre, Column) else literal(centre)
    return total(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def is_clean(features: Column, width: int = WIDTH) -> Column:
    """Non-null, exactly `width` values, none NaN."""
    return (features.isNotNull() & (F.size(features) == width)
            & ~F.exists(features, lambda v: F.isnan(v)))


def vector_sum(arr: Column) -> Column:
    """Element-wise sum of an array column within each group.

    Spark ML's Summarizer adds dense vectors in the JVM with map-side
    partial aggregation; one buffer per group instead of one generated
    aggregate per dimension keeps planning and code generation cheap.
    Read the result back with `as_array`.
    """
    return Summarizer.sum(array_to_vector(arr))


def as_array(vec: Column) -> Column:
    return vector_to_array(vec)


def zeros(width: int = WIDTH) -> Column:
    return F.array_repeat(F.lit(0.0), width)
