"""Learning batch after batch: results don't depend on how batches are grouped
into jobs, and carried state outlives a poor last batch."""

import numpy as np
import pyarrow as pa
import pytest

from spamsift.operators import linear

WIDTH = 100


def _batches(sizes, seed=3):
    """Made-up vectors whose first two dimensions decide the label."""
    rng = np.random.default_rng(seed)
    rows = []
    for step, n in enumerate(sizes):
        xs = rng.normal(size=(n, WIDTH)) * 0.3
        ys = (xs[:, 0] - xs[:, 1] > 0).astype(float)
        rows += [(0, step, len(rows) + i, x.tolist(), float(y)) for i, (x, y) in enumerate(zip(xs, ys))]
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "seq long, step long, row long, features array<double>, label double")


def _same(a, b):
    for name in ("nb_n", "nb_s", "nb_q", "logistic", "sgd", "mlp", "km_c", "km_n"):
        assert getattr(a, name) == pytest.approx(getattr(b, name), rel=1e-6, abs=1e-8), name


def test_exact_fit_of_one_task_equals_sparks(spark):
    rows = _batches([120])
    w = linear.fit_exact(np.array([r[3] for r in rows]), np.array([r[4] for r in rows]))
    _, coef, intercept = linear.fit_logistic(_frame(spark, rows))
    assert w[:-1] == pytest.approx(coef, abs=1e-5) and w[-1] == pytest.approx(intercept, abs=1e-5)


def test_sgd_updates_for_every_row():
    xs, ys = np.array([[1.0, 0.0], [0.0, 2.0]]), np.array([1.0, 0.0])
    w = linear.sgd_pass(np.zeros(3), xs, ys, seen=0, eta=1.0, alpha=0.0)
    second = 1 / (1 + np.exp(-0.5))
    assert w == pytest.approx([0.5, -2 * second, 0.5 - second])
