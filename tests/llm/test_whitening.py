"""Whitened vectors against a full eigendecomposition. All vectors are made up."""

import numpy as np
import pytest

from spamsift.llm import whitening


@pytest.mark.parametrize("kind", ["plain", "equal", "line", "tiny", "still"])
@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_leading_eigenpairs(size, kind):
    draw = np.random.default_rng(size)
    rows = draw.normal(size=(3 * size + 2, size)) * np.linspace(3, 1, size)
    rows = {"plain": rows, "equal": np.vstack([np.eye(size), -np.eye(size)]), "line": draw.normal(size=(9, 1)) * rows[:1],
            "tiny": rows * 1e-9, "still": np.ones((3, size))}[kind]
    apart = rows - rows.mean(axis=0)
    matrix = apart.T @ apart / len(rows)
    true = np.linalg.eigvalsh(matrix)[::-1]
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    assert len(values) == min(4, (true > 1e-10 * true[0]).sum() if kind != "still" else 0)
    assert np.allclose(values, true[:len(values)], rtol=1e-9)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-8)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-10 * true[0])
    for shift in (true[0] * 1.1, true[0] * 0.37, true[-1] - true[0]):
        assert whitening.eigenvalues_above(matrix, shift) == (true > shift).sum()


def test_whitened_vectors(spark):
    draw = np.random.default_rng(4)
    rows = [(k, v.tolist()) for k, v in enumerate(draw.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 1] + 10)]
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, [1.0] * 5), (405, [])]
    copies = [(500 + k, rows[0][1]) for k in range(200)] + [rows[1]]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd + copies], "vec_id int, embedding array<double>, whitened string")
    model = whitening.fit_whitening(df)
    found = whitening.whiten(df, model).collect()
    steps = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    apart = steps - steps.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / 300)
    assert model.n == 300 and model.sums == steps.sum(axis=0).tolist() and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[:1:-1] / values.sum())
    fit = [r for r in found if r["whitened"] is not None]
    assert len(found) == len(rows + odd + copies) and {r["vec_id"] for r in found if r["whitened"] is None} == set(range(400, 406))
    at = [r["vec_id"] if r["vec_id"] < 300 else 0 for r in fit]
    true = apart[at] @ vectors[:, :1:-1] / np.sqrt(values[:1:-1])
    assert np.allclose(np.abs([r["whitened"] for r in fit]), np.abs(true))
    assert [int(r["deviation"]) for r in fit] == ((300 * steps[at] - steps.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_huge_entries_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1e300, 1.0]), (2, [-1e300, 2.0]), (3, [1e15, 3.0])], "vec_id int, embedding array<double>")
    model = whitening.fit_whitening(df)
    top, low = 2 ** 63 - 1, -2 ** 63
    assert model.sums == [top + low + 256 * 10 ** 15, 256 * 6]
    assert all(len(r["whitened"]) == len(model.axes) for r in whitening.whiten(df, model).collect())
    empty = df.where("vec_id > 3")
    assert whitening.whiten(empty, whitening.fit_whitening(empty)).collect() == []
    alike = spark.createDataFrame([(1, [1.0, 1.0]), (2, [1.0, 1.0])], "vec_id int, embedding array<float>")
    assert [r["whitened"] for r in whitening.whiten(alike, whitening.fit_whitening(alike)).collect()] == [[], []]
