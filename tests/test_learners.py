import numpy as np
import pytest
from pyspark.sql import functions as F

from spamsift.operators import clustering, linear, naive_bayes, projection

# The four-row learner fixture: features, label.
ROWS = [(0, [0.0, 1.0], 0.0), (1, [2.0, 3.0], 0.0), (2, [4.0, -1.0], 1.0), (3, [8.0, -3.0], 1.0)]


def _rows(spark, rows=ROWS):
    return spark.createDataFrame(rows, "row_id long, features array<double>, label double")


def test_gaussian_nb_moments(spark):
    out = {r.label: r for r in naive_bayes.gaussian_fit(_rows(spark)).collect()}
    assert out[0.0].prior == 0.5 and out[0.0].mean == [1.0, 2.0]
    assert out[1.0].mean == [6.0, -2.0]
    assert out[0.0].variance == pytest.approx([1 + 8.75e-9, 1 + 8.75e-9], rel=1e-12)
    assert out[1.0].variance == pytest.approx([4 + 8.75e-9, 1 + 8.75e-9], rel=1e-12)


def test_incremental_nb_equals_full_fit(spark):
    rows = _rows(spark).withColumn("batch_id", (F.col("row_id") % 2).cast("long"))
    sums = naive_bayes.class_sums(rows, ["batch_id", "label"])
    last = naive_bayes.finish(naive_bayes.cumulative_by_batch(sums), ["batch_id", "label"]).where("batch_id = 1")
    full = {r.label: r for r in naive_bayes.gaussian_fit(_rows(spark)).collect()}
    for r in last.collect():
        assert r.mean == pytest.approx(full[r.label].mean)
        assert r.variance == pytest.approx([v - 8.75e-9 for v in full[r.label].variance])


def test_sgd_first_step(spark):
    stats = linear.gradient_step_stats(_rows(spark), [0.0, 0.0], 0.0, width=2)
    assert stats[0] == 4 and stats[1] == pytest.approx([-5.0, 4.0]) and stats[2] == pytest.approx(0.0)
    w, b = linear.sgd_update([0.0, 0.0], 0.0, stats)
    assert w == pytest.approx([0.125, -0.1]) and b == pytest.approx(0.0)


def test_logistic_fit_matches_newton(spark):
    n, coef, b = linear.fit_logistic(_rows(spark))
    assert coef == pytest.approx([0.613812, -0.604941], abs=1e-5) and b == pytest.approx(-1.617325, abs=1e-5)
    fits = linear.newton_logistic(_rows(spark).withColumn("k", F.lit(1)), "k", width=2).first()
    assert fits.coefficients == pytest.approx(coef, abs=1e-6) and fits.intercept == pytest.approx(b, abs=1e-6)


def test_small_groups_are_fitted_in_tasks_and_large_ones_spread(spark, monkeypatch):
    rows = _rows(spark).withColumn("k", F.explode(F.array(F.lit(1), F.lit(2)))).where("k = 1 or row_id > 0")
    spread = {r.k: r for r in linear.newton_logistic(rows, "k", width=2).collect()}
    calls, newton = [], linear.newton_logistic
    monkeypatch.setattr(linear, "newton_logistic", lambda data, *a, **b: calls.append(data.count()) or newton(data, *a, **b))
    for most, large in ((4, []), (3, [4])):
        monkeypatch.setattr(linear, "TASK_ROWS", most)
        calls.clear()
        fits = linear.fit_groups(rows, "k", width=2).collect()
        assert calls == large and {r.k: r.n for r in fits} == {1: 4, 2: 3}
        for r in fits:
            assert [*r.coefficients, r.intercept] == pytest.approx([*spread[r.k].coefficients, spread[r.k].intercept], abs=1e-8)


def test_kmeans_batch_updates(spark):
    centres, counts, assigned = clustering.batch_update(_rows(spark), [[0.0, 1.0], [8.0, -3.0]], [0.0, 0.0], width=2)
    assert centres == [[2.0, 1.0], [8.0, -3.0]] and counts == [3.0, 1.0] and assigned == [3, 1]
    nxt = _rows(spark, [(4, [2.0, 5.0], 0.0), (5, [10.0, -1.0], 1.0)])
    centres, counts, _ = clustering.batch_update(nxt, centres, counts, width=2)
    assert centres == [[2.0, 2.0], [9.0, -2.0]] and counts == [4.0, 2.0]


def test_minmax_constant_dimension(spark):
    rows = _rows(spark, [(0, [1.0, 5.0], 0.0), (1, [3.0, 5.0], 0.0)])
    got = sorted(r.scaled for r in projection.minmax_scale(rows, width=2).collect())
    assert got == [[0.0, 0.5], [1.0, 0.5]]


def test_pca_matches_numpy(spark):
    rows = _rows(spark)
    mean, comps, ratios = projection.principal_components(rows, width=2)
    assert ratios == pytest.approx([0.9226, 0.0774], abs=1e-4)
    x = np.array([r[1] for r in ROWS])
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc.T, bias=True))
    lead = vecs[:, np.argmax(vals)]
    lead = lead if lead[np.argmax(np.abs(lead))] > 0 else -lead
    assert comps[0] == pytest.approx(lead.tolist(), abs=1e-9)
    pcs = projection.project(rows, mean, comps).select("pc1").collect()
    assert sum(r.pc1 for r in pcs) == pytest.approx(0.0, abs=1e-9)
