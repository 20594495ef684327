import pytest
from pyspark.sql import functions as F

from spamsift.operators import metrics

# label, prediction, rows for two batches
CELLS = [(0, 0.0, 0.0, 3), (0, 0.0, 1.0, 1), (0, 1.0, 0.0, 2), (0, 1.0, 1.0, 2), (1, 1.0, 1.0, 2)]


def _preds(spark):
    rows = [(b, l, p) for b, l, p, n in CELLS for _ in range(n)]
    return spark.createDataFrame(rows, "batch_id long, label double, prediction double").withColumn("model", F.lit("m"))


def test_accuracy_mean_and_running(spark):
    acc = metrics.accuracy(_preds(spark), ["batch_id", "model"])
    assert sorted((r.batch_id, r.accuracy) for r in acc.collect()) == [(0, 0.625), (1, 1.0)]
    mp = metrics.mean_and_pooled(acc, ["model"]).first()
    assert mp.mean_accuracy_pct == pytest.approx(81.25) and mp.pooled_accuracy_pct == pytest.approx(70.0)
    run = sorted((r.batch_id, r.accuracy_sum, r.batches, r.running_mean_pct)
                 for r in metrics.running_accuracy(acc).collect())
    assert run[0] == (0, 0.625, 1, 62.5)
    assert run[1][1] == pytest.approx(1.625) and run[1][3] == pytest.approx(81.25)


def test_confusion_keeps_zero_cells(spark):
    cells = {(r.batch_id, r.label, r.prediction): r.n for r in metrics.confusion(_preds(spark), ["batch_id"]).collect()}
    assert cells[(1, 0.0, 0.0)] == 0 and cells[(1, 1.0, 1.0)] == 2 and len(cells) == 8


def test_class_report(spark):
    rep = {r.row: r for r in metrics.class_report(metrics.confusion(_preds(spark), [])).collect()}
    assert rep["0"].precision == pytest.approx(0.6) and rep["0"].recall == pytest.approx(0.75)
    assert rep["1"].f1 == pytest.approx(0.727273, abs=1e-6) and rep["1"].support == 6
    assert rep["macro avg"].f1 == pytest.approx(0.696970, abs=1e-6)
    assert rep["weighted avg"].f1 == pytest.approx(0.703030, abs=1e-6)
    assert rep["accuracy"].f1 == pytest.approx(0.7) and rep["accuracy"].precision is None


def test_zero_over_zero_is_zero(spark):
    preds = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0)], "label double, prediction double")
    rep = {r.row: r for r in metrics.class_report(metrics.confusion(preds, [])).collect()}
    assert rep["1"].precision == 0.0 and rep["1"].f1 == 0.0


def test_auc_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows = [(float(rnd.random() < 0.4), round(rnd.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "label double, score double").withColumn("model", F.lit("m"))
    got = metrics.auc(df, ["model"]).first().auc
    pos = [s for l, s in rows if l == 1.0]
    neg = [s for l, s in rows if l == 0.0]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(want)


def test_thresholds(spark):
    df = spark.createDataFrame([(1.0, 0.95), (0.0, 0.55), (1.0, 0.15), (0.0, 0.05)], "label double, p double")
    rows = {r.threshold: r for r in metrics.threshold_counts(df, "p").collect()}
    assert (rows[0.1].tp, rows[0.1].fp, rows[0.1].fn, rows[0.1].tn) == (2, 1, 0, 1)
    assert (rows[0.9].tp, rows[0.9].fp, rows[0.9].precision) == (1, 0, 1.0)
