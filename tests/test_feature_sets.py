"""Classifiers on word vectors and on term counts, against plain dense versions."""
from math import log

import numpy as np
import pytest

from spamsift.functions import text
from spamsift.operators import naive_bayes


def shares(spam, labels):
    spam, labels = np.array(spam, dtype=bool), np.array(labels) == 1.0
    return pytest.approx((len(labels), (spam == labels).mean(), spam[labels].mean(), spam[~labels].mean()))


def test_variances_far_from_zero(spark):
    values = np.random.default_rng(1).normal(size=(400, 3)) + 1e6
    rows = spark.createDataFrame([(float(k % 2), v.tolist()) for k, v in enumerate(values)], "label double, features array<double>")
    for r in naive_bayes.gaussian_fit(rows).collect():
        assert r.variance == pytest.approx(values[int(r.label)::2].var(axis=0), rel=1e-6)
        assert r["mean"] == pytest.approx(values[int(r.label)::2].mean(axis=0), rel=1e-12)
