"""Saved models are found again and predict as before; all penalties are fitted
as one fit at a time would."""

import os

import numpy as np
import pytest

from spamsift.functions.vectors import WIDTH
from spamsift.operators import features
from spamsift.operators import stored_models as sm


def made_up_rows(n, seed=3):
    draw = np.random.default_rng(seed)
    xs = draw.normal(size=(n, WIDTH))
    return xs, (xs[:, 0] + draw.normal(size=n) > 0).astype(float)


def test_texts_are_embedded_and_judged_by_one_worker(spark, small, capsys, monkeypatch):
    models = sm.load_all(spark.read.parquet(os.path.join(small, "model_weights.parquet")), 500)
    vocab = spark.read.parquet(os.path.join(small, "word_vectors.parquet"))
    words = [r.word for r in vocab.orderBy("word").limit(60).collect()]
    texts = spark.createDataFrame([(60, None), *((k, words[k:k + k % 7] + ["unheard"] * (k % 3)) for k in range(60))],
                                  "k int, filtered_words array<string>")
    found = sm.predictions_of_words(texts, vocab, models, ["k"], ["k"])
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    embedded = features.embed(texts, vocab, ["k"]).withColumnRenamed("vector", "features")
    expected = sorted(sm.predictions_long(embedded, models, ["k"]).collect())
    assert len(expected) == 4 * 61 and sorted(found.collect()) == expected
    monkeypatch.setattr(features, "HELD_BYTES", 0)
    assert sorted(sm.predictions_of_words(texts, vocab, models, ["k"], ["k"]).collect()) == expected
