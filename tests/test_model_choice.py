"""Jobs that help to choose and to understand classifiers, against plain versions."""

from collections import Counter

import numpy as np
import pytest

from spamsift.functions import text
from spamsift.operators import stored_models as sm
from spamsift.plans import scoring_jobs
from spamsift.sources import tables


def test_no_threshold_without_spam(spark, small, tmp_path):
    columns = "msg_id long, batch_id long, pos int, feature0 string, feature1 string, feature2 string"
    spark.createDataFrame([(1, 0, 0, "re", "lunch", "ham")], columns).write.parquet(str(tmp_path / "messages.parquet"))
    for table in ("word_vectors", "model_weights"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{small}/{table}.parquet")
    assert scoring_jobs.choose_spam_threshold(spark, str(tmp_path)).isEmpty()


def test_words_that_explain_a_verdict(spark, mid):
    model = sm.load(scoring_jobs.weights(spark, mid), "logistic", 500)
    coef = np.array(model.vec("coef"))
    pull = {r.word: float(coef @ np.array(r.vector, dtype=float)) for r in tables.read(spark, mid, "word_vectors").collect()}
    expected = {}
    for r in tables.messages(spark, mid, "feature1", "feature2").where("feature1 is not null").select(
            "msg_id", "feature2", text.filtered_tokens("feature1").alias("words")).collect():
        told = {w: n * pull.get(w, 0.0) / len(r.words) for w, n in Counter(r.words).items()}
        margin = sum(told.values()) + model.scalar("intercept")
        if margin > 0:
            top = sorted((-c, w) for w, c in told.items() if c > 0)[:3]
            expected |= {(r.msg_id, k): (w, r.words.count(w), pytest.approx(-c), pytest.approx(margin), r.feature2) for k, (c, w) in enumerate(top, 1)}
    got = scoring_jobs.explain_spam_verdicts(spark, mid).collect()
    assert len(got) == len(expected) > 100
    assert {(r.msg_id, r.rank): tuple(r)[2:] for r in got} == expected
