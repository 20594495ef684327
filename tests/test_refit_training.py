"""Trainers that refit word vectors on every envelope, checked against batch
counts over the same feed: one row per envelope and classifier, n equal to
the envelope's accepted training records, and n_correct between 0 and n
(null only where the envelope's words never reach the minimum count)."""

import numpy as np
from pyspark.sql import functions as F

from spamsift.operators import word_vectors
from spamsift.plans import embedding_jobs


def test_vectors_of_one_envelope_tell_topics_apart():
    # Made-up word lists of two topics that never meet.
    rng = np.random.default_rng(3)
    topics = [[f"{name}{i}" for i in range(8)] for name in ("sun", "tax")]
    texts = [list(rng.choice(topics[i % 2], 12)) for i in range(600)] + [["rare"] * 4]
    found = word_vectors.fit_sentences(texts)
    assert set(found) == {w for topic in topics for w in topic}
    unit = {w: v / np.linalg.norm(v) for w, v in found.items()}
    assert unit["sun0"] @ unit["sun1"] > 0.5 + unit["sun0"] @ unit["tax1"]
    assert word_vectors.fit_sentences([["once"]]) == {}
    assert list(word_vectors.fit_sentences([["alone"] * 6])) == ["alone"]


def test_jobs_do_not_grow_with_the_envelopes(spark, tmp_path):
    def jobs(envelopes: int) -> int:
        # Made-up envelopes of one text each.
        recs = spark.createDataFrame([(i, p, "cheap pills today " * 3, float(p)) for i in range(envelopes) for p in (0, 1)],
                                     "trigger bigint, pos int, feature1 string, label double")
        steps = recs.select("trigger", F.col("trigger").alias("step")).distinct()
        trainer = embedding_jobs.RefitTrainer(spark, str(tmp_path / str(envelopes)), fresh=True, anchor=True)
        group = f"refit-{envelopes}"
        spark.sparkContext.setJobGroup(group, group)
        rows = trainer.train(recs, steps, trainer.new_models(), 0, step_key="trigger")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(rows) == 4 * envelopes and all(r[2] == 2 and r[3] is not None for r in rows)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    assert jobs(30) <= jobs(3) + 2
