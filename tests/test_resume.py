"""Learners that stop after some batches and go on later."""

import tempfile

import numpy as np
import pytest

from spamsift.plans import stream_jobs
from spamsift.streaming.store import read_or_empty


def test_stream_centres_count_every_record(spark, mid):
    """Counts go on from the stored ones, and triggers of any size end at the same."""
    stored = spark.read.parquet(f"{mid}/model_weights.parquet").where("model = 'kmeans' and component = 'count' and batch_size = 500")
    before = sum(r.weights[0] for r in stored.collect())
    after = stream_jobs.stream_kmeans(spark, mid).collect()
    assert len(after) == 2 and sum(r["count"] for r in after) > before
    again = stream_jobs.stream_kmeans(spark, mid, max_files_per_trigger=1).collect()
    assert sorted(r["count"] for r in after) == sorted(r["count"] for r in again)


def test_unreadable_state_is_no_empty_state(spark):
    folder = tempfile.mkdtemp(prefix="state-")
    assert read_or_empty(spark, f"{folder}/none", "a int").count() == 0
    with open(f"{folder}/part-0.parquet", "w") as broken:
        broken.write("not a table")
    with pytest.raises(Exception):
        read_or_empty(spark, folder, "a int").count()
