"""Lines whose deliveries differ: the earliest one decides, in tables and in
totals, in whatever order the files are read. All envelope lines are made up."""

import os
from datetime import datetime, timedelta, timezone
from itertools import permutations

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spamsift.plans import stream_jobs
from spamsift.sources import envelopes
from spamsift.streaming import deliveries, landing

T0 = datetime(2026, 3, 10, tzinfo=timezone.utc)


def envelope(*labels):
    return "{" + ",".join(f'"{k}":{{"s":"x","t":"win cash now","l":"{label}"}}' for k, label in enumerate(labels)) + "}"


FILES = [
    [(1, "test", 7300, envelope("ham", "ham")), (2, "test", 50, envelope("spam"))],
    [(1, "test", 100, envelope("spam", "ham", "spam")), (3, "train", 60, "not json")],
    [(1, "train", 3700, envelope("ham")), (2, "test", 50, envelope("ham")), (3, "train", 90, envelope("ham"))],
]
ORDERS = [(order, 1) for order in permutations(range(3))][1::3] + [((0, 1, 2), None)]


@pytest.fixture(params=ORDERS, ids=str)
def feed(request, spark, small, tmp_path):
    order, files_per_trigger = request.param
    for table in ("message_lines", "live_lines"):
        os.makedirs(tmp_path / f"{table}.parquet")
        for turn, k in enumerate(order):
            ids, streams, seconds, values = zip(*FILES[k])
            path = tmp_path / f"{table}.parquet" / f"part-{k}.parquet"
            pq.write_table(pa.table({
                "line_id": pa.array(ids, pa.int64()), "stream": streams, "value": values,
                "received_at": pa.array([T0 + timedelta(seconds=s) for s in seconds], pa.timestamp("us", tz="UTC"))}), path)
            os.utime(path, (T0.timestamp() + turn,) * 2)
    for name in ("word_vectors", "model_weights"):
        os.symlink(os.path.join(small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path), files_per_trigger


def test_the_earliest_delivery_counts_in_any_order(spark, feed):
    folder, files = feed
    records = stream_jobs.ingest_message_stream(spark, folder, max_files_per_trigger=files).collect()
    # Line 2 came twice at once: the text that sorts first counts.
    assert sorted((r.line_id, r.stream, r.pos, r.feature2) for r in records) == [
        (1, "test", 0, "spam"), (1, "test", 1, "ham"), (1, "test", 2, "spam"), (2, "test", 0, "ham")]
    counts = stream_jobs.stream_label_counts(spark, folder, max_files_per_trigger=files).collect()
    assert {(r.stream, r.label, r.records, r.lines) for r in counts} == {("test", "spam", 2, 1), ("test", "ham", 2, 2)}
    shares = stream_jobs.stream_spam_share_by_hour(spark, folder, max_files_per_trigger=files).collect()
    assert [(r.stream, r.records, r.spam) for r in shares] == [("test", 4, 2)]
    hours = stream_jobs.stream_hourly_accuracy(spark, folder, max_files_per_trigger=files).collect()
    assert len(hours) == 4 and all((r.envelopes, r.n) == (2, 4) for r in hours)


def test_equal_times_and_texts_are_decided_by_stream(spark):
    rows = [(1, "train", T0, "{}"), (1, "test", T0, "{}"), (2, "b", T0, None), (2, "a", T0, "{}")]
    for some in (rows, rows[::-1]):
        kept = envelopes.dedupe_lines(spark.createDataFrame(some, envelopes.LINE_SCHEMA).coalesce(1)).collect()
        assert {(r.line_id, r.stream, r.value) for r in kept} == {(1, "test", "{}"), (2, "b", None)}


def test_long_lines_reach_python_in_small_batches(spark):
    # Made-up lines of 1 MB each: a batch ends by its size long before its number of rows.
    before = spark.conf.get(deliveries.BYTES_KEY)
    lines = spark.range(0, 24, 1, 1).select("id", F.repeat(F.lit("x"), 1024 ** 2).alias("value"))
    with deliveries.keyed_state(spark):
        sizes = lines.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n int").collect()
    assert sum(r.n for r in sizes) == 24 and max(r.n for r in sizes) <= 5
    assert spark.conf.get(deliveries.BYTES_KEY) == before


def test_state_and_handlers_share_their_python_workers(spark, tmp_path, monkeypatch):
    class Pool(deliveries.EarliestDelivery):
        def handleInputRows(self, key, rows, timerValues):
            yield deliveries.CHANGE(key[0], 0, f"pool {os.getppid()}", "test", 1, 0)

    def handle(new_lines, accepted, epoch):
        spark.range(1).mapInPandas(lambda batches: (pd.DataFrame({"pool": [f"pool {os.getppid()}"]}) for _ in batches),
                                   "pool string").write.parquet(f"{tmp_path}/pool")

    monkeypatch.setattr(deliveries, "EarliestDelivery", Pool)
    spark.createDataFrame([(1, "test", T0, "{}")], envelopes.LINE_SCHEMA).write.parquet(f"{tmp_path}/lines")
    landed = landing.run_stream(spark, landing.read_line_stream(spark, f"{tmp_path}/lines"), f"{tmp_path}/out", [handle])
    assert [r.value for r in landed.quarantine.read().collect()] == [r.pool for r in spark.read.parquet(f"{tmp_path}/pool").collect()]
