"""Structured Streaming jobs over a small feed that the test builds.

The feed arrives as Parquet files read one file per trigger. It carries a
redelivered line (once within the first run, once after a restart), a line
that is not JSON, an empty envelope, repeated record keys and records of the
wrong width or with a bad label. Each job runs on the first files, stops,
then resumes from its checkpoint once more files land; its final table must
equal the result worked out by hand or by brute force over the whole feed.
"""

import os
import re
import tempfile
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spamsift.functions.text import ENGLISH_STOP_WORDS
from spamsift.plans import ingest_jobs, stream_jobs
from spamsift.streaming.landing import QUARANTINE_SCHEMA
from spamsift.streaming.store import EpochTable

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)

# Envelope lines below are made up for the test: (line_id, stream, seconds after T0, value).
LINE_1 = ('{"a": {"s": "hi", "t": "Win cash prize now", "l": "spam"}, '
          '"b": {"s": "re", "t": "meeting at noon", "l": "ham"}}')
LINE_2 = '{"a": {"s": "x", "t": "free cash", "l": "spam"}}'
FIRST_FILES = [
    [(1, "train", 0, LINE_1), (2, "test", 1, LINE_2), (3, "train", 2, "not json")],
    [(2, "test", 3, LINE_2), (4, "train", 4, "{}"),
     (5, "train", 5, '{"a": {"s": "x", "t": "lunch"}, "a": {"s": "y", "t": "ham", "l": "ham"}}')],
]
LATER_FILES = [
    [(1, "train", 6, LINE_1),
     (6, "train", 7, '{"k": {"s": null, "t": "cash cash win", "l": "spam"}, '
                     '"m": {"s": "z", "t": null, "l": "ham"}, "n": {"s": "q", "t": "call mom", "l": "Spam"}}'),
     (7, "test", 8, '{"k": {"s": "w", "t": "see you at noon, mom", "l": "ham"}}')],
]

ACCEPTED = {
    (1, "train", 0, "hi", "Win cash prize now", "spam"),
    (1, "train", 1, "re", "meeting at noon", "ham"),
    (2, "test", 0, "x", "free cash", "spam"),
    (5, "train", 1, "y", "ham", "ham"),
    (6, "train", 0, None, "cash cash win", "spam"),
    (7, "test", 0, "w", "see you at noon, mom", "ham"),
}
REJECTED = {(3, None, "bad_envelope"), (5, 0, "wrong_width"), (6, 1, "null_text"), (6, 2, "bad_label")}

# Made-up word vectors; "lunch", "mom" and "prize" are left unknown on purpose.
KNOWN_WORDS = ["win", "cash", "meeting", "noon", "free", "ham", "call", "see"]
WIDTH = 100

LINE_ARROW_SCHEMA = pa.schema([("line_id", pa.int64()), ("stream", pa.string()),
                               ("received_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])


def _write_feed(folder, files, start):
    feed = os.path.join(folder, "message_lines.parquet")
    os.makedirs(feed, exist_ok=True)
    for i, rows in enumerate(files, start):
        cols = list(zip(*rows))
        table = pa.table({"line_id": list(cols[0]), "stream": list(cols[1]),
                          "received_at": [T0 + timedelta(seconds=s) for s in cols[2]],
                          "value": list(cols[3])}, schema=LINE_ARROW_SCHEMA)
        path = os.path.join(feed, f"part-{i:05d}.parquet")
        pq.write_table(table, path)
        # The file source takes files oldest first; distinct times fix the trigger order.
        stamp = T0.timestamp() + i
        os.utime(path, (stamp, stamp))


def _vectors():
    rng = np.random.default_rng(7)
    return {w: rng.normal(size=WIDTH).astype(np.float32) for w in KNOWN_WORDS}


@pytest.fixture()
def feed_dir():
    folder = tempfile.mkdtemp(prefix="feed-")
    vectors = _vectors()
    pq.write_table(pa.table({"word": list(vectors), "vector": [v.tolist() for v in vectors.values()]},
                            schema=pa.schema([("word", pa.string()), ("vector", pa.list_(pa.float32()))])),
                   os.path.join(folder, "word_vectors.parquet"))
    _write_feed(folder, FIRST_FILES, 0)
    return folder


def _run_twice(job, spark, folder):
    """Run `job` on the first files, land the later ones, resume, and run
    once more with nothing new; returns the three results and the root."""
    root = tempfile.mkdtemp(prefix="stream-")
    first = job(spark, folder, root=root, max_files_per_trigger=1).collect()
    _write_feed(folder, LATER_FILES, len(FIRST_FILES))
    second = job(spark, folder, root=root, max_files_per_trigger=1).collect()
    third = job(spark, folder, root=root, max_files_per_trigger=1).collect()
    return first, second, third, root


def _replay_last(spark, folder, job, root):
    """Forget that the last micro-batch committed, so a rerun replays it."""
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return job(spark, folder, root=root, max_files_per_trigger=1).collect()


def _records(rows):
    return {(r.line_id, r.stream, r.pos, r.feature0, r.feature1, r.feature2) for r in rows}


def test_ingest_resumes_without_loss_or_repeats(spark, feed_dir):
    first, second, third, root = _run_twice(stream_jobs.ingest_message_stream, spark, feed_dir)
    assert _records(first) == {r for r in ACCEPTED if r[0] in (1, 2, 5)}
    assert len(second) == len(ACCEPTED) and _records(second) == ACCEPTED
    assert _records(third) == ACCEPTED
    quarantine = EpochTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).read().collect()
    assert {(r.line_id, r.pos, r.reason) for r in quarantine} == REJECTED
    assert [r.value for r in quarantine if r.line_id == 3] == ["not json"]
    batch = ingest_jobs.accepted_records(spark, feed_dir).collect()
    assert _records(batch) == ACCEPTED


def test_label_counts_count_each_line_once(spark, feed_dir):
    job = stream_jobs.stream_label_counts
    first, second, third, root = _run_twice(job, spark, feed_dir)
    expected = {("train", "spam"): (2, 2), ("train", "ham"): (2, 2),
                ("test", "spam"): (1, 1), ("test", "ham"): (1, 1)}
    assert {(r.stream, r.label): (r.records, r.lines) for r in first} == {
        ("train", "spam"): (1, 1), ("train", "ham"): (2, 2), ("test", "spam"): (1, 1)}
    for rows in (second, third, _replay_last(spark, feed_dir, job, root)):
        assert {(r.stream, r.label): (r.records, r.lines) for r in rows} == expected


def _brute_force_nb():
    vectors = _vectors()
    stop = set(ENGLISH_STOP_WORDS)
    by_label = {}
    for _, stream, _, _, text, label in ACCEPTED:
        if stream != "train":
            continue
        words = [w for w in re.findall("[a-z0-9_]+", text.lower()) if w not in stop]
        rows = [vectors.get(w, np.zeros(WIDTH, np.float32)).astype(np.float64) for w in words]
        doc = np.mean(rows, axis=0) if rows else np.zeros(WIDTH)
        by_label.setdefault(1.0 if label == "spam" else 0.0, []).append(doc)
    total = sum(len(v) for v in by_label.values())
    return {k: (len(v), len(v) / total, np.mean(v, axis=0), np.var(v, axis=0)) for k, v in by_label.items()}


def test_stream_gaussian_nb_matches_one_fit(spark, feed_dir):
    job = stream_jobs.stream_gaussian_nb
    _, second, third, root = _run_twice(job, spark, feed_dir)
    expected = _brute_force_nb()
    for rows in (second, third, _replay_last(spark, feed_dir, job, root)):
        assert {r.label for r in rows} == set(expected)
        for r in rows:
            n, prior, mean, var = expected[r.label]
            assert r.n == n and r.prior == pytest.approx(prior)
            np.testing.assert_allclose(r.mean, mean, rtol=1e-9, atol=1e-12)
            np.testing.assert_allclose(r.variance, var, rtol=1e-7, atol=1e-12)


def test_unknown_word_rate_per_test_envelope(spark, feed_dir):
    _, second, _, _ = _run_twice(stream_jobs.stream_unknown_word_rate, spark, feed_dir)
    got = {r.line_id: (r.tokens, r.unknown) for r in second}
    # line 2: "free cash"; line 7: "see you at noon, mom" -> see, noon, mom (unknown)
    assert got == {2: (2, 0), 7: (3, 1)}


def test_stream_confusion_agrees_with_envelope_accuracy(spark, small):
    cells = stream_jobs.stream_confusion_matrix(spark, small).collect()
    per_env = [r for r in stream_jobs.evaluate_on_stream(spark, small).collect() if r.model == "logistic"]
    assert per_env
    by_line = {}
    for r in cells:
        by_line.setdefault(r.line_id, {})[(r.label, r.prediction)] = r.n
    assert {r.line_id for r in per_env} == set(by_line)
    for r in per_env:
        got = by_line[r.line_id]
        assert len(got) == 4
        assert sum(got.values()) == r.n
        assert got[(0.0, 0.0)] + got[(1.0, 1.0)] == r.n_correct


def test_reject_rate_per_micro_batch(spark, feed_dir):
    _, second, third, _ = _run_twice(stream_jobs.stream_reject_rate, spark, feed_dir)
    # (micro_batch, stream): deliveries, new lines, accepted, rejected; worked out from the feed.
    expected = {(0, "train"): (2, 2, 2, 1), (0, "test"): (1, 1, 1, 0),
                (1, "train"): (2, 2, 1, 1), (1, "test"): (1, 0, 0, 0),
                (2, "train"): (2, 1, 1, 2), (2, "test"): (1, 1, 1, 0)}
    for rows in (second, third):
        got = {(r.micro_batch, r.stream): (r.deliveries, r.new_lines, r.accepted, r.rejected) for r in rows}
        assert got == expected
    shares = {(r.micro_batch, r.stream): r.reject_share for r in second}
    assert shares[(1, "test")] is None and shares[(2, "train")] == pytest.approx(2 / 3)


def test_stream_running_accuracy_matches_brute_force(spark, small):
    rows = stream_jobs.stream_running_accuracy(spark, small).collect()
    per_env = stream_jobs.evaluate_on_stream(spark, small).collect()
    arrival = {r.line_id: r.first_received_at for r in ingest_jobs.unique_lines(spark, small).collect()}
    assert len(rows) == len(per_env)
    got = {(r.model, r.line_id): r for r in rows}
    for model in {r.model for r in per_env}:
        ordered = sorted((r for r in per_env if r.model == model), key=lambda r: (arrival[r.line_id], r.line_id))
        acc_sum = n = correct = 0
        for k, r in enumerate(ordered, 1):
            acc_sum, n, correct = acc_sum + r.accuracy, n + r.n, correct + r.n_correct
            g = got[(model, r.line_id)]
            assert g.envelopes == k
            assert g.running_mean_pct == pytest.approx(100 * acc_sum / k)
            assert g.pooled_accuracy == pytest.approx(correct / n)
