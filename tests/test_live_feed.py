"""Jobs over the live feed, where an earlier delivery can be read after a later
one: the result is the same for one file per trigger and for all files at once."""

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spamsift.plans import stream_jobs

T0 = datetime(2026, 3, 10, tzinfo=timezone.utc)

# Envelope lines below are made up for the test: (line_id, stream, seconds after T0, value).
MIXED = '{"a":{"s":"x","t":"win cash","l":"spam"},"b":{"s":"y","t":"see you at noon","l":"ham"},"c":{"s":"z","t":"WIN cash","l":null}}'
SHORT = '{"a":{"s":"x","t":"free prize"},"b":{"s":"only subject"},"c":"text","d":{"s":"x","t":null,"l":"ham"},"e":{"s":"x","t":"noon","l":"ham"}}'
FILES = [
    [(1, "test", 3700, MIXED), (3, "train", 7200, "not json")],
    [(1, "test", 100, MIXED), (2, "train", 3600, SHORT)],
    [(2, "train", 9000, SHORT)],
]


@pytest.fixture
def feed(spark, small, tmp_path):
    os.makedirs(tmp_path / "live_lines.parquet")
    for i, rows in enumerate(FILES):
        ids, streams, seconds, values = zip(*rows)
        path = tmp_path / "live_lines.parquet" / f"part-{i}.parquet"
        pq.write_table(pa.table({
            "line_id": pa.array(ids, pa.int64()), "stream": streams, "value": values,
            "received_at": pa.array([T0 + timedelta(seconds=s) for s in seconds], pa.timestamp("us", tz="UTC"))}), path)
        os.utime(path, (T0.timestamp() + i,) * 2)
    for name in ("word_vectors", "model_weights"):
        os.symlink(os.path.join(small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("files_per_trigger", [1, None])
def test_spam_share_counts_each_line_in_its_first_hour(spark, feed, files_per_trigger):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off the UTC hours
    try:
        out = stream_jobs.stream_spam_share_by_hour(spark, feed, max_files_per_trigger=files_per_trigger)
        got = {(r.stream, r.second, r.records, r.spam, r.spam_share)
               for r in out.selectExpr("*", "unix_seconds(hour_start) AS second").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    start = int(T0.timestamp())
    assert got == {("test", start, 2, 1, 0.5), ("train", start + 3600, 1, 0, 0.0)}


@pytest.mark.parametrize("files_per_trigger", [1, None])
def test_every_message_with_a_text_is_classified_once(spark, feed, files_per_trigger):
    rows = stream_jobs.classify_incoming_messages(spark, feed, max_files_per_trigger=files_per_trigger).collect()
    assert sorted((r.line_id, r.pos) for r in rows) == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 4)]
    by_place = {(r.line_id, r.pos): r for r in rows}
    assert by_place[1, 0].p_spam == by_place[1, 2].p_spam
    assert all(r.is_spam == (r.p_spam > 0.5) for r in rows)


def test_report_per_envelope_agrees_with_its_accuracy(spark, small):
    report = stream_jobs.stream_classification_report(spark, small).collect()
    accuracy = {r.line_id: r for r in stream_jobs.evaluate_on_stream(spark, small).where("model = 'logistic'").collect()}
    assert {r.line_id for r in report} == set(accuracy) and len(report) == 5 * len(accuracy)
    for r in report:
        if r.row == "accuracy":
            assert r.f1 == pytest.approx(accuracy[r.line_id].accuracy) and r.support == accuracy[r.line_id].n
