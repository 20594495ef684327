"""Merging later deliveries into an existing deduplicated-lines table."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from spamsift.plans import ingest_jobs

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
SCHEMA = pa.schema([("line_id", pa.int64()), ("stream", pa.string()),
                    ("received_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])

# Deliveries below are made up for the test: (line_id, stream, seconds after T0, value).
EARLY = [(1, "train", 0, '{"a": {"s": "x", "t": "y", "l": "ham"}}'), (2, "test", 1, None),
         (1, "train", 2, '{"a": {"s": "x", "t": "y", "l": "ham"}}'), (3, "train", 3, "{}")]
LATE = [(2, "test", 4, None), (4, "train", 5, "oops"), (1, "train", 6, '{"a": {"s": "x", "t": "y", "l": "ham"}}'),
        (5, "test", 7, "{}"), (4, "train", 8, "oops")]


def _write(folder, name, rows):
    feed = os.path.join(folder, "message_lines.parquet")
    os.makedirs(feed, exist_ok=True)
    cols = list(zip(*rows))
    pq.write_table(pa.table({"line_id": list(cols[0]), "stream": list(cols[1]),
                             "received_at": [T0 + timedelta(seconds=s) for s in cols[2]],
                             "value": list(cols[3])}, schema=SCHEMA), os.path.join(feed, name))


def _rows(df):
    return sorted(tuple(r) for r in df.select("line_id", "stream", "value", "first_received_at",
                                              "last_received_at", "deliveries").collect())


def test_merge_equals_one_pass(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    _write(folder, "part-0.parquet", EARLY)
    first = ingest_jobs.dedupe_replayed_lines(spark, folder)
    assert {r.line_id: r.deliveries for r in first.collect()} == {1: 2, 2: 1, 3: 1}
    table = first.inputFiles()[0].rsplit("/", 1)[0]
    _write(folder, "part-1.parquet", LATE)
    merged = ingest_jobs.dedupe_replayed_lines(spark, folder, table=table)
    whole = ingest_jobs.dedupe_replayed_lines(spark, folder)
    assert _rows(merged) == _rows(whole)
    got = {r.line_id: (r.deliveries, r.value) for r in merged.collect()}
    assert got == {1: (3, EARLY[0][3]), 2: (2, None), 3: (1, "{}"), 4: (2, "oops"), 5: (1, "{}")}


def test_late_lines_are_merged(spark):
    """A file that lands later can hold deliveries that arrived earlier."""
    folder = tempfile.mkdtemp(prefix="lines-")
    _write(folder, "part-0.parquet", LATE)
    table = ingest_jobs.dedupe_replayed_lines(spark, folder).inputFiles()[0].rsplit("/", 1)[0]
    _write(folder, "part-1.parquet", EARLY)
    merged = ingest_jobs.dedupe_replayed_lines(spark, folder, table=table)
    assert _rows(merged) == _rows(ingest_jobs.dedupe_replayed_lines(spark, folder))
    assert 3 in {r.line_id for r in merged.collect()}
