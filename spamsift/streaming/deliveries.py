"""The delivery that counts for each line of a feed, as keyed stream state.

A line can be delivered many times, with differing texts and in any order. The
earliest delivery counts, so one that is read late can replace another. Spark
keeps the delivery that counts now for each line_id in its RocksDB state store;
a micro-batch looks up only the lines that it brings, however long the feed runs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Lines can be hundreds of kilobytes long, and a Python worker holds a batch of
# them several times over, so batches are bounded by their size.
BATCH_BYTES = 4 * 1024 ** 2
BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark keeps a pool of Python workers for each set of worker settings. Those that
# hold keyed state always give whole tracebacks; when all others do too, an
# executor needs one worker a core and not two.
TRACEBACK_KEY = "spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled"

DELIVERY = "at bigint, value string, stream string"
# change: 1 for the delivery that counts from now on, -1 for one that no longer
# does, 0 for the number of deliveries that a micro-batch brought.
CHANGES = f"line_id bigint, {DELIVERY}, change int, deliveries bigint"
CHANGE = Row("line_id", "at", "value", "stream", "change", "deliveries")


def rank(delivery: tuple) -> tuple:
    """Deliveries by time, then text (null first), then stream."""
    at, value, stream = delivery
    return at, value is not None, value or "", stream


def combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The earliest delivery of each line and stream in each batch of rows, with
    the number of rows, so that copies of one line don't all travel."""
    for batch in batches:
        best, times = {}, Counter()
        for line_id, *delivery in zip(batch["line_id"], batch["at"], batch["value"], batch["stream"]):
            key = line_id, delivery[-1]
            times[key] += 1
            if key not in best or rank(delivery) < rank(best[key]):
                best[key] = delivery
        yield pd.DataFrame([(key[0], *best[key], n) for key, n in times.items()], columns=["line_id", "at", "value", "stream", "deliveries"])


class EarliestDelivery(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getValueState("kept", DELIVERY)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        found = self.kept.get()
        before = None if found is None else tuple(found)
        best, times = before, Counter()
        for row in rows:
            times[row.stream] += row.deliveries
            delivery = row.at, row.value, row.stream
            if best is None or rank(delivery) < rank(best):
                best = delivery
        for stream, n in times.items():
            yield CHANGE(key[0], None, None, stream, 0, n)
        if best != before:
            self.kept.update(best)
            yield CHANGE(key[0], *best, 1, 0)
            if before is not None:
                yield CHANGE(key[0], *before, -1, 0)

    def close(self) -> None:
        pass


def delivery_changes(lines: DataFrame) -> DataFrame:
    """The streaming changes (see CHANGES) that a feed of deliveries makes to the
    lines that count."""
    rows = lines.select("line_id", F.unix_micros("received_at").alias("at"), "value", "stream")
    return (rows.mapInPandas(combined, f"line_id bigint, {DELIVERY}, deliveries bigint").groupBy("line_id")
            .transformWithState(EarliestDelivery(), CHANGES, "Update", "None"))


class keyed_state:
    """Streams that run inside keep their state in RocksDB, pass lines to Python in
    small batches, and share their Python workers with the jobs of their handlers."""

    SETTINGS = {PROVIDER_KEY: ROCKSDB, BYTES_KEY: BATCH_BYTES, TRACEBACK_KEY: False}

    def __init__(self, spark: SparkSession):
        self.conf = spark.conf

    def __enter__(self) -> None:
        self.before = {key: self.conf.get(key) for key in self.SETTINGS}
        for key, value in self.SETTINGS.items():
            self.conf.set(key, value)

    def __exit__(self, *_) -> None:
        for key, value in self.before.items():
            self.conf.set(key, value)
