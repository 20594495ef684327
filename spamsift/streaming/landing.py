"""The envelope stream: reading, de-duplicating and validating lines.

Lines arrive through Spark's file source with a declared schema. Keyed stream
state (see `deliveries`) tells for each micro-batch which deliveries count from
now on, and which earlier ones they replace. Every micro-batch is handled in
foreachBatch by a `Landing`, which

1. records how many deliveries of each line the micro-batch brought;
2. decodes and validates the lines that count from now on, landing accepted
   records and the quarantine;
3. lands the records of replaced deliveries as withdrawn, so that totals can
   take them back.

Each table is written per micro-batch (see `store`), so a replayed
micro-batch rewrites its own rows. What counts in the end is the earliest
delivery of each line, however the feed is cut into triggers. Job-specific
handlers then run on the micro-batch's lines and accepted records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions.sizing import broadcast_if_small
from spamsift.sources import envelopes
from spamsift.streaming.deliveries import delivery_changes, keyed_state
from spamsift.streaming.store import EPOCH, EpochTable

DELIVERY_SCHEMA = "line_id bigint, stream string, deliveries bigint"
LINE_SCHEMA = "line_id bigint, stream string, first_received_at timestamp, replaces boolean"
ACCEPTED_SCHEMA = ("line_id bigint, stream string, pos int, feature0 string, feature1 string, "
                   "feature2 string, first_received_at timestamp")
QUARANTINE_SCHEMA = "line_id bigint, stream string, pos int, reason string, value string"

# A backlog is read in micro-batches of about this size unless a number of files is set.
BYTES_PER_TRIGGER = 10 * 1024 ** 3


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of envelope lines from Parquet files under `path`
    (a folder, or a glob such as `folder/message_lines.parque[t]`)."""
    reader = spark.readStream.schema(envelopes.LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return reader.parquet(path)


def table_glob(folder: str, name: str) -> str:
    """A glob matching exactly `folder/name.parquet`, file or folder; the file
    source needs a pattern or a folder, not a single file path."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def record_changes(spark: SparkSession, root: str, epoch: int) -> DataFrame:
    """Accepted records that a micro-batch brought (sign 1) and took back (-1),
    for totals that are kept up to date."""
    return EpochTable(spark, f"{root}/accepted", ACCEPTED_SCHEMA).at(epoch).withColumn("sign", F.lit(1)).unionByName(
        EpochTable(spark, f"{root}/withdrawn", ACCEPTED_SCHEMA).at(epoch).withColumn("sign", F.lit(-1)))


class Landing:
    def __init__(self, spark: SparkSession, root: str, rule: Callable[[Column], Column] = envelopes.record_reason):
        self.spark, self.rule = spark, rule
        self.deliveries = EpochTable(spark, f"{root}/deliveries", DELIVERY_SCHEMA)
        self.lines = EpochTable(spark, f"{root}/lines", LINE_SCHEMA)
        self.accepted = EpochTable(spark, f"{root}/accepted", ACCEPTED_SCHEMA)
        self.withdrawn = EpochTable(spark, f"{root}/withdrawn", ACCEPTED_SCHEMA)
        self.quarantine = EpochTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def land(self, changes: DataFrame, epoch: int) -> tuple[DataFrame, DataFrame]:
        """Land one micro-batch of delivery changes; returns the lines that count
        from now on and their accepted records, read back from storage."""
        self.deliveries.write(changes.where("change = 0").select("line_id", "stream", "deliveries"), epoch)
        replaced = changes.where("change = -1").select("line_id", F.lit(True).alias("replaces"))
        lines = changes.where("change <> 0").withColumn("first_received_at", F.timestamp_micros("at"))
        self.lines.write(lines.where("change = 1").join(replaced, "line_id", "left").select(
            "line_id", "stream", "first_received_at", F.coalesce("replaces", F.lit(False)).alias("replaces")), epoch)
        verdicts = envelopes.validate(lines, keep=("line_id", "stream", "first_received_at", "change"), rule=self.rule).persist()
        self.accepted.write(envelopes.accepted(verdicts.where("change = 1")).drop("change"), epoch)
        self.withdrawn.write(envelopes.accepted(verdicts.where("change = -1")).drop("change"), epoch)
        self.quarantine.write(envelopes.rejected(verdicts.where("change = 1")), epoch)
        verdicts.unpersist()
        return self.lines.at(epoch), self.accepted.at(epoch)

    def current(self, table: EpochTable) -> DataFrame:
        """The rows of a table keyed by line_id, without those of deliveries that
        a later micro-batch replaced."""
        newest = self.lines.read().where("replaces").groupBy("line_id").agg(F.max(EPOCH).alias("_newest"))
        return (table.read().join(broadcast_if_small(newest), "line_id", "left")
                .where(F.col("_newest").isNull() | (F.col(EPOCH) >= F.col("_newest"))).drop("_newest"))

    def first_arrivals(self) -> DataFrame:
        """The earliest arrival of each line."""
        return self.current(self.lines).select("line_id", "first_received_at")


Handler = Callable[[DataFrame, DataFrame, int], None]


def run_stream(spark: SparkSession, source: DataFrame, root: str, handlers: list[Handler] = (),
               available_now: bool = True, processing_time: str | None = None,
               timeout: float | None = None,
               rule: Callable[[Column], Column] = envelopes.record_reason) -> Landing:
    """Run the landing and `handlers` on every non-empty micro-batch of
    `source`, checkpointed under `root`.

    With `available_now` the query processes everything present and stops
    (the finite, replayable form); otherwise it triggers on
    `processing_time` until `timeout` seconds pass. `rule` decides which records
    are quarantined.
    """
    landing = Landing(spark, root, rule)

    def each(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            new_lines, accepted = landing.land(batch, epoch)
            for handle in handlers:
                handle(new_lines, accepted, epoch)
        finally:
            batch.unpersist()

    writer = delivery_changes(source).writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 second")
    with keyed_state(spark):
        query = writer.start()
        query.awaitTermination(timeout)
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return landing
