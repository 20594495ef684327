"""Batch jobs over the envelope lines: decoding, validation, replay
handling and feed-health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.session import output_dir
from spamsift.sources import envelopes, tables

# Reference SQL (DuckDB, tables as views) for the replay and trigger jobs.
DEDUPED_LINES_SQL = """
SELECT line_id, first(stream ORDER BY received_at, value NULLS FIRST, stream) AS stream,
       first(value ORDER BY received_at, value NULLS FIRST, stream) AS value,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS deliveries
FROM message_lines
GROUP BY line_id
"""

FIRST_DELIVERY_PER_TRIGGER_SQL = """
WITH t AS (SELECT stream, date_trunc('second', received_at) AS trigger_start, line_id, received_at
           FROM message_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY stream, trigger_start ORDER BY received_at, line_id) AS r,
             count(*) OVER (PARTITION BY stream, trigger_start) AS deliveries
      FROM t)
SELECT stream, trigger_start, line_id, received_at, deliveries FROM r WHERE r = 1
"""


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line_id: its first delivery, with arrival span and count."""
    return envelopes.dedupe_lines(tables.read(spark, folder, "message_lines"))


def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every object envelope, in document order, raw fields kept."""
    return envelopes.decode(unique_lines(spark, folder))


def positional_columns(spark: SparkSession, folder: str, width: int = 3) -> DataFrame:
    """Three named columns per object record, with short/wide flags."""
    return envelopes.positional(decode_envelopes(spark, folder), width)


def verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.validate(unique_lines(spark, folder))


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected line and record with its reason; the quarantine table,
    raw line kept, is written first and read back."""
    path = output_dir(spark, "quarantine_bad_records")
    envelopes.rejected(verdicts(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("line_id", "stream", "pos", "reason")


def accepted_records(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.accepted(verdicts(spark, folder))


def input_list(table: str) -> str:
    """Where a deduplicated table keeps the list of files that it was made of."""
    return f"{table.rstrip('/')}-inputs"


def dedupe_replayed_lines(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Redelivered lines collapsed to one row per line_id, written as a table
    and read back.

    With `table`, the folder of an earlier result, only input files that it
    doesn't hold yet are read, collapsed and merged into its rows: the earliest
    first arrival keeps its stream and value, the latest last arrival wins and
    delivery counts add. Files decide and not arrival times, as lines can land
    hours late. The merged table is a new folder with its list of input files
    beside it; the earlier one is left as it was.
    """
    lines = tables.read(spark, folder, "message_lines").select("line_id", "stream", "received_at", "value")
    files = set(lines.inputFiles())
    if table is None:
        merged = envelopes.dedupe_lines(lines)
    else:
        held = {r["file"] for r in spark.read.parquet(input_list(table)).collect()}
        new = sorted(files - held)
        files |= held
        merged = spark.read.parquet(table)
        if new:
            later = spark.read.schema(lines.schema).parquet(*new)
            merged = envelopes.merge_deliveries(merged, envelopes.dedupe_lines(later))
    path = output_dir(spark, "dedupe_replayed_lines")
    merged.write.mode("overwrite").parquet(path)
    spark.createDataFrame([(f,) for f in sorted(files)], "file string").coalesce(1).write.parquet(input_list(path))
    return spark.read.parquet(path)


def first_envelope_per_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivery of each one-second trigger per stream, as a job
    that reads one line per trigger would see the feed."""
    lines = tables.read(spark, folder, "message_lines").select("stream", "line_id", "received_at")
    trig = lines.withColumn("trigger_start", F.date_trunc("second", "received_at"))
    first = F.min(F.struct("received_at", "line_id"))
    return (trig.groupBy("stream", "trigger_start")
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("deliveries"))
            .select("stream", "trigger_start", F.col("_f.line_id").alias("line_id"),
                    F.col("_f.received_at").alias("received_at"), "deliveries"))


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects and distinct lines per stream and reason."""
    rej = envelopes.rejected(verdicts(spark, folder))
    return rej.groupBy("stream", "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.countDistinct("line_id").alias("lines"))


def envelope_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records carried, accepted and rejected per line, with deliveries."""
    lines = unique_lines(spark, folder)
    keys = ("line_id", "stream", "deliveries")
    sized = envelopes.with_members(lines, *keys).select(*keys, F.size("_members").alias("_size"))
    sized = sized.withColumn("records", F.when(F.col("_size") < 0, F.lit(None))
                             .otherwise(F.col("_size")).cast("int"))
    v = envelopes.validate(lines.select("line_id", "stream", "value"))
    counts = v.where(F.col("pos").isNotNull()).groupBy("line_id").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).cast("int").alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).cast("int").alias("rejected"))
    out = sized.join(counts, "line_id", "left")
    bad = F.col("records").isNull()
    return out.select(
        "line_id", "stream", "deliveries", "records",
        F.when(bad, F.lit(0)).otherwise(F.coalesce("accepted", F.lit(0))).cast("int").alias("accepted"),
        F.when(bad, F.lit(1)).otherwise(F.coalesce("rejected", F.lit(0))).cast("int").alias("rejected"))
