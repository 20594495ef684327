"""Landing of envelopes that arrive as plain lines of text.

Such lines have no id and no arrival time. A line is known by its file and its
number there, so equal lines are envelopes of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions.sizing import broadcast_if_small
from spamsift.sources import envelopes
from spamsift.sources.text_lines import SPLIT_BYTES, read_text_lines
from spamsift.streaming.store import EpochTable

KEY = "stream string, line_no bigint, pos int"


class TextLanding:
    def __init__(self, spark: SparkSession, root: str):
        self.read_lines = EpochTable(spark, f"{root}/read_lines", "stream string, lines bigint")
        self.accepted = EpochTable(spark, f"{root}/accepted", f"{KEY}, feature0 string, feature1 string, feature2 string")
        self.quarantine = EpochTable(spark, f"{root}/quarantine", f"{KEY}, reason string, value string")

    def numbered(self, lines: DataFrame, epoch: int) -> DataFrame:
        """Adds `line_no`. Every piece of a file goes on from the lines of the
        pieces before it, of which only the numbers are moved."""
        pieces = lines.groupBy("stream", "split").agg(F.count("*").alias("lines")).checkpoint()
        before = Window.partitionBy("stream").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
        earlier = self.read_lines.latest(["stream"], before=epoch).select("stream", F.col("lines").alias("earlier"))
        starts = (pieces.withColumn("start", F.coalesce(F.sum("lines").over(before), F.lit(0))).join(earlier, "stream", "left")
                  .select("stream", "split", (F.col("start") + F.coalesce("earlier", F.lit(0))).alias("start")))
        self.read_lines.fold(pieces.select("stream", "lines"), ["stream"], lambda: [F.sum("lines").alias("lines")], epoch)
        return lines.join(broadcast_if_small(starts), ["stream", "split"]).withColumn("line_no", F.col("start") + F.col("place"))

    def land(self, batch: DataFrame, epoch: int) -> None:
        # The folder that holds a file names its stream, as `train` or `stream=train`.
        lines = batch.withColumn("stream", F.regexp_extract("file", "(?:[^/=]*=)?([^/]+)/[^/]+$", 1))
        verdicts = envelopes.validate(self.numbered(lines, epoch), keep=("stream", "line_no")).persist()
        self.accepted.write(envelopes.accepted(verdicts), epoch)
        self.quarantine.write(verdicts.where("reason is not null").select("stream", "line_no", "pos", "reason", "value"), epoch)
        verdicts.unpersist()


def ingest_text_lines(spark: SparkSession, folder: str, root: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Lands what text files hold by now, one file in the folder of each stream, and
    returns all accepted records so far. Called again with the same `root`, it goes
    on where it stopped: lines appended since then are read once."""
    landing = TextLanding(spark, root)
    query = (read_text_lines(spark, folder, split_bytes).writeStream.foreachBatch(landing.land)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return landing.accepted.read().drop("epoch")
