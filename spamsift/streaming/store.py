"""Versioned tables in shared storage, keyed by micro-batch.

Every micro-batch writes its rows under its own partition (epoch=N) with
dynamic partition overwrite. A replayed micro-batch therefore replaces
exactly its own rows, and reads of "everything before N" give the same
answer on the first run and on any replay.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EPOCH = "epoch"


NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at `path`, without rows where nothing has been written yet.
    Any other failure to read it is raised: taken for an empty table, it would
    make every earlier row new again."""
    try:
        found = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return spark.createDataFrame([], schema)
    wanted = spark.createDataFrame([], schema).schema
    return found.select(*(F.col(field.name).cast(field.dataType) for field in wanted))


class EpochTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def write(self, df: DataFrame, epoch: int) -> None:
        (df.withColumn(EPOCH, F.lit(int(epoch)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EPOCH).parquet(self.path))

    def read(self) -> DataFrame:
        """All rows with their epoch; an empty table before the first write."""
        cols = [c.split()[0] for c in self.schema.split(",")]
        return read_or_empty(self.spark, self.path, f"{self.schema}, {EPOCH} bigint").select(*cols, F.col(EPOCH).cast("bigint"))

    def at(self, epoch: int) -> DataFrame:
        return self.read().where(F.col(EPOCH) == F.lit(int(epoch)))

    def before(self, epoch: int) -> DataFrame:
        return self.read().where(F.col(EPOCH) < F.lit(int(epoch)))

    def latest(self, keys: list[str], before: int | None = None) -> DataFrame:
        """Per key, the row of the newest epoch (before `before` when given)."""
        df = self.read() if before is None else self.before(before)
        w = Window.partitionBy(*keys).orderBy(F.col(EPOCH).desc())
        return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")

    def fold(self, partial: DataFrame, keys: list[str], combine, epoch: int) -> None:
        """Running state: for every key touched by `partial`, write the new
        total (`combine` aggregates the previous total and the partial, both
        grouped by `keys`) as this epoch's version. Untouched keys are not
        read or rewritten, so the work per micro-batch follows its own size."""
        prev = self.latest(keys, before=epoch).drop(EPOCH)
        prev = prev.join(partial.select(*keys).distinct(), keys, "left_semi")
        cols = [c.split()[0] for c in self.schema.split(",")]
        both = prev.select(*cols).unionByName(partial.select(*cols))
        self.write(both.groupBy(*keys).agg(*combine()), epoch)
