"""Model versions in shared storage, in the stored-model block layout.

Each version is the state of all five models after one step, as (seq, step,
model, component, slot, weights) rows. The tasks that learn write them, a
table for each run of steps that was learned together, so no models pass through
the driver. A replayed micro-batch learns the same steps again and rewrites its
own tables with the same values.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionWriter:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.parts = spark, path, Counter()

    def of(self, seq: int):
        """Saves the versions of one sequence or micro-batch, in the order in which they are learned."""
        self.parts[seq] = 0

        def save(versions: DataFrame) -> None:
            versions.drop("seq").write.mode("overwrite").parquet(f"{self.path}/seq={int(seq)}/part={self.parts[seq]}")
            self.parts[seq] += 1
        return save


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(F.col("seq").cast("bigint"), "step", "model", "component", "slot", "weights")


def save_model(spark: SparkSession, models, path: str, batch_size: int) -> None:
    """Write one state of the five models in the model_weights layout."""
    rows = [(i, m, batch_size, c, int(s), [float(v) for v in w])
            for i, (m, c, s, w) in enumerate(models.blocks())]
    (spark.createDataFrame(rows, "weight_id bigint, model string, batch_size int, component string, "
                                 "slot int, weights array<double>")
     .coalesce(1).write.mode("overwrite").parquet(path))
