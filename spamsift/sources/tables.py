"""Readers for the landed tables, with replay copies collapsed.

Every reader selects only the columns its callers need, so Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.session import table_path

LABELS = ("ham", "spam")


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def messages(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """One row per msg_id. Rows sharing a msg_id are exact replay copies, so a
    hash distinct over the projected columns collapses them, with map-side
    partial aggregation absorbing a heavily replayed id before the shuffle."""
    cols = ("msg_id",) + tuple(c for c in columns if c != "msg_id")
    return read(spark, folder, "messages").select(*cols).distinct()


def usable_label(col: Column) -> Column:
    """0.0 for `ham`, 1.0 for `spam`, null for anything else (exact match)."""
    return (F.when(col == F.lit("ham"), F.lit(0.0))
            .when(col == F.lit("spam"), F.lit(1.0)))


def usable_messages(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Messages with text and a clean label, plus a numeric `label` column."""
    cols = tuple(dict.fromkeys(("feature1", "feature2") + columns))
    df = messages(spark, folder, *cols)
    return (df.where(F.col("feature1").isNotNull() & F.col("feature2").isin(*LABELS))
            .withColumn("label", usable_label(F.col("feature2"))))


def labelled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per row_id; exact copies collapse."""
    return read(spark, folder, "labelled_vectors").select(
        "row_id", "batch_id", "label", "features").distinct()
