"""Reading and materialising tables for the training-data operators."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from spamsift.session import CHECKPOINT_KEY, output_dir


def _shared_folder(spark: SparkSession) -> None:
    """A session that names no shared folder (a test on one machine) gets one."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get(CHECKPOINT_KEY, None) or tempfile.mkdtemp(prefix="checkpoints-"))


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and read it back, so later
    jobs neither recompute it nor lose it with an executor."""
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` as Parquet to a new folder of the shared storage and read it."""
    _shared_folder(df.sparkSession)
    path = output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_columns(df: DataFrame, **columns) -> DataFrame:
    """`df` with the given columns; an input column of the same name, in any
    case of letters, gives way."""
    taken = {name.lower() for name in columns}
    return df.select(*(df[c] for c in df.columns if c.lower() not in taken), *(col.alias(name) for name, col in columns.items()))


def frames(rows: Iterable[tuple], columns: list[str], size: int = 10_000) -> Iterator[pd.DataFrame]:
    """Rows that a task made, in frames of at most `size` for Arrow."""
    for some in batched(rows, size):
        yield pd.DataFrame(some, columns=columns, dtype=object)
