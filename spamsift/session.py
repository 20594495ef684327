"""Session helpers: building a local session and locating shared storage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
OUTPUT_KEY = "spamsift.output.dir"


def build_session(master: str = "local[*]", app: str = "spamsift",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    AQE stays on so shuffle partition counts and join strategies adapt at
    run time; the session time zone is pinned to UTC so that trigger and
    window boundaries do not depend on the machine.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    Intermediate tables, model versions and stream checkpoints all live under
    it so that a lost executor never takes state with it.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write: `spamsift.output.dir` when set, else a folder beside
    the checkpoints."""
    return (spark.conf.get(OUTPUT_KEY, None) or f"{shared_dir(spark)}/spamsift").rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared output root.

    Each call gets its own run folder, so reruns never collide.
    """
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Location of table `name` in a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")
