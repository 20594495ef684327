"""Running totals in order, split across tasks.

Rows are range-partitioned on (group, order) so that no group, however
large, lands in one task. Each partition computes local running sums; the
totals of earlier partitions of the same group are then added back. The
table of per-partition totals has at most one row per partition and group
that meet in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spamsift.functions.sizing import broadcast_if_small


def running_totals(df: DataFrame, groups: list[str], order: list[str], values: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Adds `run_<v>`: the sum of v over rows of the group up to and including this one."""
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *groups, *order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    upto = Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(v).over(upto).alias(f"_loc_{v}") for v in values])
    totals = ranged.groupBy("_part", *groups).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *groups, *[
        F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values])
    joined = local.join(broadcast_if_small(offsets), ["_part", *groups])
    return joined.select(
        *df.columns, *[(F.col(f"_loc_{v}") + F.col(f"_off_{v}")).alias(f"run_{v}") for v in values])
