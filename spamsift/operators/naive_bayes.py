"""Naive Bayes from sufficient statistics.

Gaussian: per class the row count and per-dimension sums of x and x^2, which
add across partitions, batches and micro-batches, so an incremental model
equals a fit on all rows seen. Multinomial: per class term totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.functions.running import running_totals
from spamsift.functions.vectors import WIDTH, as_array, literal, vector_sum
from spamsift.operators.stored_models import nb_log_joint

SMOOTHING = 1e-9


def class_sums(rows: DataFrame, keys: list[str], x: str = "features") -> DataFrame:
    """keys + n, s (sum of x) and q (sum of x^2), per-dimension arrays."""
    v = F.col(x)
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), vector_sum(v).alias("s"),
        vector_sum(F.transform(v, lambda e: e * e)).alias("q")).select(
        *keys, "n", as_array(F.col("s")).alias("s"), as_array(F.col("q")).alias("q"))


def _variance(s: str = "s", q: str = "q", n: str = "n"):
    return F.zip_with(F.col(s), F.col(q), lambda a, b: F.greatest(
        b / F.col(n) - (a / F.col(n)) * (a / F.col(n)), F.lit(0.0)))


def finish(sums: DataFrame, keys: list[str]) -> DataFrame:
    """keys, n, mean and population variance arrays from class sums."""
    return sums.select(*keys, F.col("n").cast("bigint").alias("n"),
                       F.transform("s", lambda a: a / F.col("n")).alias("mean"),
                       _variance().alias("variance"))


def gaussian_fit(rows: DataFrame) -> DataFrame:
    """label, n, prior, mean and smoothed variance over all rows.

    The smoothing term is 1e-9 times the largest per-dimension population
    variance over all rows of both classes, as the scoring rule expects.
    """
    # Moments about the mean keep the digits that squares of large values lose.
    middle = rows.groupBy().agg(F.count("*").alias("n"), vector_sum(F.col("features")).alias("s")).where("n > 0").first()
    centre = literal([v / middle.n for v in middle.s] if middle else [])
    near = rows.withColumn("features", F.zip_with("features", centre, lambda v, m: v - m))
    per_class = finish(class_sums(near, ["label"]), ["label"]).withColumn("mean", F.zip_with("mean", centre, lambda v, m: v + m))
    overall = class_sums(near.withColumn("_all", F.lit(1)), ["_all"])
    stats = overall.select((F.lit(SMOOTHING) * F.array_max(_variance())).alias("eps"),
                           F.col("n").alias("total")).first()
    if stats is None:
        return per_class.select("label", "n", F.lit(None).cast("double").alias("prior"),
                                "mean", "variance")
    return per_class.select(
        "label", "n", (F.col("n") / F.lit(stats.total)).alias("prior"), "mean",
        F.transform("variance", lambda v: v + F.lit(stats.eps)).alias("variance"))


def gaussian_margin(x: Column, fitted: DataFrame) -> Column:
    """How far the log joint of spam exceeds that of ham, under the two rows of
    gaussian_fit. A class that was not fitted is never the likelier one."""
    classes = {r.label: r for r in fitted.collect()}
    if len(classes) < 2:
        return F.lit(1.0 if 1.0 in classes else -1.0)
    # Only where all rows are equal is there no variance at all.
    ham, spam = (nb_log_joint(x, r["mean"], [v or SMOOTHING for v in r.variance], r.prior) for r in (classes[0.0], classes[1.0]))
    return spam - ham


def cumulative_by_batch(batch_sums: DataFrame) -> DataFrame:
    """Running class sums in batch order, for every batch from a class's first.

    Input: (batch_id, label, n, s, q) for the batches a class occurs in. A
    class absent from a later batch still gets that batch's row; there are
    two clean classes, so the grid is each batch with both labels. The sums
    are unrolled to one row per (batch, label, dimension) and accumulated
    with split running totals, then gathered back into arrays.
    """
    batches = batch_sums.select("batch_id").distinct()
    grid = batches.select("batch_id", F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label"))
    full = grid.join(batch_sums, ["batch_id", "label"], "left")
    long = full.select("batch_id", "label", F.coalesce("n", F.lit(0)).alias("n"),
                       F.posexplode_outer(F.arrays_zip("s", "q")).alias("dim", "z"))
    long = long.select("batch_id", "label", "n", F.coalesce("dim", F.lit(-1)).alias("dim"),
                       F.coalesce("z.s", F.lit(0.0)).alias("s"), F.coalesce("z.q", F.lit(0.0)).alias("q"))
    long = long.where(F.col("dim") >= 0).unionByName(
        full.where(F.col("n").isNull()).select("batch_id", "label", F.lit(0).cast("bigint").alias("n"),
                                               F.explode(F.sequence(F.lit(0), F.lit(WIDTH - 1))).alias("dim"),
                                               F.lit(0.0).alias("s"), F.lit(0.0).alias("q")))
    run = running_totals(long, ["label", "dim"], ["batch_id"], ["n", "s", "q"])
    packed = run.groupBy("batch_id", "label").agg(
        F.max("run_n").alias("n"),
        F.array_sort(F.collect_list(F.struct("dim", "run_s", "run_q"))).alias("_d"))
    return packed.where(F.col("n") > 0).select(
        "batch_id", "label", "n", F.transform("_d", lambda d: d["run_s"]).alias("s"),
        F.transform("_d", lambda d: d["run_q"]).alias("q"))
