"""Evaluation tables from predictions: accuracy, confusion cells, class
reports, running and mean accuracy, thresholds, AUC and agreement.

Every metric is an aggregate over partitions, so only counts move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.functions.running import running_totals

THRESHOLDS = tuple(round(0.1 * i, 1) for i in range(1, 10))


def accuracy(preds: DataFrame, keys: list[str]) -> DataFrame:
    """n, n_correct and accuracy per `keys` from (label, prediction) rows."""
    return (preds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("label") == F.col("prediction"), 1)).alias("n_correct"))
        .withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n"))))


def confusion(preds: DataFrame, keys: list[str]) -> DataFrame:
    """All four (label, prediction) cells per key, zero cells included."""
    cell = lambda l, p: F.count(F.when((F.col("label") == l) & (F.col("prediction") == p), 1))
    wide = preds.groupBy(*keys).agg(cell(0.0, 0.0).alias("c00"), cell(0.0, 1.0).alias("c01"),
                                     cell(1.0, 0.0).alias("c10"), cell(1.0, 1.0).alias("c11"))
    return wide.select(*keys, F.expr(
        "stack(4, 0D, 0D, c00, 0D, 1D, c01, 1D, 0D, c10, 1D, 1D, c11) as (label, prediction, n)"))


def _ratio(num, den):
    """num / den, with 0/0 (and x/0) read as 0."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def class_report(cells: DataFrame, keys: list[str] = ()) -> DataFrame:
    """Per group of `keys`: precision, recall, F1 and support per class, then accuracy, macro and
    weighted averages, from pooled (label, prediction, n) cells. 0/0 is 0."""
    grouped = cells.groupBy(*keys) if keys else cells
    c = grouped.agg(*[F.coalesce(F.sum(F.when((F.col("label") == l) & (F.col("prediction") == p),
                                            F.col("n"))), F.lit(0)).alias(f"c{int(l)}{int(p)}")
                    for l in (0.0, 1.0) for p in (0.0, 1.0)])
    per = []
    for k, other in ((0, 1), (1, 0)):
        tp, fn, fp = F.col(f"c{k}{k}"), F.col(f"c{k}{other}"), F.col(f"c{other}{k}")
        prec, rec = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
        per += [prec.alias(f"p{k}"), rec.alias(f"r{k}"),
                _ratio(2 * prec * rec, prec + rec).alias(f"f{k}"), (tp + fn).alias(f"s{k}")]
    w = c.select("*", *per).withColumn("s", F.col("s0") + F.col("s1"))
    acc = _ratio(F.col("c00") + F.col("c11"), F.col("s"))
    avg = lambda m: (F.col(f"{m}0") + F.col(f"{m}1")) / 2
    wavg = lambda m: _ratio(F.col(f"{m}0") * F.col("s0") + F.col(f"{m}1") * F.col("s1"), F.col("s"))
    def row(name, prec, rec, f1, sup):
        return F.struct(F.lit(name).alias("row"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        sup.cast("bigint").alias("support"))
    none = F.lit(None).cast("double")
    rows = w.select(
        *keys, row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")).alias("a"),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")).alias("b"),
        row("accuracy", none, none, acc, F.col("s")).alias("c"),
        row("macro avg", avg("p"), avg("r"), avg("f"), F.col("s")).alias("d"),
        row("weighted avg", wavg("p"), wavg("r"), wavg("f"), F.col("s")).alias("e"))
    out = rows.select(*keys, F.explode(F.array("a", "b", "c", "d", "e")).alias("x")).select(*keys, "x.*")
    return out.select(*keys, "row", F.col("precision").cast("double"), F.col("recall").cast("double"),
                      F.col("f1").cast("double"), F.col("support").cast("bigint"))


def mean_and_pooled(batch_acc: DataFrame, keys: list[str]) -> DataFrame:
    """Unweighted mean of batch accuracies next to the pooled accuracy, in percent."""
    return batch_acc.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("batches"),
        (100 * F.avg("accuracy")).alias("mean_accuracy_pct"),
        (100 * F.sum("n_correct") / F.sum("n")).alias("pooled_accuracy_pct"))


def running_accuracy(batch_acc: DataFrame) -> DataFrame:
    """Running sum of batch accuracies and batch count per model, in batch order."""
    df = batch_acc.select("model", "batch_id", "accuracy", F.lit(1).alias("one"))
    run = running_totals(df, ["model"], ["batch_id"], ["accuracy", "one"])
    return run.select("model", "batch_id", F.col("run_accuracy").alias("accuracy_sum"),
                      F.col("run_one").cast("bigint").alias("batches"),
                      (100 * F.col("run_accuracy") / F.col("run_one")).alias("running_mean_pct"))


def threshold_counts(scored: DataFrame, prob: str, thresholds=THRESHOLDS) -> DataFrame:
    """tp, fp, fn, tn, precision and recall of `prob >= t` for each threshold,
    all thresholds counted in one pass."""
    pos, p = F.col("label") == 1.0, F.col(prob)
    aggs = []
    for i, t in enumerate(thresholds):
        flag = p >= F.lit(t)
        aggs += [F.count(F.when(flag & pos, 1)).alias(f"tp{i}"), F.count(F.when(flag & ~pos, 1)).alias(f"fp{i}"),
                 F.count(F.when(~flag & pos, 1)).alias(f"fn{i}"), F.count(F.when(~flag & ~pos, 1)).alias(f"tn{i}")]
    wide = scored.agg(*aggs)
    stack = ", ".join(f"{t}D, tp{i}, fp{i}, fn{i}, tn{i}" for i, t in enumerate(thresholds))
    long = wide.select(F.expr(f"stack({len(thresholds)}, {stack}) as (threshold, tp, fp, fn, tn)"))
    return long.select("threshold", "tp", "fp", "fn", "tn",
                       _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                       _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def auc(scores: DataFrame, keys: list[str], score: str = "score") -> DataFrame:
    """ROC AUC per key as the Mann-Whitney statistic: for each distinct score,
    positives there beat every negative below and tie with negatives at it.
    Scores are first collapsed to (key, score) counts, then swept in order
    with split running totals, so no sort of all rows sits in one task."""
    counts = scores.groupBy(*keys, score).agg(
        F.count(F.when(F.col("label") == 1.0, 1)).alias("pos"),
        F.count(F.when(F.col("label") == 0.0, 1)).alias("neg"))
    run = running_totals(counts, keys, [score], ["neg"])
    contrib = run.select(*keys, "pos", "neg",
                         (F.col("pos") * (F.col("run_neg") - F.col("neg") + 0.5 * F.col("neg"))).alias("u"))
    out = contrib.groupBy(*keys).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                     F.sum("u").alias("u"))
    return out.select(*keys, "n_pos", "n_neg", F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), None)
                      .otherwise(F.col("u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def pairwise_agreement(wide: DataFrame, models: list[str], col=lambda m: f"pred_{m}") -> DataFrame:
    """For every unordered pair of models (alphabetical), how often they agree."""
    names = sorted(models)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.count(F.when(F.col(col(a)) == F.col(col(b)), 1)).alias(f"agree{i}") for i, (a, b) in enumerate(pairs)]
    w = wide.agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', agree{i}" for i, (a, b) in enumerate(pairs))
    long = w.select("n", F.expr(f"stack({len(pairs)}, {stack}) as (model_a, model_b, n_agree)"))
    return long.select("model_a", "model_b", "n", "n_agree",
                       F.try_divide(F.col("n_agree"), F.col("n")).alias("agree_share"))
