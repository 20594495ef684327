"""Jobs that apply the stored models to labelled vectors and landed
messages, and the evaluation reports built on them."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions.running import running_totals
from spamsift.functions.sizing import MAX_BROADCAST_ROWS, broadcast_if_small
from spamsift.functions.vectors import dot, doubles, is_clean
from spamsift.operators import features, metrics, stored_models as sm
from spamsift.plans import text_jobs
from spamsift.session import output_dir
from spamsift.sources import tables

SIZES = (100, 500, 700)

# Reference SQL (DuckDB, tables as views) for the stored-model jobs.
CLEAN_VECTORS_SQL = """
SELECT DISTINCT row_id, batch_id, label, CAST(features AS DOUBLE[]) AS x
FROM labelled_vectors
WHERE features IS NOT NULL AND len(features) = 100
  AND NOT list_bool_or(list_transform(features, lambda v: v IS NULL OR isnan(v)))
"""

LOGISTIC_CONFUSION_SQL = f"""
WITH clean AS ({CLEAN_VECTORS_SQL}),
w AS (SELECT component, weights FROM model_weights WHERE model = 'logistic' AND batch_size = 500),
p AS (SELECT batch_id, label,
             CASE WHEN list_dot_product(x, (SELECT weights FROM w WHERE component = 'coef'))
                       + (SELECT weights[1] FROM w WHERE component = 'intercept') > 0
                  THEN 1.0 ELSE 0.0 END AS prediction
      FROM clean WHERE label IN (0.0, 1.0)),
c AS (SELECT batch_id,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS c00,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS c01,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS c10,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS c11
      FROM p GROUP BY batch_id)
SELECT batch_id, CAST(0 AS DOUBLE) AS label, CAST(0 AS DOUBLE) AS prediction, c00 AS n FROM c
UNION ALL SELECT batch_id, 0, 1, c01 FROM c
UNION ALL SELECT batch_id, 1, 0, c10 FROM c
UNION ALL SELECT batch_id, 1, 1, c11 FROM c
"""

_NEAREST_CENTRE_SQL = """
SELECT row_id, label, CAST(CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS INTEGER) AS cluster,
       CASE WHEN d1 < d0 THEN d1 ELSE d0 END AS distance
FROM (SELECT row_id, label,
             list_distance(x, (SELECT weights FROM c WHERE slot = 0)) AS d0,
             list_distance(x, (SELECT weights FROM c WHERE slot = 1)) AS d1
      FROM clean)
"""

NEAREST_CENTRE_SQL = f"""
WITH clean AS ({CLEAN_VECTORS_SQL}),
c AS (SELECT slot, weights FROM model_weights
      WHERE model = 'kmeans' AND batch_size = 500 AND component = 'centre')
SELECT row_id, cluster, distance FROM ({_NEAREST_CENTRE_SQL})
"""

CLUSTER_PURITY_SQL = f"""
WITH clean AS (SELECT * FROM ({CLEAN_VECTORS_SQL}) WHERE label IN (0.0, 1.0)),
c AS (SELECT slot, weights FROM model_weights
      WHERE model = 'kmeans' AND batch_size = 500 AND component = 'centre'),
a AS ({_NEAREST_CENTRE_SQL})
SELECT cluster, count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS n_spam,
       count(*) FILTER (WHERE label = 1.0) / count(*) AS spam_share, avg(distance) AS mean_distance
FROM a GROUP BY cluster
"""


def clean_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled vectors fit for use: one per row_id, 100 values, none NaN;
    features cast to double. The label is carried but not checked."""
    lv = tables.labelled_vectors(spark, folder)
    return lv.where(is_clean(F.col("features"))).select(
        "row_id", "batch_id", "label", doubles(F.col("features")).alias("features"))


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean vectors whose label is 0.0 or 1.0."""
    return clean_vectors(spark, folder).where(F.col("label").isin(0.0, 1.0))


def weights(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "model_weights")


def stored_predictions(spark, folder, rows: DataFrame, batch_size: int = 500,
                       keep=("row_id", "batch_id", "label")) -> DataFrame:
    models = sm.load_all(weights(spark, folder), batch_size)
    return sm.predictions_long(rows, models, list(keep))


def predict_stored_models(spark: SparkSession, folder: str, batch_size: int = 500) -> DataFrame:
    """Class of every clean vector under each of the four stored classifiers."""
    return stored_predictions(spark, folder, clean_vectors(spark, folder), batch_size, ("row_id",))


def assign_clusters(spark: SparkSession, folder: str, batch_size: int = 500) -> DataFrame:
    """Nearest stored k-means centre of every clean vector, and its distance."""
    centres = sm.kmeans_centres(sm.load(weights(spark, folder), "kmeans", batch_size))
    near = sm.nearest_centre(F.col("features"), centres)
    return clean_vectors(spark, folder).select(
        "row_id", near.cluster.cast("int").alias("cluster"), F.sqrt(near.d2).alias("distance"))


def batch_accuracy(spark: SparkSession, folder: str, batch_size: int = 500) -> DataFrame:
    """Share of correct stored-model predictions per batch and model."""
    preds = stored_predictions(spark, folder, scored_rows(spark, folder), batch_size)
    return metrics.accuracy(preds, ["batch_id", "model"])


def logistic_predictions(spark, folder, batch_size: int = 500) -> DataFrame:
    models = {"logistic": sm.load(weights(spark, folder), "logistic", batch_size)}
    return sm.predictions_long(scored_rows(spark, folder), models, ["row_id", "batch_id", "label"])


def confusion_matrix(spark: SparkSession, folder: str, batch_size: int = 500) -> DataFrame:
    """True-by-predicted cells of the stored logistic model per batch."""
    return metrics.confusion(logistic_predictions(spark, folder, batch_size), ["batch_id"])


def classification_report(spark: SparkSession, folder: str, batch_size: int = 500) -> DataFrame:
    """Pooled per-class report of the stored logistic model."""
    cells = metrics.confusion(logistic_predictions(spark, folder, batch_size), [])
    return metrics.class_report(cells)


def mean_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of batch accuracies per model, beside the pooled one."""
    return metrics.mean_and_pooled(batch_accuracy(spark, folder), ["model"])


def running_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum and count of batch accuracies per model, in batch order."""
    return metrics.running_accuracy(batch_accuracy(spark, folder))


def decisions_by_size(x: Column, weights: DataFrame, sizes=SIZES) -> dict[tuple[int, str], Column]:
    """Decision value of every stored classifier at each batch size."""
    return {(size, m): z for size in sizes for m, z in sm.score_columns(x, sm.load_all(weights, size)).items()}


def compare_models(spark: SparkSession, folder: str, sizes=SIZES) -> DataFrame:
    """Last-batch, mean and pooled accuracy per stored batch size and model.
    All twelve models score in one pass over the rows."""
    rows = scored_rows(spark, folder)
    decisions = decisions_by_size(F.col("features"), weights(spark, folder), sizes)
    wide = rows.select("batch_id", "label", *[c.alias(f"z_{s}_{m}") for (s, m), c in decisions.items()])
    stack = ", ".join(f"{s}, '{m}', cast(z_{s}_{m} > 0 as double)" for (s, m) in decisions)
    long = wide.select("batch_id", "label", F.expr(
        f"stack({len(decisions)}, {stack}) as (batch_size, model, prediction)"))
    acc = metrics.accuracy(long, ["batch_size", "model", "batch_id"])
    return acc.groupBy("batch_size", "model").agg(
        F.max_by("accuracy", "batch_id").alias("last_accuracy"),
        F.avg("accuracy").alias("mean_accuracy"),
        (F.sum("n_correct") / F.sum("n")).alias("pooled_accuracy")).select(
        F.col("batch_size").cast("int"), "model", "last_accuracy", "mean_accuracy", "pooled_accuracy")


def spam_score_table(spark, folder, rows: DataFrame, batch_size: int = 500, keep=("row_id",)) -> DataFrame:
    models = sm.load_all(weights(spark, folder), batch_size)
    cols = sm.score_columns(F.col("features"), models)
    return rows.select(*keep, *[sm.spam_probability(cols[m]).alias(f"p_{m}") for m in sm.CLASSIFIERS])


def spam_scores(spark: SparkSession, folder: str, batch_size: int = 500) -> DataFrame:
    """Spam probability of every clean vector under each stored classifier."""
    return spam_score_table(spark, folder, clean_vectors(spark, folder), batch_size)


def precision_recall_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the stored logistic spam probability at nine thresholds."""
    models = {"logistic": sm.load(weights(spark, folder), "logistic", 500)}
    z = sm.score_columns(F.col("features"), models)["logistic"]
    scored = scored_rows(spark, folder).select("label", sm.spam_probability(z).alias("p"))
    return metrics.threshold_counts(scored, "p")


def roc_auc_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of each stored classifier's spam score."""
    wide = spam_score_table(spark, folder, scored_rows(spark, folder), 500, ("label",))
    stack = ", ".join(f"'{m}', p_{m}" for m in sm.CLASSIFIERS)
    long = wide.select("label", F.expr(f"stack({len(sm.CLASSIFIERS)}, {stack}) as (model, score)"))
    return metrics.auc(long, ["model"])


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each pair of stored classifiers agrees on the clean vectors."""
    models = sm.load_all(weights(spark, folder), 500)
    wide = sm.with_decisions(clean_vectors(spark, folder), models)
    preds = wide.select(*[(F.col(f"z_{m}") > 0).alias(f"pred_{m}") for m in models])
    return metrics.pairwise_agreement(preds, list(models))


def cluster_label_purity(spark: SparkSession, folder: str) -> DataFrame:
    """Spam share and mean distance per stored k-means cluster."""
    centres = sm.kmeans_centres(sm.load(weights(spark, folder), "kmeans", 500))
    near = sm.nearest_centre(F.col("features"), centres)
    rows = scored_rows(spark, folder).select(
        "label", near.cluster.cast("int").alias("cluster"), F.sqrt(near.d2).alias("distance"))
    return rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("label") == 1.0, 1)).alias("n_spam"),
        F.avg("distance").alias("mean_distance")).select(
        "cluster", "n", "n_spam", (F.col("n_spam") / F.col("n")).alias("spam_share"), "mean_distance")


def evaluate_landed_messages(spark: SparkSession, folder: str, batch_size: int = 500) -> DataFrame:
    """Per batch and model accuracy of the stored models on landed messages,
    from text. Metrics are written partitioned by batch, so a rerun replaces
    only the batches it covers."""
    feats = text_jobs.feature_table(spark, folder)
    preds = stored_predictions(spark, folder, feats, batch_size, ("msg_id", "batch_id", "label"))
    acc = metrics.accuracy(preds, ["batch_id", "model"])
    path = output_dir(spark, "evaluate_landed_messages")
    write_batch_partitions(acc, path)
    return spark.read.parquet(path).select(
        F.col("batch_id").cast("bigint"), "model", "n", "n_correct", "accuracy")


def write_batch_partitions(df: DataFrame, path: str) -> None:
    """Overwrite only the batch_id partitions present in `df`."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


# Resolution of a sampling fraction.
SAMPLE_STEPS = 1_000_000


def sample_batch_accuracy(spark: SparkSession, folder: str, fraction: float = 0.05,
                          seed: int = 7) -> DataFrame:
    """Pooled accuracy of each stored model estimated from a uniform sample.

    The sample is drawn by a seeded hash of msg_id, so it is the same however
    the table is partitioned, and only sampled messages are embedded. With k of m sampled rows correct, the 95% half-width of the
    estimate is about 1.96 * sqrt(a (1 - a) / m), which is at most 0.014 for
    m >= 5,000.
    """
    usable = tables.usable_messages(spark, folder, "batch_id")
    sample = usable.where(F.pmod(F.xxhash64(F.lit(seed), "msg_id"), F.lit(SAMPLE_STEPS)) < fraction * SAMPLE_STEPS)
    feats = features.featurize(sample, tables.read(spark, folder, "word_vectors"),
                               ["msg_id", "batch_id", "label"])
    preds = stored_predictions(spark, folder, feats, 500, ("msg_id", "label"))
    return preds.groupBy("model").agg(
        F.count(F.lit(1)).alias("sampled"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def choose_spam_threshold(spark: SparkSession, folder: str, sizes=SIZES, ham_per_flag: int = 100) -> DataFrame:
    """The lowest threshold of each stored classifier that flags at most one ham
    message in `ham_per_flag`, what it catches there, and which one catches most.

    Messages of equal words get one score for all of them, so they are flagged
    together. Only that score and their number by label leave the scan.
    """
    docs = features.add_filtered(tables.usable_messages(spark, folder))
    docs = docs.withColumn("words_key", F.md5(F.concat_ws(" ", "filtered_words")))
    rows = features.embed(docs, tables.read(spark, folder, "word_vectors"), ["msg_id", "label", "words_key"])
    decisions = decisions_by_size(F.col("vector"), weights(spark, folder), sizes)
    scored = rows.select("label", "words_key", *[z.alias(f"z_{size}_{m}") for (size, m), z in decisions.items()])
    texts = scored.groupBy("words_key").agg(
        F.count_if(F.col("label") == 0.0).alias("ham"), F.count_if(F.col("label") == 1.0).alias("spam"),
        *[F.max(f"z_{size}_{m}").alias(f"z_{size}_{m}") for size, m in decisions])
    stack = ", ".join(f"{size}, '{m}', z_{size}_{m}" for size, m in decisions)
    scores = texts.select("ham", "spam", F.expr(f"stack({len(decisions)}, {stack}) as (batch_size, model, score)")).checkpoint()

    classifier = ["batch_size", "model"]
    totals = scores.groupBy(*classifier).agg(F.sum("ham").alias("n_ham"), F.sum("spam").alias("n_spam")).where("n_ham > 0 and n_spam > 0")
    # Ham from the highest score down, until one more than may be flagged is reached.
    falling = scores.where("ham > 0").groupBy(*classifier, (-F.col("score")).alias("below")).agg(F.sum("ham").alias("ham"))
    reached = running_totals(falling, classifier, ["below"], ["ham"]).join(F.broadcast(totals), classifier)
    thresholds = (reached.where(F.col("run_ham") > F.floor(F.col("n_ham") / ham_per_flag))
                  .groupBy(*classifier, "n_ham", "n_spam").agg((-F.min("below")).alias("threshold")))

    def flagged(label: str) -> Column:
        return F.sum(F.when(F.col("score") > F.col("threshold"), F.col(label)).otherwise(0))
    found = (scores.join(F.broadcast(thresholds), classifier).groupBy(*classifier, "threshold", "n_ham", "n_spam")
             .agg(flagged("ham").alias("ham_flagged"), flagged("spam").alias("spam_found")))
    order = Window.orderBy(F.col("spam_found").desc(), *classifier)  # a row for each stored classifier
    return found.withColumn("best", F.row_number().over(order) == 1)


STRONGEST = "margin double, words array<struct<word:string,occurrences:int,contribution:double>>"


def strongest_words(pulls: DataFrame, intercept: float, top: int) -> Callable[[str], Column]:
    """A function of a column of words to their margin and, if that is above 0, the
    `top` distinct words with the largest contributions above 0. `pulls` (word, pull)
    is held by every task."""
    found = pulls.where("pull is not null").toPandas()
    held = pulls.sparkSession.sparkContext.broadcast(dict(zip(found["word"], found["pull"])))

    @F.pandas_udf(STRONGEST)
    def strongest(texts: pd.Series) -> pd.DataFrame:
        pull_of, out = held.value, []
        for words in texts:
            told = [(-(n * pull_of[w] / len(words)), w, n) for w, n in Counter(words).items() if w in pull_of]
            margin = intercept - math.fsum(t[0] for t in told)
            spoke = heapq.nsmallest(top, (t for t in told if t[0] < 0)) if margin > 0 else []
            out.append((margin, [{"word": w, "occurrences": n, "contribution": -c} for c, w, n in spoke]))
        return pd.DataFrame(out, columns=["margin", "words"])
    return strongest


def explain_spam_verdicts(spark: SparkSession, folder: str, batch_size: int = 500, top: int = 3) -> DataFrame:
    """The words that spoke most for each message that the stored logistic model
    calls spam.

    The model is linear in the mean word vector, so its margin is the intercept
    plus a contribution of each word. A vocabulary of usual size is looked up inside
    each task, a text at a time, so that only the text crosses a shuffle and the
    rows of single words are never sorted.
    """
    model = sm.load(weights(spark, folder), "logistic", batch_size)
    pulls = tables.read(spark, folder, "word_vectors").select("word", dot(doubles(F.col("vector")), model.vec("coef")).alias("pull"))
    texts = tables.read(spark, folder, "messages").select("msg_id", "feature1", "feature2").where("feature1 is not null").dropDuplicates(["msg_id"])
    if pulls.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        told = features.add_filtered(texts).select("msg_id", "feature2", strongest_words(pulls, model.scalar("intercept"), top)("filtered_words").alias("_t"))
        return (told.select("msg_id", "feature2", "_t.margin", F.posexplode("_t.words").alias("place", "_w"))
                .select("msg_id", (F.col("place") + 1).alias("rank"), "_w.word", "_w.occurrences", "_w.contribution", "margin", "feature2"))
    words = (features.add_filtered(texts).select("msg_id", "feature2", F.size("filtered_words").alias("n_words"), F.explode("filtered_words").alias("word"))
             .groupBy("msg_id", "feature2", "n_words", "word").agg(F.count("*").cast("int").alias("occurrences")))
    told = words.join(broadcast_if_small(pulls), "word", "left").withColumn(
        "contribution", F.coalesce(F.col("occurrences") * F.col("pull") / F.col("n_words"), F.lit(0.0)))
    message = Window.partitionBy("msg_id")
    ranked = told.select("*", (F.sum("contribution").over(message) + model.scalar("intercept")).alias("margin"),
                         F.row_number().over(message.orderBy(F.col("contribution").desc(), "word")).alias("rank"))
    return ranked.where((F.col("margin") > 0) & (F.col("contribution") > 0) & (F.col("rank") <= top)).select(
        "msg_id", "rank", "word", "occurrences", "contribution", "margin", "feature2")
