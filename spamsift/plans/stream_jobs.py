"""Structured Streaming jobs over the envelope feed.

Every job reads message_lines with Spark's file source under a declared
schema and runs through `streaming.landing.run_stream`: each micro-batch
lands the lines whose earliest delivery it brought, as accepted records and the
quarantine, and then runs the job's handler on them. An earlier delivery that is
read late replaces what a line gave before, in tables and in totals; models that
learn envelope by envelope can't unlearn one and keep to what came first. Handlers keep their
state as micro-batch-keyed tables in shared storage (`streaming.store`),
so a replayed micro-batch rewrites its own rows and a restart resumes from
the last committed one. Each query returns its final table, read back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions import text
from spamsift.functions.ordering import with_ordinal
from spamsift.functions.running import running_totals
from spamsift.functions.sizing import broadcast_if_small
from spamsift.functions.vectors import as_array, sigmoid, vector_sum
from spamsift.operators import features, metrics, naive_bayes, neural, sequential
from spamsift.operators import stored_models as sm
from spamsift.plans.registry import ModelRegistry
from spamsift.plans.staging import in_chunks
from spamsift.plans.versions import VersionWriter
from spamsift.session import output_dir
from spamsift.sources import envelopes, tables
from spamsift.streaming.landing import Landing, read_line_stream, record_changes, run_stream, table_glob
from spamsift.streaming.store import EpochTable

RECORD_COLUMNS = ["line_id", "stream", "pos", "feature0", "feature1", "feature2"]


def line_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                table: str = "message_lines") -> DataFrame:
    return read_line_stream(spark, table_glob(folder, table), max_files_per_trigger)


def labelled(accepted: DataFrame, stream: str) -> DataFrame:
    """Accepted records of one stream with the numeric label (ham 0, spam 1)."""
    return (accepted.where(F.col("stream") == F.lit(stream))
            .withColumn("label", tables.usable_label(F.col("feature2"))))


def utc_hour(time: str) -> Column:
    """Start of the clock hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def frozen_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The frozen word vectors, loaded and cached once before the first
    micro-batch."""
    return tables.read(spark, folder, "word_vectors").select("word", "vector").persist()


def arrival_steps(new_lines: DataFrame, records: DataFrame, base: int = 0) -> DataFrame:
    """(line_id, step) of the micro-batch's envelopes that carry records,
    numbered from `base` by first arrival, then line_id."""
    carrying = new_lines.where("not replaces").join(records.select("line_id").distinct(), "line_id", "left_semi")
    return with_ordinal(carrying.select("line_id", "first_received_at"), ["first_received_at", "line_id"]).select(
        "line_id", (F.col("ordinal") + base).alias("step")).checkpoint()


def learner_rows(feats: DataFrame, steps: DataFrame) -> DataFrame:
    """Featurized records (line_id, pos, label, features) as one sequence of batches."""
    return feats.join(steps, "line_id").select(
        F.lit(0).cast("bigint").alias("seq"), "step", F.xxhash64("line_id", "pos").alias("row"), "features", "label")


# Landing and counts ---------------------------------------------------------

def ingest_message_stream(spark: SparkSession, folder: str,
                root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the feed: accepted positional records and the quarantine."""
    root = root or output_dir(spark, "ingest_message_stream")
    landing = run_stream(spark, line_source(spark, folder, max_files_per_trigger), root)
    return landing.current(landing.accepted).select(*RECORD_COLUMNS)


def stream_label_counts(spark: SparkSession, folder: str,
                root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running accepted-record and line counts per stream and label."""
    root = root or output_dir(spark, "stream_label_counts")
    counts = EpochTable(spark, f"{root}/label_counts",
                        "stream string, label string, records bigint, lines bigint")

    def handle(new_lines, accepted, epoch):
        per_line = record_changes(spark, root, epoch).groupBy("stream", F.col("feature2").alias("label"), "line_id", "sign").agg(
            F.sum("sign").alias("records"))
        partial = per_line.groupBy("stream", "label").agg(F.sum("records").alias("records"), F.sum("sign").alias("lines"))
        counts.fold(partial, ["stream", "label"], lambda: [
            F.sum("records").cast("bigint").alias("records"),
            F.sum("lines").cast("bigint").alias("lines")], epoch)

    run_stream(spark, line_source(spark, folder, max_files_per_trigger), root, [handle])
    return counts.latest(["stream", "label"]).where("records > 0").select("stream", "label", "records", "lines")


def stream_unknown_word_rate(spark: SparkSession, folder: str,
                root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per test envelope: filtered tokens, those without a frozen vector, share."""
    root = root or output_dir(spark, "stream_unknown_word_rate")
    vocab = frozen_vocabulary(spark, folder).select("word", F.lit(True).alias("_known"))
    rates = EpochTable(spark, f"{root}/unknown_rate",
                       "line_id bigint, tokens bigint, unknown bigint, unknown_share double")

    def handle(new_lines, accepted, epoch):
        recs = accepted.where(F.col("stream") == "test")
        words = recs.select("line_id", F.explode_outer(text.filtered_tokens(F.col("feature1"))).alias("word"))
        joined = words.join(broadcast_if_small(vocab), "word", "left")
        per_line = joined.groupBy("line_id").agg(
            F.count("word").alias("tokens"),
            (F.count("word") - F.count("_known")).alias("unknown"))
        rates.write(per_line.withColumn("unknown_share", F.try_divide(F.col("unknown"), F.col("tokens"))),
                    epoch)

    landing = run_stream(spark, line_source(spark, folder, max_files_per_trigger), root, [handle])
    vocab.unpersist()
    return landing.current(rates).select("line_id", "tokens", "unknown", "unknown_share")


def stream_reject_rate(spark: SparkSession, folder: str,
                       root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed health per micro-batch and stream: deliveries, lines new to the
    feed, accepted records, quarantined rows (bad lines and bad records) and
    the share of landed rows quarantined. Each landing table is reduced to
    one row per (micro-batch, stream) before the small results are joined."""
    root = root or output_dir(spark, "stream_reject_rate")
    landing = run_stream(spark, line_source(spark, folder, max_files_per_trigger), root)
    keys = ["epoch", "stream"]
    counted = [rows.groupBy(*keys).agg(total.alias(name)) for name, rows, total in (
        ("deliveries", landing.deliveries.read(), F.sum("deliveries")), ("new_lines", landing.lines.read().where("not replaces"), F.count("*")),
        ("accepted", landing.accepted.read(), F.count("*")), ("rejected", landing.quarantine.read(), F.count("*")))]
    out = counted[0]
    for part in counted[1:]:
        out = out.join(part, keys, "left")
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("new_lines", "accepted", "rejected")]
    out = out.select(F.col("epoch").alias("micro_batch"), "stream", F.col("deliveries").cast("bigint"), *filled)
    return out.withColumn("reject_share", F.try_divide(F.col("rejected"), F.col("accepted") + F.col("rejected")))


def stream_spam_share_by_hour(spark: SparkSession, folder: str,
                              root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted records and share of spam per stream and UTC hour of first
    arrival on the live feed, to see the labels of the two streams drift apart.

    Each micro-batch rewrites the hours that it touches, and takes back what a
    replaced delivery had added to another hour."""
    root = root or output_dir(spark, "stream_spam_share_by_hour")
    keys = ["stream", "hour_start"]
    hours = EpochTable(spark, f"{root}/hours", "stream string, hour_start timestamp, records bigint, spam bigint")

    def handle(new_lines, accepted, epoch):
        partial = record_changes(spark, root, epoch).groupBy("stream", utc_hour("first_received_at").alias("hour_start")).agg(
            F.sum("sign").alias("records"), F.sum(F.when(F.col("feature2") == "spam", F.col("sign")).otherwise(0)).alias("spam"))
        hours.fold(partial, keys, lambda: [F.sum("records").alias("records"), F.sum("spam").alias("spam")], epoch)

    run_stream(spark, line_source(spark, folder, max_files_per_trigger, "live_lines"), root, [handle])
    return hours.latest(keys).where("records > 0").drop("epoch").withColumn("spam_share", F.col("spam") / F.col("records"))


def classify_incoming_messages(spark: SparkSession, folder: str, batch_size: int = 500,
                               root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Spam probability and verdict of the stored logistic model for every
    message of the live feed that has a text, labelled or not. Lines and records
    without one are quarantined with a reason."""
    root = root or output_dir(spark, "classify_incoming_messages")
    model = sm.load(tables.read(spark, folder, "model_weights"), "logistic", batch_size)
    vocab = frozen_vocabulary(spark, folder)
    answers = EpochTable(spark, f"{root}/answers", "line_id bigint, stream string, pos int, p_spam double, is_spam boolean")

    def handle(new_lines, readable, epoch):
        margin = sm.linear_margin(F.col("features"), model)
        answers.write(features.featurize(readable, vocab, ["line_id", "stream", "pos"])
                      .select("line_id", "stream", "pos", sigmoid(margin).alias("p_spam"), (margin > 0).alias("is_spam")), epoch)

    try:
        landing = run_stream(spark, line_source(spark, folder, max_files_per_trigger, "live_lines"), root, [handle],
                             rule=envelopes.unreadable_reason)
    finally:
        vocab.unpersist()
    return landing.current(answers).drop("epoch")


# Evaluation of the stored models --------------------------------------------

ENVELOPE_SCHEMA = "line_id bigint, model string, n bigint, n_correct bigint, accuracy double"
HOUR_KEYS = ["window_start", "model"]
HOUR_TOTALS = ["envelopes", "n", "n_correct"]


class StreamEvaluation:
    """Accuracy of the stored classifiers on the test stream, per envelope and
    per hour of first arrival, and the logistic model's confusion cells and
    report per envelope. All are written with each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, root: str, batch_size: int = 500):
        self.models = sm.load_all(tables.read(spark, folder, "model_weights"), batch_size)
        self.vocab = frozen_vocabulary(spark, folder)
        self.envelopes = EpochTable(spark, f"{root}/envelope_accuracy", ENVELOPE_SCHEMA)
        self.confusion = EpochTable(spark, f"{root}/logistic_confusion",
                                    "line_id bigint, label double, prediction double, n bigint")
        self.reports = EpochTable(spark, f"{root}/logistic_report",
                                  "line_id bigint, row string, precision double, recall double, f1 double, support bigint")
        self.hours = EpochTable(spark, f"{root}/hourly_accuracy",
                                "window_start timestamp, model string, envelopes bigint, n bigint, n_correct bigint")
        self.spark, self.root = spark, root

    def __call__(self, new_lines: DataFrame, accepted: DataFrame, epoch: int) -> None:
        # Replaced deliveries are scored once more, to take them out of their hours.
        keep = ["line_id", "label", "first_received_at", "sign"]
        recs = labelled(record_changes(self.spark, self.root, epoch), "test").select("pos", "feature1", *keep)
        preds = sm.predictions_of_words(features.add_filtered(recs), self.vocab, self.models, ["pos", *keep], keep).persist()
        try:
            counted = preds.where("sign = 1")
            self.envelopes.write(metrics.accuracy(counted, ["line_id", "model"]), epoch)
            self.confusion.write(metrics.confusion(counted.where(F.col("model") == "logistic"), ["line_id"]), epoch)
            self.reports.write(metrics.class_report(self.confusion.at(epoch), ["line_id"]), epoch)
            lines = metrics.accuracy(preds, ["line_id", "model", "sign", "first_received_at"])
            partial = lines.groupBy(utc_hour("first_received_at").alias("window_start"), "model").agg(
                F.sum("sign").alias("envelopes"), *(F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("n", "n_correct")))
            self.hours.fold(partial, HOUR_KEYS, lambda: [F.sum(c).alias(c) for c in HOUR_TOTALS], epoch)
        finally:
            preds.unpersist()

    def close(self) -> None:
        self.vocab.unpersist()


def run_evaluation(spark: SparkSession, folder: str, job: str, batch_size: int = 500, root: str | None = None,
                   max_files_per_trigger: int | None = None) -> tuple[StreamEvaluation, Landing]:
    root = root or output_dir(spark, job)
    evaluation = StreamEvaluation(spark, folder, root, batch_size)
    try:
        landing = run_stream(spark, line_source(spark, folder, max_files_per_trigger), root, [evaluation])
    finally:
        evaluation.close()
    return evaluation, landing


def evaluate_on_stream(spark: SparkSession, folder: str, batch_size: int = 500,
                root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per test envelope and classifier: records, correct predictions, accuracy."""
    evaluation, landing = run_evaluation(spark, folder, "evaluate_on_stream", batch_size,
                                         root=root, max_files_per_trigger=max_files_per_trigger)
    return landing.current(evaluation.envelopes).select("line_id", "model", "n", "n_correct", "accuracy")


def scored_envelopes(evaluation: StreamEvaluation, landing: Landing) -> DataFrame:
    """Per-envelope accuracy with the time each line first arrived."""
    return landing.current(evaluation.envelopes).drop("epoch").join(landing.first_arrivals(), "line_id")


def stream_hourly_accuracy(spark: SparkSession, folder: str, batch_size: int = 500,
                root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored-model accuracy per hour of first arrival, late lines included.
    Each micro-batch rewrites the hours that it touches and no others."""
    evaluation, _ = run_evaluation(spark, folder, "stream_hourly_accuracy", batch_size,
                                   root=root, max_files_per_trigger=max_files_per_trigger)
    hours = evaluation.hours.latest(HOUR_KEYS).where("envelopes > 0").drop("epoch")
    return hours.withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n")))


def stream_classification_report(spark: SparkSession, folder: str, batch_size: int = 500,
                                 root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Precision, recall, F1 and support of the stored logistic model per test
    envelope: both classes, accuracy, macro and weighted averages."""
    evaluation, landing = run_evaluation(spark, folder, "stream_classification_report", batch_size,
                                         root=root, max_files_per_trigger=max_files_per_trigger)
    return landing.current(evaluation.reports).drop("epoch")


def stream_confusion_matrix(spark: SparkSession, folder: str, batch_size: int = 500,
                            root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """True-by-predicted counts of the stored logistic model per test
    envelope, all four cells, zero cells included: the stream form of the
    batch confusion matrix, for watching ham wrongly flagged as spam."""
    evaluation, landing = run_evaluation(spark, folder, "stream_confusion_matrix", batch_size,
                                         root=root, max_files_per_trigger=max_files_per_trigger)
    return landing.current(evaluation.confusion).select("line_id", "label", "prediction", "n")


def stream_running_accuracy(spark: SparkSession, folder: str, batch_size: int = 500,
                            root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per stored classifier and scored test envelope, in order of first
    arrival: envelopes so far, the running unweighted mean of envelope
    accuracies in percent (what the evaluator reports after each envelope)
    and the pooled accuracy of all records so far. The running sums are
    range-partitioned on (model, arrival), so no model's history sits in
    one task."""
    evaluation, landing = run_evaluation(spark, folder, "stream_running_accuracy", batch_size,
                                         root=root, max_files_per_trigger=max_files_per_trigger)
    per_env = (scored_envelopes(evaluation, landing)
               .select("model", "line_id", "first_received_at", "n", "n_correct", "accuracy",
                       F.lit(1).cast("bigint").alias("one")))
    run = running_totals(per_env, ["model"], ["first_received_at", "line_id"],
                         ["accuracy", "one", "n", "n_correct"])
    return run.select("model", "line_id", "first_received_at", F.col("run_one").alias("envelopes"),
                      (F.col("run_accuracy") * 100 / F.col("run_one")).alias("running_mean_pct"),
                      F.try_divide(F.col("run_n_correct"), F.col("run_n")).alias("pooled_accuracy"))


def model_comparison_report(spark: SparkSession, folder: str,
                root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per classifier: envelopes scored, mean and pooled accuracy in percent,
    and the accuracy of the latest-arriving envelope."""
    evaluation, landing = run_evaluation(spark, folder, "model_comparison_report", 500,
                                          root=root, max_files_per_trigger=max_files_per_trigger)
    return scored_envelopes(evaluation, landing).groupBy("model").agg(
        F.count(F.lit(1)).alias("envelopes"),
        (F.avg("accuracy") * 100).alias("mean_accuracy_pct"),
        (F.sum("n_correct") * 100 / F.sum("n")).alias("pooled_accuracy_pct"),
        F.max_by("accuracy", F.struct("first_received_at", "line_id")).alias("last_accuracy"))


# Learning from the training stream ------------------------------------------

NB_STATE = "label double, n bigint, s array<double>, q array<double>"


def stream_gaussian_nb(spark: SparkSession, folder: str,
                root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Gaussian naive Bayes kept current from the training stream: class
    moment sums fold into a versioned state per micro-batch, and the model
    (population variances, no smoothing) is finished from the last version."""
    root = root or output_dir(spark, "stream_gaussian_nb")
    vocab = frozen_vocabulary(spark, folder)
    state = EpochTable(spark, f"{root}/nb_state", NB_STATE)

    def handle(new_lines, accepted, epoch):
        recs = labelled(record_changes(spark, root, epoch), "train").select("line_id", "pos", "feature1", "label", "sign")
        feats = features.featurize(recs, vocab, ["line_id", "pos", "label", "sign"])
        partial = naive_bayes.class_sums(feats, ["label", "sign"]).select("label", (F.col("n") * F.col("sign")).alias("n"), *(
            F.transform(c, lambda x: x * F.col("sign")).alias(c) for c in ("s", "q")))
        state.fold(partial, ["label"], lambda: [
            F.sum("n").cast("bigint").alias("n"),
            as_array(vector_sum(F.col("s"))).alias("s"),
            as_array(vector_sum(F.col("q"))).alias("q")], epoch)

    try:
        run_stream(spark, line_source(spark, folder, max_files_per_trigger), root, [handle])
    finally:
        vocab.unpersist()
    final = naive_bayes.finish(state.latest(["label"]), ["label"])
    total = final.agg(F.sum("n")).first()[0]
    return final.select("label", "n", (F.col("n") / F.lit(total)).alias("prior"), "mean", "variance")


KMEANS_STATE = "step bigint, line_id bigint, cluster int, centre array<double>, count double"


def newest_centres(saved: DataFrame) -> DataFrame:
    """The centres after the last envelope. A micro-batch saves one set for
    each of its envelopes, so the step decides and not the epoch."""
    last = saved.agg(F.max("step")).first()[0]
    return saved.where(F.col("step") == F.lit(last))


def stream_kmeans(spark: SparkSession, folder: str, batch_size: int = 500,
                root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored two-centre k-means updated envelope by envelope, in order of
    first arrival, with centres and counts saved after every envelope."""
    root = root or output_dir(spark, "stream_kmeans")
    stored = sm.load(tables.read(spark, folder, "model_weights"), "kmeans", batch_size)
    start = (sm.kmeans_centres(stored), [stored.scalar("count", s) for s in stored.slots("count")])
    vocab = frozen_vocabulary(spark, folder)
    state = EpochTable(spark, f"{root}/kmeans_state", KMEANS_STATE)

    def resume(epoch):
        last = newest_centres(state.before(epoch)).orderBy("cluster").collect()
        if not last:
            return [list(c) for c in start[0]], list(start[1]), 0
        return [list(r.centre) for r in last], [r["count"] for r in last], int(last[0].step) + 1

    def handle(new_lines, accepted, epoch):
        recs = labelled(accepted, "train").select("line_id", "pos", "feature1", "label")
        centres, counts, base = resume(epoch)
        steps = arrival_steps(new_lines, recs, base)
        feats = features.featurize(recs, vocab, ["line_id", "pos", "label"])
        states, saved = {0: sequential.Models(km_c=np.array(centres), km_n=np.array(counts))}, []
        for chunk in in_chunks(spark, learner_rows(feats, steps), "stream_kmeans"):
            sequential.advance(chunk, states, ("kmeans",), score=False, on_step=lambda _, step, m: saved.extend(
                (step, k, m.km_c[k].tolist(), float(m.km_n[k])) for k in (0, 1)))
        versions = spark.createDataFrame(saved, "step bigint, cluster int, centre array<double>, count double")
        state.write(versions.join(steps, "step").select("step", "line_id", "cluster", "centre", "count"), epoch)

    try:
        run_stream(spark, line_source(spark, folder, max_files_per_trigger), root, [handle])
    finally:
        vocab.unpersist()
    return newest_centres(state.read()).select("cluster", "centre", "count")


TRAIN_METRICS = "line_id bigint, model string, n bigint, n_correct bigint"


class StreamTrainer:
    """Five models carried across training envelopes, one update per envelope
    in order of first arrival. The raw model state is saved after every
    micro-batch (and a version of all five models after every envelope), so a
    replayed micro-batch starts from the same state and rewrites the same
    rows."""

    def __init__(self, spark: SparkSession, folder: str, root: str, seed: int = 1):
        self.spark, self.seed = spark, seed
        self.vocab = frozen_vocabulary(spark, folder)
        self.state = EpochTable(spark, f"{root}/state", sequential.STATE_SCHEMA)
        self.metrics = EpochTable(spark, f"{root}/metrics", TRAIN_METRICS)
        self.versions = VersionWriter(spark, f"{root}/versions")
        self.root = root
        self.current: sequential.Models | None = None

    def resume(self, epoch: int) -> sequential.Models:
        last = self.state.before(epoch).orderBy(F.col("epoch").desc()).limit(1).collect()
        if not last:
            return sequential.Models(mlp=neural.init_weights(seed=self.seed))
        return sequential.from_row(last[0])

    def __call__(self, new_lines: DataFrame, accepted: DataFrame, epoch: int) -> None:
        recs = labelled(accepted, "train").select("line_id", "pos", "feature1", "label")
        models = self.resume(epoch)
        steps = arrival_steps(new_lines, recs, models.steps)
        feats = features.featurize(recs, self.vocab, ["line_id", "pos", "label"])
        states, out, save = {0: models}, [], self.versions.of(epoch)
        for chunk in in_chunks(self.spark, learner_rows(feats, steps), "train_on_stream"):
            out += sequential.advance(chunk, states, seed=self.seed, save=save)
        if out:
            self.save(out, steps, states[0], epoch)

    def save(self, scored: list[tuple], steps: DataFrame, models: sequential.Models, epoch: int) -> None:
        """The micro-batch's metrics, under their envelopes' ids, and its last state."""
        found = self.spark.createDataFrame([r[1:] for r in scored], "step bigint, n bigint, model string, n_correct bigint")
        self.metrics.write(found.join(steps, "step").select("line_id", "model", "n", "n_correct"), epoch)
        self.state.write(self.spark.createDataFrame([sequential.to_row(models)], sequential.STATE_SCHEMA), epoch)
        self.current = models

    def close(self) -> None:
        self.vocab.unpersist()
        if self.current is not None:
            ModelRegistry(self.spark).save("train_on_stream", self.current)


def train_on_stream(spark: SparkSession, folder: str, seed: int = 1,
                root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per training envelope and classifier: records and how many the
    just-updated model classifies correctly."""
    root = root or output_dir(spark, "train_on_stream")
    trainer = StreamTrainer(spark, folder, root, seed)
    try:
        run_stream(spark, line_source(spark, folder, max_files_per_trigger), root, [trainer])
    finally:
        trainer.close()
    return trainer.metrics.read().select("line_id", "model", "n", "n_correct")

