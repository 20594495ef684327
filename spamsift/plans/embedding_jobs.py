"""Jobs that learn word vectors: the frozen vectors for later scoring, and
the trainers that refit vectors on every envelope before updating the
classifiers (the original trainer's behaviour, kept for comparison with
frozen features)."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions.ordering import with_ordinal
from spamsift.functions.sizing import broadcast_if_small
from spamsift.functions.vectors import WIDTH
from spamsift.operators import features, metrics, neural, sequential, word_vectors
from spamsift.operators import stored_models as sm
from spamsift.plans import ingest_jobs, stream_jobs, text_jobs
from spamsift.plans.registry import USUAL_BATCH, ModelRegistry
from spamsift.plans.staging import in_chunks
from spamsift.plans.versions import VersionWriter
from spamsift.session import output_dir
from spamsift.sources import envelopes
from spamsift.streaming.landing import run_stream
from spamsift.streaming.store import EpochTable

TRAIN_METRICS = "line_id bigint, model string, n bigint, n_correct bigint"


def fit_word_vectors(spark: SparkSession, folder: str, seed: int = word_vectors.SEED,
                     partitions: int | None = None) -> DataFrame:
    """Skip-gram vectors over the filtered tokens of every message, saved as a
    frozen model with its seed; returns word, count and vector.

    Spark's Word2Vec trains `partitions` model replicas and averages them;
    the default is the session's parallelism so training time shrinks with
    the cluster.
    """
    parts = partitions or spark.sparkContext.defaultParallelism
    corpus = text_jobs.remove_stop_words(spark, folder).select("filtered_words")
    model = word_vectors.fit(corpus, seed=seed, partitions=parts)
    path = output_dir(spark, "fit_word_vectors")
    if model is None:
        return spark.createDataFrame([], "word string, count bigint, vector array<double>")
    word_vectors.save(model, path, seed, parts)
    counts = word_vectors.word_counts(corpus)
    vecs = word_vectors.vectors(model)
    (vecs.join(counts, "word").select("word", F.col("count").cast("bigint"), "vector")
     .write.mode("overwrite").parquet(f"{path}/vectors"))
    return spark.read.parquet(f"{path}/vectors")


ANCHOR_TEXT = "ham"

# Either a word of an envelope with its vector, or a record with its features.
REFITTED = "step bigint, key bigint, word string, pos int, label double, vector array<double>"


def refit(anchor: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """applyInPandas body: word vectors learned from one envelope's texts, and its
    usable records embedded with them. Nothing when no word is frequent enough."""
    def run(envelope: pd.DataFrame) -> pd.DataFrame:
        envelope = envelope.sort_values("pos", kind="stable")
        texts = [list(words) for words in envelope["filtered_words"]]
        found = word_vectors.fit_sentences(texts + [[ANCHOR_TEXT]] if anchor else texts)
        out = [(w, None, None, v) for w, v in found.items()]
        if found:
            out += [(None, pos, label, sum((found[w] for w in words if w in found), np.zeros(WIDTH)) / max(len(words), 1))
                    for words, usable, pos, label in zip(texts, envelope["usable"], envelope["pos"], envelope["label"]) if usable]
        rows = pd.DataFrame(out, columns=["word", "pos", "label", "vector"]).astype({"pos": "Int32", "label": "Float64"})
        return rows.assign(step=envelope["step"].iloc[0], key=envelope["key"].iloc[0])[["step", "key", "word", "pos", "label", "vector"]]
    return run


class RefitTrainer(stream_jobs.StreamTrainer):
    """Classifiers updated envelope by envelope, each envelope embedded with
    word vectors fitted on its own filtered tokens.

    With `fresh`, every envelope starts from untrained models. With `anchor`,
    a row whose three fields read `ham` joins the envelope's corpus, so the
    label numbering always has ham, and rows whose text is exactly `ham` are
    then left out of training, as the original trainer did. An envelope
    whose words never reach the minimum count has no vectors: it reports n
    with null n_correct and leaves the models as they were.
    """

    def __init__(self, spark: SparkSession, root: str, seed: int = 1, fresh: bool = False,
                 anchor: bool = False):
        self.spark, self.seed, self.root = spark, seed, root
        self.fresh, self.anchor = fresh, anchor
        self.state = EpochTable(spark, f"{root}/state", sequential.STATE_SCHEMA)
        self.metrics = EpochTable(spark, f"{root}/metrics", TRAIN_METRICS)
        self.versions = VersionWriter(spark, f"{root}/versions")
        self.current = None

    def new_models(self) -> sequential.Models:
        return sequential.Models(mlp=neural.init_weights(seed=self.seed))

    def train(self, recs: DataFrame, steps: DataFrame, models: sequential.Models, epoch: int,
              step_key: str = "line_id") -> list[tuple]:
        """Update `models` over the envelopes of `recs` (step_key, pos,
        feature1, label) in order of `steps` (step_key, step); returns (key, model, n, n_correct).

        The envelopes get their vectors side by side, each in the task that holds
        it. With fresh models they are also learned side by side.
        """
        usable = F.col("feature1") != F.lit(ANCHOR_TEXT) if self.anchor else F.lit(True)
        rows = (features.add_filtered(recs).join(broadcast_if_small(steps), step_key)
                .select("step", F.col(step_key).alias("key"), "pos", "label", usable.alias("usable"), "filtered_words").checkpoint())
        path = output_dir(self.spark, "refit_vectors")
        # A fixed number of partitions: the texts are small, but the fits take long.
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.repartition(parts, "step").groupBy("step").applyInPandas(refit(self.anchor), REFITTED).write.parquet(path)
        feats = self.spark.read.schema(REFITTED).parquet(path).where("word is null").select(
            (F.col("key") if self.fresh else F.lit(0).cast("bigint")).alias("seq"), "step", F.xxhash64("key", "pos").alias("row"),
            F.col("vector").alias("features"), "label")
        save = self.versions.of(epoch)
        if self.fresh:
            scored = sequential.advance(feats, {}, seed=self.seed, save=save, new=self.new_models())
        else:
            states, scored = {0: models}, []
            for chunk in in_chunks(self.spark, feats, "refit_envelopes"):
                scored += sequential.advance(chunk, states, seed=self.seed, save=save)
            self.current = states[0]
        correct = {(step, name): right for _, step, _, name, right in scored}
        counts = rows.groupBy("step").agg(F.count_if("usable").alias("n"))
        return [(r[step_key], name, r.n or 0, correct.get((r.step, name)))
                for r in steps.join(counts, "step", "left").collect() for name in sequential.CLASSIFIERS]

    def __call__(self, new_lines: DataFrame, accepted: DataFrame, epoch: int) -> None:
        recs = stream_jobs.labelled(accepted, "train").select("line_id", "pos", "feature1", "label")
        models = self.resume(epoch)
        steps = stream_jobs.arrival_steps(new_lines, recs, models.steps)
        rows = self.train(recs, steps, models, epoch)
        if not rows:
            return
        self.metrics.write(self.spark.createDataFrame(rows, TRAIN_METRICS), epoch)
        self.state.write(self.spark.createDataFrame([sequential.to_row(self.current)], sequential.STATE_SCHEMA), epoch)

    def close(self) -> None:
        pass


def train_with_refit_features(spark: SparkSession, folder: str, seed: int = 1,
                root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream trainer with word vectors refitted on every envelope."""
    root = root or output_dir(spark, "train_with_refit_features")
    trainer = RefitTrainer(spark, root, seed)
    run_stream(spark, stream_jobs.line_source(spark, folder, max_files_per_trigger), root, [trainer])
    return trainer.metrics.read().select("line_id", "model", "n", "n_correct")


def reference_replica_train(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """The original trainer step for step: in each one-second trigger of the
    training stream only the first line is used; it is trained on with an
    anchor row, vectors refitted on that line alone and fresh models, and
    the training accuracy of each model is reported per trigger.

    A line that is first in several triggers is trained on in each of them,
    as the original did. Rejected records are left out (the original job
    failed on them).
    """
    firsts = ingest_jobs.first_envelope_per_trigger(spark, folder).where(F.col("stream") == "train")
    lines = ingest_jobs.unique_lines(spark, folder).select("line_id", "stream", "value")
    verdicts = envelopes.validate(firsts.select("trigger_start", "line_id").join(lines, "line_id"),
                                  keep=("trigger_start", "line_id", "stream"))
    recs = (envelopes.accepted(verdicts)
            .withColumn("label", F.when(F.col("feature2") == "spam", 1.0).otherwise(0.0))
            .select("trigger_start", "line_id", "pos", "feature1", "label"))
    triggers = with_ordinal(firsts.select("trigger_start", "line_id"), ["trigger_start"], name="trigger")
    recs = recs.join(triggers.select("trigger_start", "trigger"), "trigger_start").drop("trigger_start")
    root = output_dir(spark, "reference_replica_train")
    trainer = RefitTrainer(spark, root, seed, fresh=True, anchor=True)
    steps = triggers.select("trigger", F.col("trigger").alias("step"))
    rows = trainer.train(recs, steps, trainer.new_models(), 0, step_key="trigger")
    out = spark.createDataFrame(rows, "trigger bigint, model string, n bigint, n_correct bigint")
    out.write.mode("overwrite").parquet(f"{root}/metrics")
    return (spark.read.parquet(f"{root}/metrics").join(triggers, "trigger")
            .select("trigger_start", "line_id", "model", "n", "n_correct"))


EVALUATION = "model string, envelopes bigint, n bigint, mean_accuracy_pct double, pooled_accuracy_pct double"


def learned_side_by_side(chunks: list[DataFrame], seed: int) -> sequential.Models:
    """The five models after all batches of one sequence (seq 0). The network takes longer
    than all others and shares nothing with them, so it learns in tasks of its own."""
    def learned(learners: tuple[str, ...]) -> sequential.Models:
        states = {0: sequential.Models(mlp=neural.init_weights(seed=seed))}
        for chunk in chunks:
            sequential.advance(chunk, states, learners, seed=seed, score=False)
        return states[0]

    with ThreadPoolExecutor(2) as pool:
        network, others = pool.map(learned, (("mlp",), tuple(name for name in sequential.LEARNERS if name != "mlp")))
    return replace(others, mlp=network.mlp)


def train_and_evaluate_streams(spark: SparkSession, folder: str, seed: int = 1, root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole way from the two streams to a comparison of the classifiers.

    Word vectors are learned from the texts of the training stream and frozen.
    The five models learn its envelopes in order of first arrival and are saved
    with the vectors. What was saved is loaded again and scores the test stream;
    accuracy, confusion counts and class report of each test envelope are written
    beside the landed records.
    """
    job = "train_and_evaluate_streams"
    root = root or output_dir(spark, job)
    landing = run_stream(spark, stream_jobs.line_source(spark, folder, max_files_per_trigger), root)
    # Several steps need the words of a text, and none the text itself.
    accepted = features.add_filtered(landing.current(landing.accepted)).select(
        "line_id", "stream", "pos", "feature2", "first_received_at", "filtered_words").checkpoint()
    train, test = (stream_jobs.labelled(accepted, name) for name in ("train", "test"))
    fitted = None if train.isEmpty() or test.isEmpty() else word_vectors.fit(train, seed=word_vectors.SEED, partitions=spark.sparkContext.defaultParallelism)
    if fitted is None:
        return spark.createDataFrame([], EVALUATION)
    order = with_ordinal(train.select("line_id", "first_received_at").distinct(), ["first_received_at", "line_id"])
    keys = ["line_id", "pos", "label"]
    feats = features.embed(train, word_vectors.vectors(fitted), keys).select(*keys, F.col("vector").alias("features"))
    rows = stream_jobs.learner_rows(feats, order.select("line_id", F.col("ordinal").alias("step")))
    registry = ModelRegistry(spark)
    registry.save(job, learned_side_by_side(list(in_chunks(spark, rows, job)), seed), word_vectors=word_vectors.vectors(fitted))

    saved = registry.newest(job)
    scored = sm.predictions_of_words(test, saved.word_vectors, sm.load_all(saved.weights, USUAL_BATCH), keys, ["line_id", "label"]).checkpoint()
    metrics.accuracy(scored, ["line_id", "model"]).write.parquet(f"{root}/test_accuracy")
    cells = metrics.confusion(scored.where("model = 'logistic'"), ["line_id"])
    cells.write.parquet(f"{root}/test_confusion")
    metrics.class_report(cells, ["line_id"]).write.parquet(f"{root}/test_report")
    per_line = spark.read.parquet(f"{root}/test_accuracy")
    totals = per_line.groupBy("model").agg(F.sum("n").alias("n"))
    return (metrics.mean_and_pooled(per_line, ["model"]).join(totals, "model")
            .select("model", F.col("batches").alias("envelopes"), "n", "mean_accuracy_pct", "pooled_accuracy_pct"))
