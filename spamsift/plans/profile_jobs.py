"""Data-health and text-statistics jobs over landed messages and vectors,
and the count-vector vocabulary with its term models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions import text
from spamsift.functions.sizing import broadcast_if_small
from spamsift.functions.vectors import WIDTH, as_array, literal, vector_sum
from spamsift.operators import features, vocabulary
from spamsift.plans import text_jobs
from spamsift.session import output_dir
from spamsift.sources import tables

# Reference SQL (DuckDB, tables as views) for the profile jobs.
LABEL_BALANCE_SQL = """
WITH m AS (SELECT DISTINCT msg_id, batch_id, feature1, feature2 FROM messages),
c AS (SELECT batch_id, count(*) AS n,
             count(*) FILTER (WHERE feature1 IS NOT NULL AND feature2 = 'ham') AS n_ham,
             count(*) FILTER (WHERE feature1 IS NOT NULL AND feature2 = 'spam') AS n_spam
      FROM m GROUP BY batch_id)
SELECT batch_id, n, n_ham, n_spam, n - n_ham - n_spam AS n_unusable,
       CASE WHEN n_ham + n_spam = 0 THEN NULL ELSE n_ham = 0 OR n_spam = 0 END AS one_class
FROM c
"""

LENGTH_PROFILE_SQL = f"""
WITH m AS (SELECT DISTINCT msg_id, feature1, feature2 FROM messages
           WHERE feature1 IS NOT NULL AND feature2 IN ('ham', 'spam')),
t AS (SELECT feature2 AS label, length(feature1) AS chars,
             {text.TOKENS_SQL_EXPR.format('feature1')} AS tokens FROM m),
f AS (SELECT label, chars, len(tokens) AS nt,
             len(list_filter(tokens, lambda w: NOT list_contains({text.STOP_WORDS_SQL}, w))) AS nf
      FROM t)
SELECT label, count(*) AS messages, CAST(min(nt) AS INTEGER) AS min_tokens,
       CAST(max(nt) AS INTEGER) AS max_tokens, avg(nt) AS avg_tokens, avg(nf) AS avg_filtered,
       avg(chars) AS avg_chars, count(*) FILTER (WHERE nf = 0) AS no_tokens
FROM f GROUP BY label
"""

TOP_SPAM_SENDERS_SQL = """
WITH m AS (SELECT DISTINCT msg_id, sender, feature2 FROM messages
           WHERE sender IS NOT NULL AND feature2 IN ('ham', 'spam')),
s AS (SELECT lower(regexp_replace(sender, '^\\s+|\\s+$', '', 'g')) AS sender, count(*) AS messages,
             count(*) FILTER (WHERE feature2 = 'spam') AS spam
      FROM m GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY spam DESC, sender) AS INTEGER) AS rank, sender, messages, spam
      FROM s)
SELECT * FROM r WHERE rank <= 10
"""

SENDER_DAY_SQL = """
WITH m AS (SELECT DISTINCT msg_id, sender, received_at, feature2 FROM messages
           WHERE sender IS NOT NULL AND feature2 IN ('ham', 'spam'))
SELECT lower(regexp_replace(sender, '^\\s+|\\s+$', '', 'g')) AS sender,
       CAST(date_trunc('day', received_at) AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE feature2 = 'spam') AS spam,
       count(*) FILTER (WHERE feature2 = 'spam') / count(*) AS spam_share
FROM m GROUP BY 1, 2
"""

TERM_VOCABULARY_SQL = f"""
WITH m AS (SELECT DISTINCT msg_id, feature1 FROM messages WHERE feature1 IS NOT NULL),
w AS (SELECT msg_id, unnest(list_filter({text.TOKENS_SQL_EXPR.format('feature1')},
                                        lambda w: NOT list_contains({text.STOP_WORDS_SQL}, w))) AS term
      FROM m),
c AS (SELECT term, count(DISTINCT msg_id) AS doc_freq, count(*) AS total_count FROM w GROUP BY term),
r AS (SELECT term, CAST(row_number() OVER (ORDER BY total_count DESC, term) - 1 AS INTEGER) AS rank,
             doc_freq, total_count
      FROM c WHERE doc_freq >= 5)
SELECT * FROM r WHERE rank < 10000
"""


def _docs(spark, folder, usable: bool = False) -> DataFrame:
    if usable:
        df = tables.usable_messages(spark, folder)
    else:
        df = tables.messages(spark, folder, "feature1").where(F.col("feature1").isNotNull())
    return features.add_filtered(df)


def _counts(spark, folder):
    return vocabulary.term_counts(_docs(spark, folder))


def term_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 10,000 most frequent filtered terms found in at least five messages."""
    return vocabulary.vocabulary(_counts(spark, folder))


def count_vectorize(spark: SparkSession, folder: str) -> DataFrame:
    """Per message, the count of each vocabulary term it contains."""
    counts = _counts(spark, folder)
    return vocabulary.in_vocabulary(counts, vocabulary.vocabulary(counts)).select("msg_id", "term", "count")


def _labelled_counts(spark, folder):
    docs = _docs(spark, folder, usable=True)
    counts = vocabulary.term_counts(docs, keep=("label",))
    vocab = vocabulary.vocabulary(_counts(spark, folder))
    return docs, counts, vocab


def multinomial_nb_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes on term counts: log priors and smoothed log term probabilities."""
    docs, counts, vocab = _labelled_counts(spark, folder)
    return vocabulary.multinomial_fit(counts, docs, vocab)


def top_spam_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty vocabulary terms most indicative of spam by smoothed log-odds."""
    _, counts, vocab = _labelled_counts(spark, folder)
    return vocabulary.top_log_odds(counts, vocab)


def label_balance_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Ham, spam and unusable counts per landed batch, flagging one-class batches."""
    df = tables.messages(spark, folder, "batch_id", "feature1", "feature2")
    ok = F.col("feature1").isNotNull()
    ham, spam = ok & (F.col("feature2") == "ham"), ok & (F.col("feature2") == "spam")
    agg = df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(ham, 1)).alias("n_ham"),
                                     F.count(F.when(spam, 1)).alias("n_spam"))
    return agg.select("batch_id", "n", "n_ham", "n_spam",
                      (F.col("n") - F.col("n_ham") - F.col("n_spam")).alias("n_unusable"),
                      F.when(F.col("n_ham") + F.col("n_spam") == 0, F.lit(None).cast("boolean"))
                      .otherwise((F.col("n_ham") == 0) | (F.col("n_spam") == 0)).alias("one_class"))


def message_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Token, filtered-token and character counts of messages, by label."""
    df = tables.usable_messages(spark, folder)
    toks = text.tokens(F.col("feature1"))
    sized = df.select(F.col("feature2").alias("label"), F.size(toks).alias("t"),
                      F.size(text.without_stop_words(toks)).alias("f"),
                      F.char_length("feature1").alias("c"))
    return sized.groupBy("label").agg(
        F.count(F.lit(1)).alias("messages"), F.min("t").cast("int").alias("min_tokens"),
        F.max("t").cast("int").alias("max_tokens"), F.avg("t").alias("avg_tokens"),
        F.avg("f").alias("avg_filtered"), F.avg("c").alias("avg_chars"),
        F.count(F.when(F.col("f") == 0, 1)).alias("no_tokens"))


def _unknown_counts(docs: DataFrame, word_vectors: DataFrame, key: str) -> DataFrame:
    words = broadcast_if_small(word_vectors.select("word", F.lit(True).alias("_known")))
    toks = docs.select(key, F.explode("filtered_words").alias("word")).join(words, "word", "left")
    agg = toks.groupBy(key).agg(F.count(F.lit(1)).alias("tokens"),
                                F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown"))
    return docs.select(key).distinct().join(agg, key, "left").select(
        key, F.coalesce("tokens", F.lit(0)).alias("tokens"), F.coalesce("unknown", F.lit(0)).alias("unknown")
    ).withColumn("unknown_share", F.try_divide(F.col("unknown"), F.col("tokens")))


def unknown_word_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the share of filtered tokens missing from the frozen word vectors."""
    docs = features.add_filtered(tables.messages(spark, folder, "batch_id", "feature1")
                                 .where(F.col("feature1").isNotNull()))
    return _unknown_counts(docs, tables.read(spark, folder, "word_vectors"), "batch_id")


def batch_centroid_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity of each batch's mean document vector with the overall mean."""
    feats = text_jobs.feature_table(spark, folder)
    per = (feats.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"),
                                         vector_sum(F.col("features")).alias("_s"))
           .select("batch_id", "rows", as_array(F.col("_s")).alias("s")).checkpoint())
    tot = per.agg(F.sum("rows").alias("n"), vector_sum(F.col("s")).alias("s")).first()
    if tot is None or not tot.n:
        return per.select("batch_id", "rows", F.lit(None).cast("double").alias("cosine"))
    overall = [v / tot.n for v in tot.s.toArray().tolist()]
    o_norm = math.sqrt(sum(v * v for v in overall))
    mean = F.transform("s", lambda v: v / F.col("rows"))
    dotp = F.aggregate(F.zip_with(mean, literal(overall), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    norm = F.sqrt(F.aggregate(mean, F.lit(0.0), lambda a, b: a + b * b))
    cos = F.when((norm == 0) | F.lit(o_norm == 0), F.lit(None).cast("double")).otherwise(
        dotp / (norm * F.lit(o_norm or 1.0)))
    return per.select("batch_id", "rows", cos.alias("cosine"))


def _sender() -> F.Column:
    return F.lower(F.regexp_replace(F.col("sender"), r"^\s+|\s+$", ""))


def top_spam_senders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten senders (trimmed, case-folded) with the most spam messages."""
    df = (tables.messages(spark, folder, "sender", "feature2")
          .where(F.col("sender").isNotNull() & F.col("feature2").isin(*tables.LABELS)))
    agg = df.groupBy(_sender().alias("sender")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("feature2") == "spam", 1)).alias("spam"))
    top = agg.orderBy(F.col("spam").desc(), "sender").limit(k)
    w = Window.orderBy(F.col("spam").desc(), "sender")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sender", "messages", "spam")


def sender_spam_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised sender and UTC day of arrival: usable messages, spam
    and spam share, to spot senders turning spammy. Per-task partial counts
    absorb the bulk sender before the shuffle."""
    df = (tables.messages(spark, folder, "sender", "received_at", "feature2")
          .where(F.col("sender").isNotNull() & F.col("feature2").isin(*tables.LABELS)))
    agg = df.groupBy(_sender().alias("sender"), F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("feature2") == "spam", 1)).alias("spam"))
    return agg.withColumn("spam_share", F.col("spam") / F.col("messages"))


def approx_top_senders(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Senders with at least 1% of messages. Per-sender counts are partial-
    aggregated in every task, so even the bulk sender costs one row per task;
    the counts are exact, well inside the allowed error."""
    df = tables.messages(spark, folder, "sender").where(F.col("sender").isNotNull())
    agg = df.groupBy(_sender().alias("sender")).agg(F.count(F.lit(1)).alias("messages")).checkpoint()
    n = agg.agg(F.sum("messages")).first()[0] or 0
    return agg.where(F.col("messages") >= F.lit(share * n))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of token counts per label
    (Greenwald-Khanna summaries, rank error at most 1/10,000 of the rows)."""
    df = tables.usable_messages(spark, folder).select(
        F.col("feature2").alias("label"), F.size(text.tokens(F.col("feature1"))).alias("t"))
    q = F.percentile_approx("t", [0.5, 0.9, 0.99], 10000)
    return df.groupBy("label").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "label", "messages", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct filtered terms per label and overall (HyperLogLog++, 1% rsd)."""
    docs = _docs(spark, folder, usable=True)
    terms = docs.select(F.col("feature2").alias("label"), F.explode("filtered_words").alias("term"))
    per = terms.groupBy("label").agg(F.approx_count_distinct("term", 0.01).alias("distinct_terms"))
    labels = spark.createDataFrame([(l,) for l in tables.LABELS], "label string")
    per = labels.join(per, "label", "left").select("label", F.coalesce("distinct_terms", F.lit(0)).alias("distinct_terms"))
    overall = terms.agg(F.approx_count_distinct("term", 0.01).alias("distinct_terms")).select(
        F.lit("all").alias("label"), "distinct_terms")
    return per.unionByName(overall)


def vector_quality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled vectors unfit for training with the first failing reason and
    the number of delivered copies; the quarantine table is written first."""
    raw = tables.read(spark, folder, "labelled_vectors")
    feats, label = F.col("features"), F.col("label")
    reason = (F.when(feats.isNull(), "null_features")
              .when(F.size(feats) != WIDTH, "wrong_width")
              .when(F.exists(feats, lambda v: F.isnan(v)), "nan_value")
              .when(label.isNull() | ~label.isin(0.0, 1.0), "bad_label"))
    # Copies of a row are identical, so only unfit ones need to meet.
    unfit = raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
    bad = (unfit.groupBy("row_id").agg(F.first(F.struct("batch_id", "reason", "label", "features")).alias("r"),
                                       F.count(F.lit(1)).alias("copies"))
           .select("row_id", "r.*", "copies"))
    path = output_dir(spark, "vector_quality_check")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("row_id", "batch_id", "reason", "copies")
