"""Count-vector vocabulary, sparse term counts and term-based models."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VOCAB_SIZE = 10_000
MIN_DOC_FREQ = 5


def term_counts(docs: DataFrame, key: str = "msg_id", words: str = "filtered_words",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, keep..., term, count): occurrences of each term in each document."""
    return (docs.select(key, *keep, F.explode(words).alias("term"))
            .groupBy(key, *keep, "term").agg(F.count(F.lit(1)).cast("int").alias("count")))


def vocabulary(counts: DataFrame, size: int = VOCAB_SIZE, min_df: int = MIN_DOC_FREQ) -> DataFrame:
    """The `size` most frequent terms with doc_freq >= min_df, ranked by
    total count descending then term. The top-k is taken per partition and
    merged, so only `size` rows per task move; ranks are numbered inside
    that bounded set."""
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"),
                                       F.sum("count").cast("bigint").alias("total_count"))
    top = (stats.where(F.col("doc_freq") >= min_df)
           .orderBy(F.col("total_count").desc(), F.col("term").asc()).limit(size))
    w = Window.orderBy(F.col("total_count").desc(), F.col("term").asc())
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("rank"),
                      "doc_freq", "total_count")


def in_vocabulary(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Term counts restricted to the vocabulary (at most `size` rows, so the
    vocabulary side is broadcast)."""
    return counts.join(F.broadcast(vocab.select("term")), "term", "left_semi")


def class_term_totals(counts: DataFrame) -> DataFrame:
    """(term, label, total) over labelled term counts."""
    return counts.groupBy("term", "label").agg(F.sum("count").cast("bigint").alias("total"))


def multinomial_fit(counts: DataFrame, docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Log priors (term null) and Laplace-smoothed log term probabilities per class."""
    v = vocab.count()
    priors = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    total = priors.agg(F.sum("n_c")).first()[0] or 0
    prior_rows = priors.select("label", F.lit(None).cast("string").alias("term"),
                               F.log(F.col("n_c") / F.lit(total)).alias("log_prob"))
    totals = class_term_totals(in_vocabulary(counts, vocab))
    per_class = totals.groupBy("label").agg(F.sum("total").alias("t_c"))
    # every (class, vocabulary term) pair, zero counts included: a term with no
    # occurrences in a class still gets its smoothed probability
    labels = [r.label for r in priors.select("label").collect()]
    pairs = vocab.select("term", F.explode(F.array(*[F.lit(l) for l in labels])).alias("label")) \
        if labels else vocab.select("term", F.lit(None).cast("double").alias("label")).limit(0)
    full = (pairs.join(totals, ["term", "label"], "left")
            .join(F.broadcast(per_class), "label", "left"))
    term_rows = full.select("label", "term", F.log((F.coalesce("total", F.lit(0)) + 1) /
                                                   (F.coalesce("t_c", F.lit(0)) + F.lit(v))).alias("log_prob"))
    return prior_rows.unionByName(term_rows)


def count_vectors(docs: DataFrame, vocab: DataFrame, words: str = "filtered_words") -> DataFrame:
    """Adds `vectors`: the occurrences of every vocabulary term in each document,
    as a sparse vector. No words are shuffled."""
    terms = [r.term for r in vocab.orderBy("rank").select("term").collect()]
    # No token is empty, so a vocabulary without terms gives vectors of one zero.
    return CountVectorizerModel.from_vocabulary(terms or [""], words, "vectors").setMinTF(1.0).transform(docs)


def multinomial_margins(docs: DataFrame, fitted: DataFrame, key: str = "msg_id") -> DataFrame:
    """Adds `margin`: how far the log joint of spam exceeds that of ham, under
    the rows of multinomial_fit. A document without vocabulary terms has that of
    the priors. A class that was not fitted is never the likelier one."""
    spam, ham = (F.sum(F.when(F.col("label") == label, F.col("log_prob"))) for label in (1.0, 0.0))
    weights = fitted.groupBy("term").agg(F.when(ham.isNull(), float("inf")).when(spam.isNull(), float("-inf")).otherwise(spam - ham).alias("weight"))
    prior = weights.where("term is null").first()
    told = (term_counts(docs, key).join(F.broadcast(weights.where("abs(weight) < double('inf')")), "term")
            .groupBy(key).agg(F.sum(F.col("count") * F.col("weight")).alias("told")))
    return docs.join(told, key, "left").withColumn("margin", F.lit(prior.weight if prior else 0.0) + F.coalesce("told", F.lit(0.0))).drop("told")


def top_log_odds(counts: DataFrame, vocab: DataFrame, k: int = 20) -> DataFrame:
    """The k vocabulary terms with the largest smoothed spam-over-ham log-odds."""
    v = vocab.count()
    totals = class_term_totals(in_vocabulary(counts, vocab))
    wide = totals.groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1.0, F.col("total"))).alias("spam_count"),
        F.sum(F.when(F.col("label") == 0.0, F.col("total"))).alias("ham_count"))
    full = vocab.select("term").join(wide, "term", "left").fillna(0, ["spam_count", "ham_count"])
    sums = full.agg(F.sum("spam_count").alias("S"), F.sum("ham_count").alias("H")).first()
    s_tot, h_tot = (sums.S or 0), (sums.H or 0)
    lo = (F.log((F.col("spam_count") + 1) / F.lit(s_tot + v))
          - F.log((F.col("ham_count") + 1) / F.lit(h_tot + v)))
    top = full.select("term", F.col("spam_count").cast("bigint"), F.col("ham_count").cast("bigint"),
                      lo.alias("log_odds")).orderBy(F.col("log_odds").desc(), "term").limit(k)
    w = Window.orderBy(F.col("log_odds").desc(), "term")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "spam_count",
                      "ham_count", "log_odds")
