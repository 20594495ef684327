"""Text features: tokens, stop-word filtering, label indexing and
frozen-embedding document vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.functions import text
from spamsift.functions.ordering import with_ordinal
from spamsift.functions.sizing import broadcast_if_small
from spamsift.functions.vectors import WIDTH, as_array, doubles, vector_sum, zeros


def add_tokens(df: DataFrame, text_col: str = "feature1") -> DataFrame:
    return df.withColumn("tokens", text.tokens(F.col(text_col)))


def add_filtered(df: DataFrame, text_col: str = "feature1") -> DataFrame:
    return df.withColumn("filtered_words", text.filtered_tokens(F.col(text_col)))


def index_labels(labels: DataFrame, label_col: str = "feature2", anchor: str = "ham") -> DataFrame:
    """Number distinct label strings from 0 in code-point order, with the
    anchor label always present (count 0 when no row carries it)."""
    counted = (labels.where(F.col(label_col).isNotNull())
               .groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n")))
    spark = labels.sparkSession
    anchor_row = spark.createDataFrame([(anchor, 0)], "label string, n bigint")
    merged = counted.unionByName(anchor_row).groupBy("label").agg(F.sum("n").cast("bigint").alias("n"))
    numbered = with_ordinal(merged, ["label"], name="_ord")
    return numbered.select("label", F.col("_ord").cast("double").alias("label_index"), "n")


# Largest vocabulary that every task holds whole, in bytes of its vectors.
HELD_BYTES = 256 * 1024 ** 2

EMBEDDED = "vector array<double>, n_known int, n_unknown int"


def mean_of_held_vectors(word_vectors: DataFrame, width: int) -> Callable[[Column], Column]:
    """A function of a column of words to their mean vector (see EMBEDDED), from a
    vocabulary small enough for every task. Nothing is shuffled, and a text costs one
    product over its distinct words however long it is."""
    found = word_vectors.select("word", "vector").toPandas()
    matrix = np.stack(found["vector"].to_numpy()).astype(float) if len(found) else np.zeros((0, width))
    held = word_vectors.sparkSession.sparkContext.broadcast((pd.Index(found["word"], dtype=object), matrix))

    @F.pandas_udf(EMBEDDED)
    def embedded(texts: pd.Series) -> pd.DataFrame:
        index, vectors = held.value
        texts = [np.empty(0, dtype=object) if words is None else words for words in texts]
        # All words are looked up together, as a lookup costs more than a short text.
        found = index.get_indexer(np.concatenate([np.empty(0, dtype=object), *texts]))
        out = []
        for words, own in zip(texts, np.split(found, np.cumsum([len(words) for words in texts])[:-1])):
            places, counts = np.unique(own, return_counts=True)
            known = places >= 0
            n = int(counts[known].sum())
            out.append(((counts[known] @ vectors[places[known]]) / max(len(words), 1), n, len(words) - n))
        return pd.DataFrame(out, columns=["vector", "n_known", "n_unknown"])
    return embedded


def is_held(word_vectors: DataFrame, width: int = WIDTH) -> bool:
    """Whether a vocabulary is small enough for every task to hold it whole."""
    most = HELD_BYTES // (8 * width)
    return word_vectors.limit(most + 1).count() <= most


def embed(df: DataFrame, word_vectors: DataFrame, keys: list[str],
          words_col: str = "filtered_words", width: int = WIDTH,
          by: tuple[str, ...] = ()) -> DataFrame:
    """Mean of the word vectors of each row's words.

    Unknown words add zero but still count in the denominator; a row with no
    words gets `width` zeros. With `by` (columns among `keys`), each group of
    rows has its own vocabulary, matched on those columns and the word. One
    vocabulary of up to HELD_BYTES is looked up inside each task. Any other is
    joined word by word; the sums are partial-aggregated in each task, so only
    one row per key crosses the shuffle however long the text.
    """
    if not by and is_held(word_vectors, width):
        found = mean_of_held_vectors(word_vectors, width)(F.col(words_col))
        return df.select(*keys, found.alias("_e")).select(*keys, "_e.*")
    exploded = df.select(*keys, F.explode_outer(words_col).alias("word"))
    vocab = broadcast_if_small(word_vectors.select(*by, "word", "vector"))
    joined = exploded.join(vocab, [*by, "word"], "left")
    sums = joined.groupBy(*keys).agg(
        F.count("word").alias("_n"), F.count("vector").alias("n_known"),
        vector_sum(F.coalesce(doubles(F.col("vector")), zeros(width))).alias("_s"))
    vector = F.transform(as_array(F.col("_s")), lambda s: s / F.greatest(F.col("_n"), F.lit(1)))
    return sums.select(*keys, vector.alias("vector"),
                       F.col("n_known").cast("int").alias("n_known"),
                       (F.col("_n") - F.col("n_known")).cast("int").alias("n_unknown"))


def featurize(usable: DataFrame, word_vectors: DataFrame, keys: list[str],
              text_col: str = "feature1") -> DataFrame:
    """Learner input: keys (carrying `label`) plus `features`, the frozen
    embedding of the stop-word-filtered tokens."""
    prepared = add_filtered(usable.select(*keys, text_col), text_col)
    out = embed(prepared, word_vectors, keys)
    return out.select(*keys, F.col("vector").alias("features"))
