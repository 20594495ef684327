"""Skip-gram word vectors learned with Spark ML's Word2Vec.

The corpus is one sentence per message: its stop-word-filtered tokens. Spark
cuts sentences longer than `maxSentenceLength` into consecutive chunks, so
every token of a long message is still trained on. The vocabulary (words
seen at least `min_count` times) and per-word counts come from a plain
Spark aggregation, so they are exact and independent of the learned values.

A single envelope is too small for Spark jobs of its own. `fit_sentences` learns
its vectors in the same way inside the task that holds it, so that many envelopes
are fitted side by side.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter

import numpy as np
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.functions.vectors import WIDTH

MIN_COUNT = 5
WINDOW = 5
STEP = 0.025
SEED = 42
STEP_WORDS = 10_000
# Neighbouring words whose updates are computed together by `fit_sentences`.
TOGETHER = 32


def word_counts(corpus: DataFrame, words_col: str = "filtered_words",
                min_count: int = MIN_COUNT) -> DataFrame:
    """word, count for every word seen at least `min_count` times."""
    return (corpus.select(F.explode(words_col).alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count))


def estimator(words_col: str = "filtered_words", seed: int = SEED, partitions: int = 1,
              width: int = WIDTH, min_count: int = MIN_COUNT) -> Word2Vec:
    return Word2Vec(inputCol=words_col, outputCol="_w2v", vectorSize=width, minCount=min_count,
                    windowSize=WINDOW, maxIter=1, stepSize=STEP, seed=seed,
                    numPartitions=partitions)


def fit(corpus: DataFrame, words_col: str = "filtered_words", seed: int = SEED,
        partitions: int = 1, min_count: int = MIN_COUNT) -> Word2VecModel | None:
    """A fitted model, or None when no word reaches `min_count`."""
    if word_counts(corpus, words_col, min_count).isEmpty():
        return None
    return estimator(words_col, seed, partitions, min_count=min_count).fit(corpus.select(words_col))


def tree_paths(counts: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each word the inner nodes of the Huffman tree from the root to it, and
    the branch (0 or 1) that it takes at each."""
    heap = [(n, i) for i, n in enumerate(counts)]
    heapq.heapify(heap)
    parent = {}
    for node in range(len(counts), 2 * len(counts) - 1):
        (low, a), (high, b) = heapq.heappop(heap), heapq.heappop(heap)
        parent[a], parent[b] = (node, 0), (node, 1)
        heapq.heappush(heap, (low + high, node))
    paths = []
    for at in range(len(counts)):
        path = []
        while at in parent:
            at, branch = parent[at]
            path.append((at - len(counts), branch))
        nodes, branches = zip(*reversed(path)) if path else ((), ())
        paths.append((np.array(nodes, dtype=int), np.array(branches, dtype=float)))
    return paths


def fit_sentences(sentences: list[list[str]], seed: int = SEED, width: int = WIDTH, min_count: int = MIN_COUNT) -> dict[str, np.ndarray]:
    """Skip-gram vectors with hierarchical softmax of the words seen at least
    `min_count` times in a corpus that fits in one task."""
    counts = {w: n for w, n in sorted(Counter(w for s in sentences for w in s).items()) if n >= min_count}
    place = {w: i for i, w in enumerate(counts)}
    paths = tree_paths(list(counts.values()))
    rng = np.random.default_rng(seed)
    vecs = (rng.random((len(counts), width)) - 0.5) / width
    inner = np.zeros((max(len(counts) - 1, 0), width))
    total, seen = sum(counts.values()), 0
    met, column_of = np.zeros(len(inner), dtype=bool), np.zeros(len(inner), dtype=int)
    for sentence in sentences:
        words = np.array([place[w] for w in sentence if w in place], dtype=int)
        reach = rng.integers(1, WINDOW + 1, len(words))
        for first in range(0, len(words), TOGETHER):
            centres = np.arange(first, min(first + TOGETHER, len(words)))
            around = np.arange(max(first - WINDOW, 0), min(centres[-1] + WINDOW + 1, len(words)))
            apart = np.abs(around[:, None] - centres)
            pairs = ((apart > 0) & (apart <= reach[centres])).astype(float)
            # Which nodes lie on the way to each centre, and where the way takes branch 0.
            ways = [paths[w] for w in words[centres]]
            passed = np.concatenate([n for n, _ in ways])
            met[passed] = True
            nodes = np.flatnonzero(met)
            met[nodes] = False
            column_of[nodes] = np.arange(len(nodes))
            column = column_of[passed]
            row = np.repeat(np.arange(len(ways)), [len(n) for n, _ in ways])
            on_way, zero = np.zeros((2, len(ways), len(nodes)))
            on_way[row, column] = 1.0
            zero[row, column] = 1.0 - np.concatenate([b for _, b in ways])
            x, t = vecs[words[around]], inner[nodes]
            # The step shrinks every STEP_WORDS words, as in Spark's Word2Vec.
            step = STEP * max(1.0 - (seen - seen % STEP_WORDS) / (total + 1), 1e-4)
            off = step * (pairs @ zero - (pairs @ on_way) / (1.0 + np.exp(-(x @ t.T))))
            # A word can stand here more than once. NumPy adds such changes much faster to single cells than to rows.
            np.add.at(vecs.reshape(-1), (words[around][:, None] * width + np.arange(width)).ravel(), (off @ t).ravel())
            inner[nodes] += off.T @ x
            seen += len(centres)
    return dict(zip(counts, vecs))


def vectors(model: Word2VecModel) -> DataFrame:
    """word, vector array<double> of a fitted model."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def save(model: Word2VecModel, path: str, seed: int, partitions: int) -> None:
    """Freeze the model with the settings that made it, seed included."""
    model.write().overwrite().save(f"{path}/model")
    spark = model.getVectors().sparkSession
    meta = {"seed": seed, "vector_size": model.getVectorSize(), "min_count": model.getMinCount(),
            "window": model.getWindowSize(), "max_iter": model.getMaxIter(),
            "step": model.getStepSize(), "partitions": partitions}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/settings")
