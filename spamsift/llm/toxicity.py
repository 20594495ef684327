"""Toxicity scores from a weighted lexicon with exception phrases.

Texts are folded first: lower case, look-alike letters to Latin ones, digits
and signs that stand for letters to those letters. The lexicon holds beginnings
of words, so inflected forms count. Each entry weighs as much as it is commoner
in toxic labelled texts than in others. One Aho-Corasick automaton finds all
entries and exception phrases in a single pass; an entry inside an exception
phrase doesn't count. The sum of weights is normalised by the length of the
text and calibrated to a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import exp, log, log1p, sqrt
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import frames, materialise, replace_columns
from spamsift.sources.tables import read

# Labelled documents that the lexicon is learned from, at most about so many.
SAMPLE_ROWS = 20_000
# Letters of a lexicon entry.
SHORTEST, LONGEST = 4, 7
# Log-likelihood ratio from which an entry is typical of toxic texts; chance
# exceeds it for about one entry in a million.
LEAST_EVIDENCE = 24.0
LEXICON_SIZE = 2_000
# Uses in one text that count as evidence; a text may repeat a word at length.
USES_OF_TEXT = 3
# Uses in clean texts from which a phrase can be an exception.
EXCEPTION_USES = 5

# Cyrillic, Greek and other letters that look like Latin ones.
LOOKALIKES = dict(zip("авеёкмнорстухіјѕԁԛԝαβεηικνορτυχγɑɡıſ", "abeekmhopctyxijsdqwabehikvoptuxyagis"))
# Digits and signs written for letters.
SUBSTITUTES = dict(zip("0134578@$", "oieastbas"))
FOLDS = str.maketrans(LOOKALIKES | SUBSTITUTES | {chr(0xFF41 + n): chr(97 + n) for n in range(26)} | {"​": "", "‍": "", "­": ""})
WORD = re.compile(r"[^\W_]+")


def folded_words(text: str | None) -> list[str]:
    return WORD.findall(text.lower().translate(FOLDS)) if text else []


class Lexicon(NamedTuple):
    weights: dict[str, float]
    exceptions: frozenset[str]  # two words
    calibration: tuple[float, ...]


@lru_cache(4)
def automaton(entries: frozenset[str], exceptions: frozenset[str]) -> ahocorasick.Automaton:
    """Entries match at the beginning of a word, exceptions whole words."""
    found = ahocorasick.Automaton()
    for entry in entries:
        found.add_word(f" {entry}", (entry, 0))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", ("", len(phrase) + 2))
    found.make_automaton()
    return found


def matches(words: list[str], entries: frozenset[str], exceptions: frozenset[str]) -> list[tuple[int, str]]:
    """(end in the joined words, entry) of all that count."""
    if not entries or not words:
        return []
    hits, free = [], []
    for end, (entry, size) in automaton(entries, exceptions).iter(f" {' '.join(words)} "):
        if size:
            free.append((end - size, end))
        else:
            hits.append((end, entry))
    return [(end, entry) for end, entry in hits if not any(a < end <= b for a, b in free)]


def features(text: str | None, weights: dict[str, float], exceptions: frozenset[str]) -> tuple[float, float, float]:
    """A constant, the weight of all matches for the length, and their number."""
    words = folded_words(text)
    found = matches(words, frozenset(weights), exceptions)
    total = sum(weights[entry] for _, entry in found)
    return 1.0, total / sqrt(len(words) + 10), log1p(len({entry for _, entry in found}))


def calibrated(x: tuple[float, ...], calibration: tuple[float, ...]) -> float:
    return 1 / (1 + exp(-max(-30.0, min(30.0, sum(a * b for a, b in zip(x, calibration))))))


def beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(entry, toxic, uses that count as evidence, all uses) over a part of the sample."""
    proof, uses = {0: Counter(), 1: Counter()}, {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            own = Counter(word[:n] for word, times in Counter(folded_words(text)).items()
                          for n in range(SHORTEST, min(len(word), LONGEST) + 1) for _ in range(min(times, 50)))
            uses[toxic].update(own)
            proof[toxic].update({entry: min(n, USES_OF_TEXT) for entry, n in own.items()})
    for toxic in (0, 1):
        yield from frames(((entry, toxic, proof[toxic][entry], n) for entry, n in uses[toxic].items()), ["entry", "toxic", "proof", "uses"])


def log_ratio(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    return log((toxic + 0.5) / (all_toxic + 1)) - log((clean + 0.5) / (all_clean + 1))


def evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio (G squared) of an entry's share in toxic and clean texts."""
    expected = (toxic + clean) / (all_toxic + all_clean)
    return 2 * sum(n * log(n / (size * share)) for size, has in ((all_toxic, toxic), (all_clean, clean))
                   for n, share in ((has, expected), (size - has, 1 - expected)) if n)


def choose_entries(counts: list[tuple[str, int, int, int, int]], proof: tuple[int, int], uses: tuple[int, int]) -> dict[str, float]:
    """Weights of the entries most typical of toxic texts, from (entry,
    evidence in toxic and clean texts, uses in both) and the totals. Of entries
    that begin alike only the most typical one stays."""
    scored = []
    for entry, toxic, clean, toxic_uses, clean_uses in counts:
        ratio = evidence(toxic, clean, *proof)
        if ratio >= LEAST_EVIDENCE:
            scored.append((-ratio, entry, log_ratio(toxic_uses, clean_uses, *uses)))
    kept: dict[str, float] = {}
    begun: set[str] = set()
    for _, entry, weight in sorted(scored):
        if weight > 0 and len(kept) < LEXICON_SIZE and entry not in begun and not any(entry[:n] in kept for n in range(SHORTEST, len(entry))):
            kept[entry] = weight
            begun.update(entry[:n] for n in range(SHORTEST, len(entry) + 1))
    return kept


def choose_exceptions(sample: DataFrame, weights: dict[str, float]) -> frozenset[str]:
    """Two-word phrases around lexicon entries that clean texts use."""
    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = folded_words(text)
                for k, word in enumerate(words):
                    if any(word[:n] in weights for n in range(SHORTEST, LONGEST + 1)):
                        seen[toxic].update({" ".join(words[max(0, k - 1):k + 1]), " ".join(words[k:k + 2])} - {word})
        for toxic in (0, 1):
            yield from frames(((phrase, toxic, n) for phrase, n in seen[toxic].items()), ["phrase", "toxic", "uses"])

    counts = sample.mapInPandas(phrases, "phrase string, toxic int, uses bigint").groupBy("phrase").agg(
        F.sum(F.when(F.col("toxic") == 0, F.col("uses")).otherwise(0)).alias("clean"), F.sum(F.when(F.col("toxic") == 1, F.col("uses")).otherwise(0)).alias("toxic"))
    return frozenset(r["phrase"] for r in counts.where((F.col("clean") >= EXCEPTION_USES) & (F.col("toxic") * 10 <= F.col("clean"))).collect())


def fit_calibration(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def learn_lexicon(labelled: DataFrame, text: str = "text", toxic: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Fits on a sample of at most about `sample_rows` rows of (text, toxic).

    The sample is drawn by a hash of the text, so it is the same on every run
    and copies of a text are all in it or all out. Rows without a text or with
    a label other than 0 and 1 are left out; without both labels the lexicon is
    empty and every score is the share of toxic rows."""
    clean = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    share = min(1.0, sample_rows / max(1, clean.count()))
    sample = materialise(clean.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= share * 1_000_003))
    counts = (sample.mapInPandas(beginnings, "entry string, toxic int, proof bigint, uses bigint").groupBy("entry")
              .agg(*(F.sum(F.when(F.col("toxic") == k, F.col(c)).otherwise(0)).alias(f"{c}_{k}") for k in (0, 1) for c in ("proof", "uses"))))
    counts = materialise(counts)
    totals = counts.agg(*(F.sum(c) for c in ("proof_1", "proof_0", "uses_1", "uses_0"))).first()
    proof, uses = (tuple(n or 0 for n in totals[k:k + 2]) for k in (0, 2))
    typical = counts.where((F.col("proof_1") >= 3) & (F.col("proof_1") * proof[1] > F.col("proof_0") * proof[0]))
    weights = choose_entries([(r["entry"], r["proof_1"], r["proof_0"], r["uses_1"], r["uses_0"]) for r in typical.collect()], proof, uses)
    exceptions = choose_exceptions(sample, weights) if weights else frozenset()

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(*features(t, weights, exceptions), y) for t, y in zip(batch["text"], batch["toxic"])], columns=["one", "density", "entries", "toxic"])

    rows = sample.mapInPandas(measured, "one double, density double, entries double, toxic double").toPandas().to_numpy(float)
    return Lexicon(weights, exceptions, fit_calibration(rows[:, :3], rows[:, 3]) if len(rows) else (0.0, 0.0, 0.0))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Adds score (0 to 1) and predicted (1 from a score of 0.5) for each whole
    text. Null and empty texts have no matches and get the score of a text
    without any. Input columns of these names are replaced."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([calibrated(features(t, lexicon.weights, lexicon.exceptions), lexicon.calibration) for t in texts])

    found = docs.withColumn("__score", scored(F.col(text)))
    return replace_columns(found, score=F.col("__score"), predicted=(F.col("__score") >= 0.5).cast("int")).drop("__score")


def held_out(doc_id: str):
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learn_from_documents(spark: SparkSession, folder: str) -> Lexicon:
    labels = read(spark, folder, "labels").where(~held_out("doc_id")).select("doc_id", "toxic")
    return learn_lexicon(read(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the others' labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, learn_from_documents(spark, folder)).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
