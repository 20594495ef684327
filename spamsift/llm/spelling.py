"""Grouping of spelling variants: rare words that are one letter away from a
common one.

The vocabulary stands in an index of bit sets, one for each (position, letter),
with a bit for each word. A word is looked up letter by letter: one set holds
the words that agree so far, others those with one error so far, whose later
letters stand at the same place or one place on. A step is a few operations on
whole bit sets, whatever the number of words.

Two words that differ by one letter share their first or their second half, so a
vocabulary too large for one index is divided by halves, again and again where a
half is common, and every near pair still meets in some index.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import frames, materialise
from spamsift.sources.tables import read

LEAST_LETTERS = 5
LEAST_TIMES = 3
# A form is at least so many times as frequent as its variant.
FORM_SHARE = 2
# Letters of all words in one index; a few MB of bit sets.
INDEX_LETTERS = 200_000
TASKS_PER_INDEX = 2
# Fewer words fit in one number for each position, however long they are.
LEAST_WORDS = 64
# Different words that a task counts before it hands on what it has.
COUNTED_WORDS = 500_000

# Texts are read as Latin-1, a byte for a letter: À to ÿ keep their codes, A-Z
# become a-z, and all else becomes a space.
_LETTERS = b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0xC0, 0x100))
TO_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b in _LETTERS else 32 for b in range(256))


def runs(text: str | None) -> list[str]:
    """The letter runs of a text, lower-cased; null has none."""
    return text.encode("latin-1", "replace").translate(TO_LETTERS).decode("latin-1").split(" ") if text else []


def with_slips(run: str, key: bytes, slips: int) -> str:
    """One run in `slips` loses a letter; the checksum of key and run decides
    which, so that the same run of a document always reads alike."""
    h = zlib.crc32(run.encode(), zlib.crc32(key))
    return run if h % slips else run[:h % len(run)] + run[h % len(run) + 1:]


def vocabulary(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_letters: int = LEAST_LETTERS,
               least_times: int = LEAST_TIMES, slips: int | None = None) -> DataFrame:
    """(word, n) for each word of enough letters that occurs often enough.

    With `slips`, one run in so many is read with a letter missing, as a stand-in
    for typing errors. A null id counts as an empty one.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                for run, times in Counter(runs(text)).items():
                    # A missing letter makes no word longer.
                    if len(run) >= least_letters:
                        word = with_slips(run, key.encode(), slips) if slips else run
                        if len(word) >= least_letters:
                            seen[word] += times
                if len(seen) > COUNTED_WORDS:
                    yield from frames(seen.items(), ["word", "n"])
                    seen.clear()
        yield from frames(seen.items(), ["word", "n"])

    key = F.concat(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.lit(":"))
    return (docs.select(key.alias("key"), F.col(text).alias("text")).mapInPandas(counted, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times))


def cells(words: DataFrame, index_letters: int = INDEX_LETTERS) -> DataFrame:
    """(cell, length, word, n): groups small enough for one index, in which every
    pair of near words meets.

    A cell of length L holds words of L and L + 1 letters that agree outside a
    window of the shorter. A crowded cell becomes two, one for each half of its
    window: one error leaves the letters beyond one of the halves alone. A
    window of one letter can't be crowded, as the alphabet is small.
    """
    length = F.length("word")
    opened = materialise(words.select("word", "n", F.explode(F.array(length, length - 1)).alias("length"))
                         .withColumns({"first": F.lit(0), "end": F.col("length")}))
    ready = []
    while True:
        cell = F.struct("length", "first", "end", F.expr("left(word, first)").alias("before"), F.expr("right(word, length - end)").alias("after"))
        opened = opened.withColumn("cell", cell)
        crowded = (opened.groupBy("cell").agg(F.count("*").alias("words")).where(f"words > {LEAST_WORDS} and words * cell.length > {index_letters}")
                   .where("cell.end - cell.first > 1").select("cell", F.lit(True).alias("crowded")))
        opened = materialise(opened.join(crowded, "cell", "left"))
        ready.append(opened.where("crowded is null").select("cell", "length", "word", "n"))
        opened = opened.where("crowded").drop("crowded", "cell")
        if opened.isEmpty():
            break
        middle = F.floor((F.col("first") + F.col("end")) / 2).cast("int")
        opened = (opened.withColumn("half", F.explode(F.array(F.struct("first", middle.alias("end")), F.struct(middle.alias("first"), "end"))))
                  .select("word", "n", "length", "half.first", "half.end"))
    out = ready[0]
    for more in ready[1:]:
        out = out.unionByName(more)
    return out


class PositionIndex:
    """Bit sets of a list of words for each position and letter."""

    def __init__(self, words: list[str]):
        places: dict[tuple[int, str], list[int]] = {}
        for number, word in enumerate(words):
            for at in enumerate(word):
                places.setdefault(at, []).append(number)
            places.setdefault((len(word), ""), []).append(number)
        self.blocks = len(words) // 64 + 1
        self.none = np.zeros(self.blocks, np.uint64)
        self.sets = {at: self._bits(numbers) for at, numbers in places.items()}
        self.every = self._bits(list(range(len(words))))

    def _bits(self, numbers: list[int]) -> np.ndarray:
        bits = np.zeros(self.blocks * 64, bool)
        bits[numbers] = True
        return np.packbits(bits, bitorder="little").view(np.uint64)

    def near(self, queries: list[str]) -> Iterator[tuple[str, np.ndarray]]:
        """For each query the numbers of the words that differ from it by one
        replaced or one more letter. Sorted queries share the steps of their
        common letters."""
        # By letters read: agreeing words, those with one letter replaced, and
        # those with one letter more.
        states = [(self.every, self.none, self.every)]
        last = ""
        for query in queries:
            same = next((k for k, (one, other) in enumerate(zip(query, last)) if one != other), min(len(query), len(last)))
            del states[same + 1:]
            for place in range(same, len(query)):
                agreeing, replaced, longer = states[-1]
                here = self.sets.get((place, query[place]), self.none)
                further = self.sets.get((place + 1, query[place]), self.none)
                still = agreeing & here
                states.append((still, (replaced & here) | (agreeing & ~here), (longer & further) | still))
            _, replaced, longer = states[-1]
            found = (replaced & self.sets.get((len(query), ""), self.none)) | (longer & self.sets.get((len(query) + 1, ""), self.none))
            yield query, np.flatnonzero(np.unpackbits(found.view(np.uint8), bitorder="little"))
            last = query


def near_words(words: DataFrame, index_letters: int = INDEX_LETTERS) -> DataFrame:
    """(word, near, near_n) for all pairs of words that differ by exactly one
    inserted, deleted or replaced letter, each pair both ways."""
    def looked_up(cell: pd.DataFrame) -> pd.DataFrame:
        times = dict(zip(cell["word"], cell["n"]))
        length, every = cell["length"].iloc[0], sorted(times)
        found = []
        for query, numbers in PositionIndex(every).near([word for word in every if len(word) == length]):
            for near in (every[k] for k in numbers):
                found.append((query, near, times[near]))
                if len(near) > length:
                    found.append((near, query, times[query]))
        return pd.DataFrame(found, columns=["word", "near", "near_n"])

    found = materialise(cells(words, index_letters))
    # Small cells of one length share an index.
    sizes = found.groupBy("length").agg(F.ceil(F.sum(F.length("word")) / index_letters).alias("indexes"))
    dealt = found.join(sizes, "length").withColumn("index", F.pmod(F.xxhash64("cell"), "indexes"))
    # An index is little data but much work, so tasks go by the number of
    # indexes and not by bytes.
    tasks = TASKS_PER_INDEX * (sizes.agg(F.sum("indexes")).first()[0] or 1)
    return (dealt.repartition(tasks, "length", "index").groupBy("length", "index")
            .applyInPandas(looked_up, "word string, near string, near_n bigint").distinct())


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following forms from each word ends. Every round
    doubles the way that is known, and forms double in frequency at each step,
    so a few rounds are enough."""
    way = materialise(forms.select("word", F.col("form").alias("root")))
    while True:
        further = way.select(F.col("word").alias("root"), F.col("root").alias("next"))
        way = materialise(way.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if way.where("moved").isEmpty():
            return way.drop("moved")
        way = way.drop("moved")


def variants(words: DataFrame, index_letters: int = INDEX_LETTERS) -> DataFrame:
    """For each (word, n): how many words are near, the most frequent of them as
    its form, if that is frequent enough, and the root of its group.

    Ties go to the first in code-point order. An empty table gives none.
    """
    words = materialise(words)
    best = (near_words(words, index_letters).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    # A word and its root lie in different partitions, so both joins shuffle
    # words, never texts.
    is_form = -F.col("best.less") >= FORM_SHARE * F.col("n")
    found = materialise(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word of the documents with its usual form. One run in 97
    is read with a letter missing, so that clean texts hold variants to find."""
    return variants(vocabulary(read(spark, folder, "documents"), slips=97))
