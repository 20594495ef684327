"""Near-duplicate documents by ProbMinHash signatures.

A document is its five-word shingles, each weighing as often as it occurs. In a
signature every shingle arrives again and again as a Poisson process whose rate
is its weight; each arrival falls on one register, which keeps its earliest
shingle. Once all registers are taken, arrivals later than the latest register
can change nothing, so the process of a shingle ends there. The chance that two
documents agree in a register is their probability Jaccard similarity, which
depends on the shares of the shingles and not on their number. Where all
shingles occur once it is the usual Jaccard similarity.

Registers are banded into buckets. Buckets only propose pairs: every link is
verified on the full shingles of both texts. Classes are what links connect.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import frames, materialise, replace_columns
from spamsift.llm.words import words
from spamsift.sources.tables import read

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Sums of shares may fall short of the true value by rounding.
ROUNDING = 1e-9
# Of two documents at that similarity, one pair in ten thousand shares no band.
BANDS, ROWS = 24, 5
# Bytes of text whose shingles are held at once.
CHUNK_BYTES = 2_000_000
# Texts of a crowded bucket that are compared with each other at a time.
BLOCK_TEXTS = 256

STEP = 0x9E3779B97F4A7C15
ODD, ODD_INVERSE = np.uint64(STEP), np.uint64(pow(STEP, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def shingles(texts: list[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle, times) for each different shingle of each text,
    by text. Texts are words with single bytes of space around; one of fewer
    words than a shingle is one shingle."""
    joined = b" " + b" ".join(texts) + b" "
    letters = np.frombuffer(joined, dtype=np.uint8)
    # A word's hash is a difference of running sums, moved to the word's start.
    up = powers(ODD, len(letters))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * up, dtype=np.uint64)])
    edge = np.flatnonzero(np.diff(letters != 32)) + 1
    start, end = edge[::2], edge[1::2]
    word = mixed((sums[end] - sums[start]) * powers(ODD_INVERSE, len(letters))[start])
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(begins, start, side="right") - 1
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    # The last words of a text begin no shingle, unless it has no other.
    whole = np.concatenate([word, np.zeros(size, np.uint64)])
    number = np.zeros(len(word), np.uint64)
    for k in range(size):
        inside = np.arange(len(word)) + k < first[text + 1]
        number = number * ODD + np.where(inside, whole[k:k + len(word)], np.uint64(0))
    at = np.arange(len(word))
    keep = (at + size <= first[text + 1]) | (at == first[text])
    text, number = text[keep], mixed(number[keep])
    order = np.lexsort((number, text))
    text, number = text[order], number[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(number) != 0)])) if len(text) else np.zeros(0, int)
    return text[new], number[new], np.diff(np.append(new, len(text)))


def signatures(text: np.ndarray, shingle: np.ndarray, times: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """One row of registers for each text; texts without shingles have zeros."""
    earliest = np.full(texts * registers, np.inf)
    arrivals, clock, arrival = [], np.zeros(len(shingle)), 0
    while len(shingle):
        arrival += 1
        first, second = (np.uint64(k * STEP % (1 << 64)) for k in (2 * arrival, 2 * arrival + 1))
        chance = mixed(shingle + first)
        clock = clock - np.log((chance >> np.uint64(11)).astype(float) * 2.0 ** -53 + 2.0 ** -54) / times
        register = text * registers + (mixed(shingle + second) % np.uint64(registers)).astype(np.int64)
        better = clock < earliest[register]
        np.minimum.at(earliest, register[better], clock[better])
        arrivals.append((register[better], clock[better], shingle[better]))
        latest = earliest.reshape(texts, registers).max(axis=1)
        going = clock < latest[text]
        text, shingle, times, clock = text[going], shingle[going], times[going], clock[going]
    out = np.zeros(texts * registers, np.uint64)
    for register, clock, shingle in arrivals:
        won = earliest[register] == clock
        out[register[won]] = shingle[won]
    return out.reshape(texts, registers)


def probability_jaccard(one: np.ndarray, times: np.ndarray, other: np.ndarray, other_times: np.ndarray) -> float:
    """Probability Jaccard similarity of two counted sets of numbers."""
    if not len(one) or not len(other):
        return 0.0
    if max(times.max(), other_times.max()) == 1:
        common = len(np.intersect1d(one, other, assume_unique=True))
        return common / (len(one) + len(other) - common)
    every, at = np.unique(np.concatenate([one, other]), return_inverse=True)
    x = np.bincount(at[:len(one)], weights=times, minlength=len(every))
    y = np.bincount(at[len(one):], weights=other_times, minlength=len(every))
    # max(x' / x, y' / y) is the first where x' / y' is the larger ratio: with
    # shingles in the order of theirs, both parts are running sums.
    order = np.argsort(np.where(y > 0, x / np.where(y > 0, y, 1), np.inf), kind="stable")
    x, y = x[order], y[order]
    below, above = np.cumsum(y), x.sum() - np.cumsum(x)
    both = (x > 0) & (y > 0)
    return float((1 / (above[both] / x[both] + below[both] / y[both])).sum())


def similarity(one: str, other: str) -> float:
    """Probability Jaccard similarity of two texts."""
    text, shingle, times = shingles([b" ".join(words(t)) for t in (one, other)])
    return probability_jaccard(shingle[text == 0], times[text == 0], shingle[text == 1], times[text == 1])


def signed(bands: int, rows: int):
    """(id, version, digest, bands) of each text with words, from (id, version,
    text); equal words, equal digest."""
    columns = ["id", "version", "digest", "bands"]

    def sign(ids: list[tuple], texts: list[bytes]) -> Iterator[tuple]:
        table = signatures(*shingles(texts), len(texts), bands * rows).reshape(len(texts), bands, rows)
        bucket = np.zeros(table.shape[:2], np.uint64)
        for k in range(rows):
            bucket = mixed(bucket * ODD + table[:, :, k])
        for doc, text, own in zip(ids, texts, bucket.view(np.int64)):
            yield *doc, blake2b(text, digest_size=16).digest(), own

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for *doc, text in zip(batch["id"], batch["version"], batch["text"]):
                if tokens := b" ".join(words(text)):
                    ids.append(doc)
                    texts.append(tokens)
                    held += len(tokens)
                if held > CHUNK_BYTES:
                    yield from frames(sign(ids, texts), columns)
                    ids, texts, held = [], [], 0
            if ids:
                yield from frames(sign(ids, texts), columns)

    return run


def texts_of(digests: DataFrame, docs: DataFrame, reps: DataFrame) -> DataFrame:
    """(digest, text) for a column of digests."""
    wanted = reps.join(digests.distinct(), "digest", "left_semi").select("id", "version", "digest")
    return docs.join(wanted, ["id", "version"]).select("digest", "text").dropDuplicates(["digest"])


def verified(pairs: DataFrame, docs: DataFrame, reps: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of digests whose texts are similar enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            same = [similarity(one, other) >= least - ROUNDING for one, other in zip(batch["one"], batch["other"])]
            yield batch.loc[same, ["a", "b"]]

    texts = materialise(texts_of(pairs.select(F.explode(F.array("a", "b")).alias("digest")), docs, reps))
    return (pairs.join(texts.select(F.col("digest").alias("a"), F.col("text").alias("one")), "a")
            .join(texts.select(F.col("digest").alias("b"), F.col("text").alias("other")), "b")
            .mapInPandas(compare, "a binary, b binary"))


def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(digest, shingles, times) of (digest, text)."""
    for batch in batches:
        rows = []
        for digest, text in zip(batch["digest"], batch["text"]):
            _, shingle, times = shingles([b" ".join(words(text))])
            rows.append((digest, shingle.view(np.int64), times.astype(np.int32)))
        yield pd.DataFrame(rows, columns=["digest", "shingles", "times"])


def link_classes(least: float):
    """Links (a, b) between the classes of one block of a bucket."""
    def link(block: pd.DataFrame) -> pd.DataFrame:
        block = block.reset_index(drop=True)
        every, at = np.unique(np.concatenate(block["shingles"].to_list()), return_inverse=True)
        sizes = block["shingles"].map(len).to_numpy()
        ends = np.cumsum(sizes)
        part, once = block["part"].to_numpy(), block["times"].map(max).to_numpy() == 1
        label = pd.factorize(block["label"])[0]
        apart, out = part.min() != part.max(), []
        held, share = np.zeros(len(every)), np.zeros(len(every))
        # Texts of the largest class meet the others when it is the others' turn.
        for k in np.flatnonzero(label != np.bincount(label).argmax()):
            own = at[ends[k] - sizes[k]:ends[k]]
            held[own] = 1
            common = np.add.reduceat(held[at], ends - sizes)
            held[own] = 0
            near = common / (sizes + sizes[k] - common) >= least - ROUNDING
            if not (once[k] and once.all()):
                # Where shingles repeat their shares count, and no similarity
                # exceeds the share of one text that is in the other.
                share[own] = block["times"][k] / block["times"][k].sum()
                near = np.where(once & once[k], near, np.add.reduceat(share[at], ends - sizes) >= least - ROUNDING)
                share[own] = 0
            maybe = near & (label != label[k])
            for other in np.flatnonzero(maybe & (part != part[k]) if apart else maybe):
                if label[other] != label[k] and (once[k] and once[other] or probability_jaccard(
                        *block.loc[k, ["shingles", "times"]], *block.loc[other, ["shingles", "times"]]) >= least - ROUNDING):
                    out.append((block["digest"][k], block["digest"][other]))
                    label[label == label[other]] = label[k]
        return pd.DataFrame(out, columns=["a", "b"])

    return link


def connected(links: DataFrame) -> DataFrame:
    """(digest, label) of all that links (a, b) mention, with one label for
    what they connect. Each round takes the least label among the neighbours,
    then that label's own, so long chains shorten by half and more."""
    both = materialise(links.select("a", "b").union(links.select("b", "a")))
    labels = materialise(both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("digest"), F.least("a", "least").alias("label")))
    while True:
        near = both.join(labels.withColumnRenamed("digest", "b"), "b").groupBy(F.col("a").alias("digest")).agg(F.min("label").alias("near"))
        better = labels.join(near, "digest").select("digest", "label", F.least("label", "near").alias("next"))
        own = labels.select(F.col("digest").alias("next"), F.col("label").alias("further"))
        moved = materialise(better.join(own, "next").select("digest", "label", F.least("next", "further").alias("next")))
        labels = moved.select("digest", F.col("next").alias("label"))
        if moved.where("label <> next").isEmpty():
            return labels


def link_buckets(members: DataFrame, docs: DataFrame, reps: DataFrame, least: float) -> DataFrame:
    """Classes of the texts that share a bucket, from members (bucket, digest).

    First all members of a bucket are compared with one of them: the text that
    meets the most others in all its buckets, as an original does among its
    copies. That settles most buckets. Where several classes are left in one,
    its members are compared in blocks, across classes only, until each class
    is linked or known to be apart; links come out, never pairs."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.sum(F.xxhash64("digest").cast("decimal(38,0)")).alias("set")).where("size > 1")
    # The same texts often share several buckets; one of these is enough.
    sizes = sizes.groupBy("size", "set").agg(F.min("bucket").alias("bucket"), F.count("*").alias("bands"))
    crowded = materialise(members.join(sizes, "bucket"))
    met = crowded.groupBy("digest").agg(F.sum(F.col("size") * F.col("bands")).alias("met"))
    pivots = crowded.join(met, "digest").groupBy("bucket").agg(F.max(F.struct("met", "digest"))["digest"].alias("pivot"))
    pairs = crowded.join(pivots, "bucket").where("digest <> pivot").select(
        F.least("digest", "pivot").alias("a"), F.greatest("digest", "pivot").alias("b")).distinct()
    links = materialise(verified(materialise(pairs), docs, reps, least))
    labels = connected(links)

    classed = crowded.where("size > 2").join(labels, "digest", "left").withColumn("label", F.coalesce("label", "digest"))
    open_ = classed.groupBy("bucket").agg(F.min("label").alias("one"), F.max("label").alias("other")).where("one <> other").select("bucket")
    classed = materialise(classed.join(open_, "bucket").select("bucket", "digest", "label", F.ceil(F.col("size") / BLOCK_TEXTS).cast("int").alias("parts")))
    placed = (classed.withColumn("part", F.pmod(F.xxhash64("digest"), "parts").cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("bucket", F.least("part", "with").alias("row"), F.greatest("part", "with").alias("column"), "part", "digest", "label"))
    texts = materialise(texts_of(classed.select("digest"), docs, reps).mapInPandas(counted, "digest binary, shingles array<bigint>, times array<int>"))
    more = materialise(placed.join(texts, "digest").groupBy("bucket", "row", "column").applyInPandas(link_classes(least), "a binary, b binary"))
    return labels if more.isEmpty() else connected(links.union(more).distinct())


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Adds class_id, the smallest id among a document's near duplicates, and
    copies, the number of documents of its class with the very same words.

    Texts with the same words are one class whatever their case and signs. Null
    texts and texts without words are like no other: they have their own id as
    class. So have documents without an id, whose class is null. Rows that share
    an id each have the class of their own text. Input columns with the names of
    the new ones are replaced.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text")).where("id is not null and text is not null")
    marked = materialise(own.mapInPandas(signed(BANDS, ROWS), f"id {dict(own.dtypes)['id']}, version bigint, digest binary, bands array<bigint>"))
    reps = materialise(marked.groupBy("digest").agg(F.min(F.struct("id", "version")).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
                       .select("digest", "first.*", "copies", "bands"))
    members = reps.select("digest", F.posexplode("bands").alias("band", "hash")).select(F.xxhash64("band", "hash").alias("bucket"), "digest")
    labels = link_buckets(members, own, reps, least)
    classes = reps.select("digest", "id", "copies").join(labels, "digest", "left").withColumn("label", F.coalesce("label", "digest"))
    classes = classes.join(classes.groupBy("label").agg(F.min("id").alias("class_id")), "label").select("digest", "class_id", "copies")
    known = marked.select(F.col("id").alias("__id"), F.col("version").alias("__version"), "digest").distinct().join(classes, "digest").select(
        "__id", "__version", F.col("class_id").alias("__class"), F.col("copies").alias("__copies"))
    found = docs.join(known, (docs[doc_id] == known["__id"]) & (F.xxhash64(docs[text]) == known["__version"]), "left")
    return replace_columns(found, class_id=F.coalesce("__class", docs[doc_id]), copies=F.coalesce("__copies", F.lit(1))).drop(
        "__id", "__version", "__class", "__copies")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
