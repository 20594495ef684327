"""Benchmark decontamination by a prefix-filtered containment join.

A benchmark item is cut into windows of ten consecutive words, and a document
is contaminated where it contains a whole window. Containment of a whole
window needs every one of its words, so a prefix of one word is enough to find
all candidates; the rarest word of the window over all documents gives the
fewest. A document is joined to a window only where it holds that word, the
word's place in both bounds where the window would have to lie, and the words
there are then compared one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import materialise, replace_columns
from spamsift.llm.words import document_frequency, words
from spamsift.sources.tables import read

WINDOW_WORDS = 10
# Item text sent to every task at once, in characters. A larger benchmark goes
# through the documents in several blocks of about this size.
BLOCK_CHARS = 32_000_000

FOUND = "n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"


def item_windows(items: list[tuple[str, str]], size: int) -> dict[tuple[bytes, ...], set[str]]:
    """Window: the ids of the items that hold it."""
    out: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item, text in items:
        tokens = words(text)
        for at in range(max(1, len(tokens) - size + 1) if tokens else 0):
            out[tuple(tokens[at:at + size])].add(item)
    return out


def join_prefixes(windows: dict[tuple[bytes, ...], set[str]], frequency: dict[bytes, int]) -> dict[bytes, list[tuple]]:
    """Rarest word: (its place in the window, window, item ids)."""
    out: dict[bytes, list[tuple]] = defaultdict(list)
    for window, items in windows.items():
        at = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i], i))
        out[window[at]].append((at, [*window], sorted(items)))
    return dict(out)


def occurrences(tokens: list[bytes], prefixes: dict[bytes, list[tuple]]) -> tuple[list[tuple[int, int]], set[str]]:
    """Word spans [start, end) of all windows in a document, and their items."""
    rare = prefixes.keys() & set(tokens)
    spans, items = set(), set()
    for place, word in enumerate(tokens) if rare else ():
        if word in rare:
            for at, window, ids in prefixes[word]:
                start, end = place - at, place - at + len(window)
                if start >= 0 and end <= len(tokens) and tokens[start:end] == window:
                    spans.add((start, end))
                    items.update(ids)
    return sorted(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _block_found(docs: DataFrame, block: list[tuple[str, str]], text: str, size: int):
    windows = item_windows(block, size)
    frequency = document_frequency(docs, frozenset(w for window in windows for w in window), text)
    prefixes = docs.sparkSession.sparkContext.broadcast(join_prefixes(windows, frequency))

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            rows = []
            for t, spans, items in zip(texts, before["spans"], before["items"]):
                tokens = words(t)
                own, ids = occurrences(tokens, prefixes.value)
                rows.append((len(tokens), merged(sorted({*own, *((s["start"], s["end"]) for s in spans)})), sorted(ids.union(items))))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return found


def mark_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Adds what each whole document shares with the benchmark `items`.

    n_words; n_hit, the words inside any occurrence of a window; items, the
    ids (as sorted strings) whose windows occur; contaminated, whether any
    does. An item of fewer words than `window` is one window, an item without
    words or without an id is none, and items with the same id are one item.
    Null and empty documents have no words. Rows stay as they are, and input
    columns with the names of the new ones are replaced.
    """
    listed = items.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("item is not null and text is not null")
    chars = listed.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    empty = F.from_json(F.lit('{"n_words": 0, "spans": [], "items": []}'), FOUND)
    out = docs.withColumn("__found", empty)
    for k in range(blocks):
        block = listed.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        found = _block_found(docs, [(r["item"], r["text"]) for r in block.collect()], text, window)
        out = out.withColumn("__found", found(F.col(text), F.col("__found")))
        if blocks > 1:  # so that no task holds two blocks
            out = materialise(out)
    hit = F.aggregate("__found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return replace_columns(out, n_words=F.col("__found.n_words"), n_hit=hit, items=F.col("__found.items"),
                           contaminated=F.size("__found.spans") > 0).drop("__found")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark text in it, in words and items."""
    marked = mark_contamination(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
