"""The word rule that the text operators share.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with
A-Z lower-cased and everything else left as it is. On UTF-8 bytes this needs
one translation and one split, because every byte of a non-ASCII character is
itself outside ASCII.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.llm.tables import frames

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
TO_WORDS = bytes(ord(chr(b).lower()) if 65 <= b <= 90 else b if b in _KEPT else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; null has none."""
    return text.encode().translate(TO_WORDS).split() if text else []


def document_frequency(docs: DataFrame, vocabulary: frozenset[bytes], text: str) -> dict[bytes, int]:
    """Documents that hold each word of `vocabulary`. The answer is no larger
    than the vocabulary, which the caller keeps in bounds."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for t in batch["text"]:
                seen.update(shared.value.intersection(words(t)))
        yield from frames(seen.items(), ["word", "n"])

    rows = (docs.select(F.col(text).alias("text")).mapInPandas(counted, "word binary, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {bytes(r["word"]): r["n"] for r in rows}
