"""Exact token counts of whole texts and of every prefix of them.

A byte-level BPE tokenizer first cuts a text into pieces (a word with its
leading space, a number, a run of signs, a run of white space) and merges
bytes inside each piece only. The count of a prefix is therefore a running
total over the pieces before it plus the count of the piece it ends in. Inside
a piece, dynamic programming gives every prefix its count from shorter ones:
the encoding of a prefix is the encoding of a shorter prefix plus one token
that BPE would not have merged away. The running totals are stored beside each
text, so token counts, truncation and budgets are read from them.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spamsift.llm.tables import replace_columns
from spamsift.sources.tables import read

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# Pieces whose counts a worker remembers; the table starts anew beyond it.
REMEMBERED_PIECES = 1_000_000

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters whose class (letter, digit, space or sign) no Unicode version has
# changed; the tokenizer itself cuts texts that hold any other.
SETTLED = regex.compile(r"[\x00-\x84\x86-ȳΑ-ΡΣ-ώА-я‐-‧‰-⁞€ぁ-ゔァ-ヺ一-龥가-힣！-～]*")


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary:
    the printable ones for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + n) for n, b in enumerate(rest)}


BYTES = byte_alphabet()


def as_bytes(piece: str) -> str:
    return piece.encode().decode("latin-1").translate(BYTES)


class Known(dict):
    """Tokens of each piece met so far."""

    def __init__(self, model, added: list[str]):
        super().__init__()
        self.model, self.added = model, frozenset(added)

    def __missing__(self, piece: str) -> int:
        self[piece] = n = 1 if piece in self.added else len(self.model.tokenize(as_bytes(piece)))
        return n


class PrefixCounter:
    """Token counts of texts and their prefixes, in characters."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.pattern = regex.compile(PIECES)
        self.known = Known(self.tokenizer.model, added)
        self.vocabulary = self.tokenizer.get_vocab()
        self.longest = max(map(len, self.vocabulary))
        self.stays_apart = lru_cache(1 << 18)(self._stays_apart)
        self.inside = lru_cache(1 << 14)(self._inside)

    def pieces(self, text: str) -> list[str]:
        """The text cut as the tokenizer cuts it; joined they give it back."""
        if self.added and self.added.search(text):
            out, at = [], 0
            for m in self.added.finditer(text):
                out += [*self.pieces(text[at:m.start()]), m[0]] if m.start() > at else [m[0]]
                at = m.end()
            return out + (self.pieces(text[at:]) if at < len(text) else [])
        if SETTLED.fullmatch(text):
            return self.pattern.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def counts(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        return [*map(self.known.__getitem__, pieces)]

    def _stays_apart(self, left: str, right: str) -> bool:
        return [t.value for t in self.tokenizer.model.tokenize(left + right)] == [left, right]

    def _inside(self, piece: str, most: int | None = None) -> list[int]:
        """Tokens of piece[:k] for k from 0 to its length, or to where all
        further prefixes have more than `most` tokens."""
        mapped = as_bytes(piece)
        count, last = [0], [""]
        for end in range(1, len(mapped) + 1):
            # Every later prefix ends with a token after one of the last few.
            if most is not None and end % self.longest == 0 and min(count[-self.longest:]) > most:
                break
            for size in range(min(end, self.longest), 0, -1):
                token, before = mapped[end - size:end], last[end - size]
                if token in self.vocabulary and (not before or self.stays_apart(before, token)):
                    count.append(count[end - size] + 1)
                    last.append(token)
                    break
        return [count[n] for n in takewhile(lambda n: n < len(count), accumulate((len(c.encode()) for c in piece), initial=0))]

    def table(self, text: str) -> tuple[list[str], list[int], list[int]]:
        """Pieces, and where each begins, in characters and in tokens (with
        the totals at the end)."""
        pieces = self.pieces(text)
        return pieces, [*accumulate(map(len, pieces), initial=0)], [*accumulate(self.counts(pieces), initial=0)]

    def prefix_tokens(self, table: tuple[list[str], list[int], list[int]], length: int) -> int:
        """Tokens of the first `length` characters."""
        pieces, starts, totals = table
        k = bisect_right(starts, length) - 1
        rest = pieces[k][:length - starts[k]] if k < len(pieces) else ""
        if rest and self.added and self.added.fullmatch(pieces[k]):
            # Cut short, an added token is ordinary text, which may run on
            # from the pieces before it.
            k, rest = max(0, k - 3), "".join(pieces[max(0, k - 3):k]) + rest
            return totals[k] + sum(self.counts(self.pieces(rest)))
        # White space at the end of a text is one piece, even where its last
        # character would belong to the next word.
        while k and (not rest or rest.isspace()) and pieces[k - 1].isspace():
            k -= 1
            rest = pieces[k] + rest
        if not rest:
            return totals[k]
        return totals[k] + (self.counts([rest])[0] if rest.isspace() else self.inside(pieces[k])[len(rest)])

    def fitting(self, table: tuple[list[str], list[int], list[int]], budget: int) -> int:
        """Characters of the longest prefix of at most `budget` tokens."""
        pieces, starts, totals = table
        if totals[-1] <= budget:
            return starts[-1]
        k = bisect_right(totals, budget) - 1
        further = min(starts[k + 1] + 1, starts[-1])
        if self.prefix_tokens(table, further) <= budget:
            return further
        if not (self.added and self.added.fullmatch(pieces[k])):
            # White space before the piece is part of it, if it is white space too.
            first = k
            while first and pieces[k].isspace() and pieces[first - 1].isspace():
                first -= 1
            left = budget - totals[first]
            inside = self._inside("".join(pieces[first:k + 1]), left)
            own = starts[k] - starts[first]
            if length := next((n for n in range(len(inside) - 1, own + 1, -1) if inside[n] <= left), 0):
                return starts[first] + length
            further = starts[k] + 1
        return next(n for n in range(further, -1, -1) if self.prefix_tokens(table, n) <= budget)


@lru_cache(4)
def counter(path: str) -> PrefixCounter:
    """One per worker process, so that tasks share what it remembers."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT, text: str = "text") -> DataFrame:
    """Adds n_bytes, n_tokens, over_limit (more than `limit` tokens),
    fitting_chars, the characters that a cut to `limit` tokens leaves, and the
    running totals: piece_ends, the characters up to the end of each piece, and
    tokens_there, the tokens up to there, both from 0.

    `tokenizer` is the file of a byte-level BPE tokenizer, at the same path on
    every executor. Null counts as an empty text, which has no tokens. Rows
    stay as they are, repeated ones too; input columns with the names of the
    new ones are replaced.
    """
    names = ["fitting_chars", "piece_ends", "tokens_there"]

    @F.arrow_udf("fitting_chars bigint, piece_ends array<int>, tokens_there array<int>")
    def measured(texts: pa.Array) -> pa.Array:
        own, cuts, ends, totals, sizes = counter(tokenizer), [], array("i"), array("i"), [0]
        for text in texts:
            table = own.table(text.as_py() or "")
            cuts.append(own.fitting(table, limit))
            ends.extend(table[1])
            totals.extend(table[2])
            sizes.append(len(ends))
        lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.frombuffer(all_, np.int32))) for all_ in (ends, totals)]
        return pa.StructArray.from_arrays([pa.array(cuts, pa.int64()), *lists], names)

    found = docs.withColumn("__tokens", measured(F.col(text)))
    n_tokens = F.element_at("__tokens.tokens_there", -1).cast("bigint")
    out = replace_columns(found, n_bytes=F.coalesce(F.octet_length(found[text]), F.lit(0)).cast("bigint"),
                          n_tokens=n_tokens, over_limit=n_tokens > limit,
                          **{name: F.col("__tokens")[name] for name in names})
    return out.drop("__tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and where a cut to the limit would fall."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).drop("text")
