"""Personal data: identifiers by pattern, and terms that reveal them.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Other terms can give the same entity away: a user name, a street, a job title
that stands beside one address only. How strongly a term does so is estimated
from the corpus, where documents with the same least shingle count as one, so
that copies and most near copies don't count again. Of the documents with the
term, the share that has it near one identifier is the chance p that a reader who
sees the term thinks of that entity, and -log2(1 - p) is the information that the
term discloses, in bits.
Terms above the lower threshold are generalised, those above the upper one
removed, wherever they occur.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from math import log2

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.near_duplicates import shingles
from spamsift.llm.tables import frames, materialise, replace_columns
from spamsift.llm.words import words
from spamsift.sources.tables import read

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits is tried from its first digit only: where that fails, the
# rest of the run fails too, and long runs cost no more than short ones.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Words on each side of an identifier that may belong to its owner.
CONTEXT_WORDS = 8
# Different surroundings in which a term must stand beside an identifier.
LEAST_CONTEXTS = 3
# Bits of disclosure from which a term is generalised, and removed.
GENERALISE_BITS, REMOVE_BITS = 1.0, 3.0
# Terms whose frequency is counted in one pass over the documents.
BLOCK_TERMS = 1_000_000
# Pairs of term and document that a task holds before it hands them on.
HELD_PAIRS = 2_000_000


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local@domain, searched from each @ so that long
    texts without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            free = found.end()
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and place."""
    out = [("email", a, b) for a, b in emails(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(len(n.lstrip("0")) < 4 and int(n) < 256 for n in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def signature(own: list[bytes]) -> int:
    """The least shingle of a text, from its words; copies have the same."""
    return int(shingles([b" ".join(own)])[1][0].view("int64"))


def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(entity, term, surroundings, document) for the words around each identifier."""
    for batch in batches:
        rows = set()
        for text in batch["text"]:
            found = identifiers(text or "")
            doc = signature(words(text)) if found else None
            for _, start, end in found:
                entity = blake2b(text[start:end].lower().encode(), digest_size=8).digest()
                # Enough text for the words wanted, unless they are very long.
                near = words(text[max(0, start - 20 * CONTEXT_WORDS):start])[-CONTEXT_WORDS:] + words(text[end:end + 20 * CONTEXT_WORDS])[:CONTEXT_WORDS]
                place = blake2b(b" ".join(near), digest_size=8).digest()
                rows.update((entity, term, place, doc) for term in near)
        yield from frames(rows, ["entity", "term", "place", "doc"])


def terms_beside_identifiers(docs: DataFrame, least_contexts: int) -> DataFrame:
    """(term, near): the most documents in which a term stands beside one
    entity. It must do so in several contexts, so that a passage that is merely
    copied into many documents doesn't make its words revealing."""
    return (docs.mapInPandas(contexts, "entity binary, term binary, place binary, doc bigint")
            .groupBy("entity", "term").agg(F.countDistinct("place").alias("places"), F.countDistinct("doc").alias("near"))
            .where(F.col("places") >= least_contexts).groupBy("term").agg(F.max("near").alias("near")))


def frequencies(docs: DataFrame, near: dict[bytes, int]) -> dict[bytes, int]:
    """In how many different documents each term occurs. Only the documents'
    signatures travel, and a task stops to count a term once it has met it too
    often for it to reveal anything."""
    shared = docs.sparkSession.sparkContext.broadcast(near)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near, wanted = shared.value, set(shared.value)
        seen, held = defaultdict(set), 0
        for batch in batches:
            for text in batch["text"]:
                own = words(text)
                terms = wanted.intersection(own)
                doc = signature(own) if terms else None
                held += len(terms)
                for term in terms:
                    seen[term].add(doc)
                    if len(seen[term]) > most_documents(near[term]):
                        wanted.discard(term)
            if held > HELD_PAIRS:
                yield from frames(((term, doc) for term, met in seen.items() for doc in met), ["term", "doc"])
                seen, held = defaultdict(set), 0
        yield from frames(((term, doc) for term, met in seen.items() for doc in met), ["term", "doc"])

    rows = docs.mapInPandas(counted, "term binary, doc bigint").groupBy("term").agg(F.countDistinct("doc").alias("n")).collect()
    return {bytes(r["term"]): r["n"] for r in rows}


def most_documents(near: int) -> float:
    """In how many documents a term may occur at most to be revealing."""
    return near / (1 - 2 ** -GENERALISE_BITS)


def disclosure(near: dict[bytes, int], frequency: dict[bytes, int]) -> dict[bytes, float]:
    """Bits that each term discloses, of those that must not stay."""
    bits = {term: -log2(max(1 - near[term] / n, 2 ** -20)) for term, n in frequency.items()}
    return {term: b for term, b in bits.items() if b >= GENERALISE_BITS}


def revealing_spans(text: str, terms: dict[bytes, float], base: list[tuple[str, int, int]]) -> list[str]:
    """Places of revealing terms outside the identifiers."""
    if terms.keys().isdisjoint(words(text)):
        return []
    return [f"{'removed' if terms[word] >= REMOVE_BITS else 'generalised'}:{m.start()}:{m.end()}" for m in WORD.finditer(text)
            if (word := m[0].encode().lower()) in terms and not any(a < m.end() and m.start() < b for _, a, b in base)]


def block_finder(terms: Broadcast):
    """A function of (text, spans of earlier blocks) that gives a text's
    identifiers, and the spans with those of `terms` added."""
    columns = {f"n_{kind}": "bigint" for kind in KINDS} | {"identifiers": "array<string>", "terms": "array<string>"}

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    def found(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            rows = []
            for text, listed in zip(texts, before):
                text = text or ""
                base = identifiers(text)
                counts = [sum(kind == k for kind, *_ in base) for k in KINDS]
                rows.append((*counts, [f"{k}:{a}:{b}" for k, a, b in base], [*listed, *revealing_spans(text, terms.value, base)]))
            yield pd.DataFrame(rows, columns=[*columns])

    return found


def find_private_data(docs: DataFrame, text: str = "text", least_contexts: int = LEAST_CONTEXTS,
                      block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Adds what of each whole text is personal data.

    n_email, n_ip, n_card and n_phone; identifiers, their spans as
    kind:start:end (code points, end exclusive) by kind, then place; spans,
    those and the revealing terms, as `generalised` or `removed`. Null and
    empty texts have none. Rows stay as they are, and input columns with the
    names of the new ones are replaced.
    """
    own = docs.select(F.col(text).alias("text"))
    beside = materialise(terms_beside_identifiers(own, least_contexts))
    blocks = beside.count() // block_terms + 1
    out = docs.withColumn("__private", F.struct(F.array().cast("array<string>").alias("terms")))
    for k in range(blocks):
        block = beside.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == k).collect()
        near = {bytes(r["term"]): r["near"] for r in block}
        terms = disclosure(near, frequencies(own, near)) if near else {}
        found = block_finder(docs.sparkSession.sparkContext.broadcast(terms))
        out = out.withColumn("__private", found(F.col(text), F.col("__private.terms")))
        if blocks > 1:  # so that no task holds two blocks
            out = materialise(out)
    private = F.col("__private")
    place = F.transform(private["terms"], lambda s: F.struct(F.split(s, ":")[0].alias("kind"), F.split(s, ":")[1].cast("int").alias("start"), s.alias("span")))
    ordered = F.transform(F.array_sort(place), lambda s: s["span"])
    return replace_columns(out, **{f"n_{kind}": private[f"n_{kind}"] for kind in KINDS},
                           identifiers=F.array_join(private["identifiers"], ","),
                           spans=F.array_join(F.concat(private["identifiers"], ordered), ",")).drop("__private")


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the spans that find_private_data() gave: identifiers and
    generalised terms by their kind in brackets, removed terms by nothing."""
    @F.pandas_udf("string")
    def rewritten(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, listed in zip(texts, spans):
            cuts = sorted((int(a), int(b), kind) for kind, a, b in (s.split(":") for s in (listed or "").split(",") if s))
            parts, at = [], 0
            for start, end, kind in cuts:
                if end > at:
                    parts += [t[at:max(at, start)], "" if kind == "removed" else f"<{kind}>"]
                    at = end
            out.append("".join(parts) + t[at:] if t else t)
        return pd.Series(out)

    return replace_columns(docs, **{text: rewritten(docs[text], docs["spans"])}).select(*docs.columns)


def private_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by place."""
    found = find_private_data(read(spark, folder, "documents").select("doc_id", "text"))
    return replace_columns(found, base_sha256=F.sha2("identifiers", 256)).drop("text", "identifiers")
