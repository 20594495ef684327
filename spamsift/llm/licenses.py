"""Licence detection by ordered signature rules.

Each rule is a regular expression that names a licence. A rule runs only on
texts that hold keywords without which it can't match, so most texts cost one
pass for the keywords.
Rules are ordered: identifiers and links are surest, then the wording of the
licences themselves, then grants ("released under ..."), then a bare name. Where detections overlap, the one of the better
rule suppresses every other that lies inside its interval, so a grant of the
"GNU Lesser General Public License" is not also one of the general licence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import replace_columns
from spamsift.llm.words import words
from spamsift.sources.tables import read

# Phrases of whole words, and the label that each one proves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label: (SPDX identifier, name, address), as regular expressions over
# lower-case text.
LICENSES = {
    "mit-0": (r"mit-0", r"mit no attribution", r"opensource\.org/licenses?/mit-0"),
    "mit": (r"mit", r"(?:mit|expat)(?: x11)?", r"opensource\.org/licenses?/mit(?!-0)"),
    "apache": (r"apache-[12]\.[01]", r"apache(?: software)?", r"apache\.org/licenses"),
    "agpl": (r"agpl-3\.0(?:-only|-or-later)?", r"(?:gnu )?(?:affero general public|agpl)(?:v?3)?", r"gnu\.org/licenses/agpl"),
    "lgpl": (r"lgpl-[23]\.[01](?:-only|-or-later)?", r"(?:gnu )?(?:lesser general public|library general public|lgpl)(?:v?[23](?:\.1)?)?",
             r"gnu\.org/licenses/lgpl"),
    "gpl": (r"gpl-[123]\.0(?:-only|-or-later)?", r"(?:gnu )?(?:general public|gpl)(?:v?[123])?", r"gnu\.org/licenses/(?:old-licenses/)?gpl"),
    "gfdl": (r"gfdl-1\.[123](?:-only|-or-later)?", r"(?:gnu )?(?:free documentation|gfdl|fdl)", r"gnu\.org/licenses/fdl"),
    "bsd-2-clause": (r"bsd-2-clause", r"(?:simplified|freebsd|2[- ]clause|two[- ]clause) bsd|bsd[- ]2[- ]clause", r"opensource\.org/licenses?/bsd-2-clause"),
    "bsd-3-clause": (r"bsd-3-clause", r"(?:new|modified|revised|3[- ]clause|three[- ]clause) bsd|bsd[- ]3[- ]clause", r"opensource\.org/licenses?/bsd-3-clause"),
    "bsd": (r"bsd-4-clause", r"(?:original |4[- ]clause )?bsd", r"opensource\.org/licenses?/bsd-license"),
    "0bsd": (r"0bsd", r"zero[- ]clause bsd|bsd zero[- ]clause", r"opensource\.org/licenses?/0bsd"),
    "isc": (r"isc", r"isc", r"opensource\.org/licenses?/isc"),
    "mpl": (r"mpl-[12]\.[01]", r"mozilla public|mpl", r"mozilla\.org/(?:en-us/)?mpl"),
    "epl": (r"epl-[12]\.0", r"eclipse public|epl", r"eclipse\.org/legal/epl"),
    "cddl": (r"cddl-1\.[01]", r"common development and distribution|cddl", r"opensource\.org/licenses?/cddl"),
    "cpl": (r"cpl-1\.0", r"common public", r"opensource\.org/licenses?/cpl"),
    "eupl": (r"eupl-1\.[012]", r"european union public|eupl", r"joinup\.ec\.europa\.eu/[^\s]*eupl"),
    "artistic": (r"artistic-[12]\.0", r"(?:perl )?artistic", r"opensource\.org/licenses?/artistic"),
    "zlib": (r"zlib", r"zlib(?:/libpng)?", r"zlib\.net/zlib_license"),
    "boost": (r"bsl-1\.0", r"boost software", r"boost\.org/license"),
    "unlicense": (r"unlicense", r"unlicense", r"unlicense\.org"),
    "wtfpl": (r"wtfpl", r"do what the fuck you want to public|wtfpl", r"wtfpl\.net"),
    "postgresql": (r"postgresql", r"postgresql", r"postgresql\.org/about/licen[cs]e"),
    "python": (r"python-2\.0|psf-2\.0", r"python software foundation|psf", r"docs\.python\.org/3/license"),
    "php": (r"php-3\.0[01]?", r"php", r"php\.net/license"),
    "openssl": (r"openssl", r"openssl", r"openssl\.org/source/license"),
    "ofl": (r"ofl-1\.[01]", r"(?:sil )?open font|ofl", r"scripts\.sil\.org/ofl"),
    "odbl": (r"odbl-1\.0", r"open database|odbl", r"opendatacommons\.org/licenses/odbl"),
    "odc-by": (r"odc-by-1\.0", r"open data commons attribution", r"opendatacommons\.org/licenses/by"),
    "upl": (r"upl-1\.0", r"universal permissive", r"opensource\.org/licenses?/upl"),
    "bsl": (r"busl-1\.1", r"business source", r"mariadb\.com/bsl"),
    "sspl": (r"sspl-1\.0", r"server side public", r"mongodb\.com/licensing/server-side-public-license"),
    "elastic": (r"elastic-2\.0", r"elastic", r"elastic\.co/licensing/elastic-license"),
    "cc0": (r"cc0-1\.0", r"(?:creative commons |cc[- ]?)(?:zero|0)", r"creativecommons\.org/publicdomain/zero"),
    "cc-by-nc-nd": (r"cc-by-nc-nd-[1-4]\.[05]", r"cc[- ]by[- ]nc[- ]nd|creative commons attribution[- ]non-?commercial[- ]no-?deriv\w*", r"creativecommons\.org/licenses/by-nc-nd"),
    "cc-by-nc-sa": (r"cc-by-nc-sa-[1-4]\.[05]", r"cc[- ]by[- ]nc[- ]sa|creative commons attribution[- ]non-?commercial[- ]share-?alike", r"creativecommons\.org/licenses/by-nc-sa"),
    "cc-by-nc": (r"cc-by-nc-[1-4]\.[05]", r"cc[- ]by[- ]nc|creative commons attribution[- ]non-?commercial", r"creativecommons\.org/licenses/by-nc/"),
    "cc-by-nd": (r"cc-by-nd-[1-4]\.[05]", r"cc[- ]by[- ]nd|creative commons attribution[- ]no-?deriv\w*", r"creativecommons\.org/licenses/by-nd"),
    "cc-by-sa": (r"cc-by-sa-[1-4]\.[05]", r"cc[- ]by[- ]sa|creative commons attribution[- ]share-?alike", r"creativecommons\.org/licenses/by-sa"),
    "cc-by": (r"cc-by-[1-4]\.[05]", r"cc[- ]by|creative commons attribution", r"creativecommons\.org/licenses/by/"),
}
# What a text that names the licence holds, where that is not its label.
NAMED = {
    "mit": ("mit", "expat"), "mit-0": ("mit no attribution",), "agpl": ("affero", "agpl"), "lgpl": ("lesser general", "library general", "lgpl"),
    "gpl": ("general public", "gpl"), "gfdl": ("free documentation", "fdl"), "bsd-2-clause": ("bsd",), "bsd-3-clause": ("bsd",), "0bsd": ("bsd",),
    "mpl": ("mozilla public", "mpl"), "epl": ("eclipse public", "epl"), "cddl": ("common development", "cddl"), "cpl": ("common public",),
    "eupl": ("european union public", "eupl"), "wtfpl": ("do what the fuck", "wtfpl"), "python": ("python software", "psf"),
    "ofl": ("open font", "ofl"), "odbl": ("open database", "odbl"), "odc-by": ("open data commons",), "upl": ("universal permissive",),
    "bsl": ("business source",), "sspl": ("server side public",), "cc0": ("creative commons", "cc"),
} | {label: ("creative commons", "cc") for label in LICENSES if label.startswith("cc-")}
GRANTED = ("licensed", "licenced", "released", "distribute", "published", "available", "shared", "covered", "provided")
# An SPDX expression and its parts: "with" puts an exception behind a licence.
EXPRESSION = re.compile(r"spdx-license-identifier:\s*((?:\(\s*)*[\w.+-]+(?:[ \t)]+(?:and|or|with)\s+(?:\(\s*)*[\w.+-]+)*)")
OPERAND = re.compile(r"(?:(with)\s+)?(?!(?:and|or|with)\b)([\w.-]*\w)\+?")
# Rule kinds from surest to weakest: pattern around the parts of the table that
# it takes (0 identifier, 1 name, 2 address), and confidence.
KINDS = (
    (r"https?://(?:www\.)?{2}", 0.95),
    (r"\b(?:licen[cs]ed|released|distributed|published|available|redistributed?|shared|covered|provided)\s+(?:\w+\s+){{0,4}}?(?:under|by)\s+"
     r"(?:the\s+)?(?:terms\s+(?:and\s+conditions\s+)?of\s+)?(?:the\s+|an?\s+)?(?:{1})\b(?:[\s-]+licen[cs]e)?", 0.9),
    (r"\b(?:{1})[\s-]+licen[cs]e\b(?:,?\s+(?:version|v\.?)\s*[0-9.]*[0-9])?", 0.8),
    (r"\blicen[cs]e:\s*(?:the\s+)?(?:{0}|(?:{1})(?:[ -]?v?[0-9](?:\.[0-9]+)*)?)(?![\w-])", 0.8),
)
# Sentences of the licences and of the notices that go with them. Any signs may
# stand between the words, such as line breaks and comment marks.
WORDINGS = (
    ("boost", "free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "all advertising materials mentioning features or use of this software must display"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("apache", "software distributed under the license is distributed on an as is basis"),
    ("agpl", "you should have received a copy of the gnu affero general public license"),
    ("lgpl", "you should have received a copy of the gnu lesser general public license"),
    ("gpl", "you should have received a copy of the gnu general public license"),
    ("gpl", "is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("epl", "the accompanying materials are made available under the terms of the eclipse public license"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what the fuck you want to"),
    ("ofl", "this font software is licensed under the sil open font license"),
    ("upl", "the larger works to which the software is contributed"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("artistic", "the copyright holder intends that a given package may be copied modified and or redistributed"),
)
# Statements that name no licence of the table.
NOTICES = (
    ("public-domain", r"\b(?:dedicated to|released into|placed in|in) the public domain\b", ("public domain",), 0.7),
    ("proprietary", r"\ball rights reserved\b", ("rights reserved",), 0.6),
    ("proprietary", r"\bproprietary and confidential\b", ("proprietary",), 0.7),
    ("copyright", r"(?:\bcopyright\b|©|\(c\))\s*+(?:(?:\(c\)|©)\s*+)?(?:19|20)[0-9]{2}\b", ("copyright", "©", "(c)"), 0.3),
)
# For each kind, the keywords of which a match holds one.
KEYWORDS = (("http",), GRANTED, ("license", "licence"), ("license:", "licence:"))


@lru_cache(1)
def rules() -> dict[tuple[str, ...], list[tuple[tuple[str, ...], int, str, re.Pattern, float]]]:
    """keywords: (further keywords, priority, label, pattern, confidence), best
    priority first. A match holds one of the keywords and one of the further."""
    out, priority = defaultdict(list), len(WORDINGS)
    for place, (label, sentence) in enumerate(WORDINGS):
        out[max(sentence.split(), key=len),].append((("",), place, label, re.compile(r"\b" + sentence.replace(" ", r"\W+") + r"\b"), 0.95))
    for (pattern, sure), keywords in zip(KINDS, KEYWORDS):
        for label, parts in LICENSES.items():
            named = NAMED.get(label, (label,)) if "{0}" not in pattern and "{1}" in pattern else ("",)
            out[keywords].append((named, priority, label, re.compile(pattern.format(*parts)), sure))
            priority += 1
    for label, pattern, keywords, sure in NOTICES:
        out[keywords].append((("",), priority, label, re.compile(pattern), sure))
        priority += 1
    return dict(out)


@lru_cache(10_000)
def identified(name: str) -> str | None:
    """The label of an SPDX identifier."""
    return next((label for label, (identifier, *_) in LICENSES.items() if re.fullmatch(identifier, name)), None)


def expressions(text: str) -> Iterator[tuple[int, int, int, str, float]]:
    """Every licence of the SPDX expressions in `text`, before all other rules."""
    for m in EXPRESSION.finditer(text) if "spdx-license-identifier:" in text else ():
        for part in OPERAND.finditer(text, *m.span(1)):
            if not part[1] and (label := identified(part[2])):
                yield -1, *part.span(2), label, 1.0


def detections(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, label, confidence) in lower-case `text`, by start, after
    suppression of what lies inside a better rule's detection."""
    found = {(priority, m.start(), m.end(), label, sure)
             for keywords, own in rules().items() if any(k in text for k in keywords)
             for named, priority, label, pattern, sure in own if any(k in text for k in named) for m in pattern.finditer(text)}
    found.update(expressions(text))
    kept: list[tuple[int, int, str, float]] = []
    for _, start, end, label, sure in sorted(found):
        if not any(a <= start and end <= b for a, b, _, _ in kept):
            kept.append((start, end, label, sure))
    return sorted(kept)


def phrase_places(tokens: list[bytes]) -> list[tuple[int, str]]:
    """(word index, label) wherever the words of a phrase follow each other."""
    out = []
    for phrase, label in PHRASES.items():
        parts = phrase.encode().split()
        at = -1
        while True:
            try:
                at = tokens.index(parts[0], at + 1)
            except ValueError:
                break
            if tokens[at:at + len(parts)] == parts:
                out.append((at, label))
    return out


def _scan(text: str | None) -> tuple:
    tokens = words(text)
    if not tokens:
        return 0, 0, None, None, "", "", 0.0, ""
    lower = text.lower()
    base = phrase_places(tokens) if "license" in lower else []
    more = detections(lower)
    places = [at for at, _ in base]
    own = {label for _, label in base}
    doubt = 1.0
    for sure in [0.8] * bool(own) + [sure for *_, sure in more]:
        doubt *= 1 - sure
    return (len(tokens), len(base), min(places, default=None), max(places, default=None), ",".join(sorted(own)),
            ",".join(sorted(own | {label for _, _, label, _ in more})), 1 - doubt,
            ",".join(f"{label}:{start}:{end}" for start, end, label, _ in more))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds what the licence rules find in each whole text.

    n_words; n_base, first_word, last_word and base_labels for the places of
    PHRASES (word indexes from 0, null without a place); labels with those of
    the rules too; score, the chance that a licence is really stated, from the
    confidence of all detections; detections as label:start:end over the
    lower-cased text. Null and empty texts have no words, no labels and score
    0. Repeated rows are scanned alike, and input columns with the names of
    the new ones are replaced.
    """
    columns = {"n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
               "base_labels": "string", "labels": "string", "score": "double", "detections": "string"}

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame([_scan(t) for t in texts], columns=[*columns])
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    found = docs.withColumn("__scan", scanned(F.col(text)))
    return replace_columns(found, **{name: F.col(f"__scan.{name}") for name in columns}).drop("__scan")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    return scan_licenses(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
