"""Spelling variants against a comparison of all pairs. All words are made up."""

import random
import re
import zlib
from collections import Counter

import pytest

from spamsift.llm import spelling


def near(one, other):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(one) > len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    return len(other) == len(one) + 1 and any(other[:k] + other[k + 1:] == one for k in range(len(other)))


def expected(times):
    out = {}
    for word, n in times.items():
        others = [(-times[w], w) for w in times if near(word, w)]
        best = min(others, default=None)
        form = best[1] if best and -best[0] >= 2 * n else None
        out[word] = {"word": word, "form": form, "n": n, "n_near": len(others), "form_n": times[form] if form else None}
    for word, row in out.items():
        while out[word]["form"]:
            word = out[word]["form"]
        row["root"] = word
    return out


@pytest.mark.parametrize("index_letters", [500, 10_000_000])
def test_variants_equal_a_comparison_of_all_pairs(spark, index_letters):
    """Small indexes make common halves of words divide again and again."""
    draw = random.Random(5)
    times = {"".join(draw.choices("abcé", k=draw.randint(5, 8))): draw.choice([3, 3, 4, 6, 9, 20, 50, 200]) for _ in range(400)}
    times |= {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "a" * 3000: 3, "a" * 3001: 7, "ÿ" * 5: 3, "zzzzz": 5}
    found = spelling.variants(spark.createDataFrame([*times.items()], "word string, n bigint"), index_letters).collect()
    assert {r["word"]: r.asDict() for r in found} == expected(times) and len(found) == len(times)


def test_vocabulary_equals_its_definition(spark):
    draw = random.Random(7)
    rows = [(k, " ".join(draw.choices(["Hello", "wörld", "ÀÉÿüß", "naïve-words", "x1abcde", "abcdeŁfghij", "WORDS", "日本", "tiny", "e\u0301clair"], k=60))) for k in range(300)]
    rows += [(300, None), (301, ""), (302, "longer " * 50_000), (5, rows[5][1]), (None, "nobody " * 200)]
    true = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            true[run if h % 7 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    found = spelling.vocabulary(spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, word int"), slips=7).collect()
    assert {r["word"]: r["n"] for r in found} == {w: n for w, n in true.items() if len(w) >= 5 and n >= 3}


def test_an_empty_vocabulary_has_no_variants(spark):
    assert spelling.variants(spelling.vocabulary(spark.createDataFrame([], "doc_id int, text string"))).collect() == []
