"""Operators on whole tables. All texts and vectors are made up."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spamsift.llm import line_dedup, mixing, near_duplicates, vector_search
from spamsift.llm.words import words


def test_similarity_equals_its_definition():
    def counts(text):
        own = words(text)
        return Counter(tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))) if own else {}

    draw = random.Random(3)
    for _ in range(100):
        one = draw.choices("a b c dd é".split(), k=draw.randint(0, 40))
        other = [w if draw.random() < 0.95 else "x" for w in one]
        x, y = counts(" ".join(one)), counts(" ".join(other))
        every = {*x, *y}
        true = sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in every) for d in every if d in x and d in y)
        assert near_duplicates.similarity(" ".join(one), " ".join(other)) == pytest.approx(true)


def test_similarity_at_the_threshold_counts(spark):
    one = [f"w{k}" for k in range(94)]
    other = [*one]
    other[30] = other[60] = "changed"
    assert near_duplicates.similarity(" ".join(one), " ".join(other)) == 0.8
    texts = spark.createDataFrame([(b"a", " ".join(one), 1, 1), (b"b", " ".join(other), 2, 1)], "digest binary, text string, id int, version int")
    pairs = spark.createDataFrame([(b"a", b"b")], "a binary, b binary")
    assert near_duplicates.verified(pairs, texts.drop("digest"), texts.drop("text"), 0.8).count() == 1


def test_near_duplicate_classes(spark):
    draw = random.Random(6)
    vocabulary = [f"w{k}" for k in range(500)]
    base = [draw.choices(vocabulary, k=200) for _ in range(6)]
    rows = [(k, " ".join(words)) for k, words in enumerate(base)]
    for k in range(6, 120):
        copy = [*base[k % 3]]
        copy[draw.randrange(200)] = "changed"
        rows.append((k, " ".join(copy)))
    rows += [(200, rows[5][1].upper()), (201, None), (202, ""), (203, "!"), (None, "x"), (4, rows[4][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, class_id int")
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    assert all(r["class_id"] == (r["doc_id"] % 3 if r["doc_id"] < 120 and r["doc_id"] > 5 else 5 if r["doc_id"] == 200 else r["doc_id"])
               for r in found if r["doc_id"] is not None)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_repeated_passages_stay_once(spark):
    def passage(name):
        return [f"{name} line {k} has quite some words in it" for k in range(4)]

    texts = {1: passage("a") + ["own text of one"], 2: ["first of two", *passage("a"), "last of two"], 3: passage("a"), 4: passage("b") * 2, 5: ["short"], 6: None, 7: []}
    rows = [(k, None if t is None else "\n".join(t), "x") for k, t in texts.items()] + [(None, "\n".join(passage("a")), "x"), (1, "\n".join(texts[1]), "x")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string, LINES_REMOVED string")).collect()
    left = {r["doc_id"]: r["text"] for r in found}
    assert len(found) == len(rows)
    assert left[1] == "\n".join(texts[1]) and left[2] == "first of two\nlast of two" and left[3] == ""
    assert left[4].strip() == "\n".join(passage("b")) and left[5] == "short" and left[6] is None and left[7] == ""
    assert left[None] == "\n".join(passage("a"))


def test_passages_of_short_lines_and_of_long_sentences_are_found(spark):
    draw = random.Random(8)

    def some(n):
        return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]

    verse, sentence, few = "\n".join(some(60)), " ".join(some(60)), "\n".join(some(5))
    texts = [f"{' '.join(some(9))}\n{part}\n{' '.join(some(9))}" for part in (verse, verse, sentence, sentence, few, few)]
    # The passage inside longer sentences, without a mark at its ends.
    texts += [" ".join([*some(20), sentence, *some(20)])]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")).collect()
    left = {r["doc_id"]: r["text"] for r in found}
    assert all(left[k] == texts[k] for k in (0, 2, 4, 5))
    assert left[1] == texts[1].replace(verse + "\n", "")
    assert len(words(left[3])) == 18 and len(words(left[6])) < 40 + 25


def test_schedule_stays_within_one_block_of_the_exact_weights(spark):
    weights = {**{f"s{k}": 1.37 ** k + k % 3 for k in range(18)}, None: 0.4, "rare": 0.001}
    rows = mixing.period_schedule(mixing.period_shares(spark.createDataFrame([*weights.items()], "source string, weight double"), 1_000, 100)).collect()
    period, turns = rows[0]["period"], {slot: k for k, r in enumerate(rows) for slot in r["turns"]}
    assert sorted(turns) == list(range(period)) and all(r["chars"] <= 100 for r in rows)
    # The text that each weight asks for in one slot.
    exact = np.array([weights[r["source"]] for r in rows]) / sum(weights.values()) * 1_000 * 100 / period
    text = np.zeros(len(rows))
    for slot in range(100_000):
        text[turns[slot % period]] += rows[turns[slot % period]]["chars"]
        assert np.abs(text - exact * (slot + 1)).max() < 100


def test_mixture_holds_its_weights_to_the_end(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "substr('abc', cast(id % 3 as int) + 1, 1) as source", "repeat('x', cast(id % 7 as int)) as text")
    weights = {"a": 0.12345, "b": 0.33333, "c": 0.54322}
    mixed = mixing.interleave(docs, spark.createDataFrame([*weights.items()], "source string, weight double"), block_chars=20, period=10)
    rows = mixed.where("balanced").select("source", "slot", F.length("text").alias("chars")).collect()
    total = Counter()
    for r in rows:
        total[r["source"]] += r["chars"]
    # A block of the slot, and what the text at its end reaches beyond it.
    assert sum(total.values()) > 100_000
    assert all(abs(total[s] - w * sum(total.values())) < 2 * 20 for s, w in weights.items())


def test_texts_longer_than_a_block_use_up_the_slots_of_their_source(spark):
    rows = [(k, "ab"[k % 2], "x" * (1_000 if k % 10 == 0 else 100)) for k in range(200)]
    mixed = mixing.interleave(spark.createDataFrame(rows, "doc_id int, source string, text string"),
                              spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double"), block_chars=100).collect()
    for source in "ab":
        own = sorted((r["slot"], len(r["text"])) for r in mixed if r["source"] == source)
        assert all(later - slot == 2 * chars // 100 for (slot, chars), (later, _) in zip(own, own[1:]))


def test_mixture_holds_every_row(spark):
    rows = [(k, "abc"[k % 3] if k % 5 else None, "text " * (k % 40)) for k in range(300)] + [(None, "a", None), (1, "b", "text "), (1, "b", "text ")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, source string, text string, slot string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.interleave(docs, weights, block_chars=200, period=20).collect()
    assert Counter((r["doc_id"], r["source"]) for r in mixed) == Counter((r[0], r[1]) for r in rows)
    assert all((r["slot"] is None) == (r["source"] == "c") for r in mixed)
    assert mixing.interleave(docs.limit(0)).count() == 0


def test_vector_search_reaches_brute_force(spark):
    draw = np.random.default_rng(8)
    values = draw.normal(size=(3000, 16))
    values[:400] = values[0]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(values)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (None, [1.0] * 16)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0).toPandas()
    assert set(found["query_id"]) == set(range(0, 3000, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        score = (values * values[query]).sum(1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:20]
        own = own.sort_values("rank")
        assert np.allclose(own["score"], score[own["vec_id"]], rtol=0, atol=1e-12) and len(own) == 20
        hits += len({*best} & {*own["vec_id"]})
        if query < 400:
            assert own["vec_id"].tolist() == best.tolist()
    assert hits / len(found) >= 0.9
