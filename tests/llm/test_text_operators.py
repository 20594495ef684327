"""Operators on single texts. All texts, addresses and numbers are made up."""

import os
import random
import re
import time

import pytest

from spamsift.llm import decontamination, licenses, main_text, private_data, token_counts, toxicity
from spamsift.llm.page_examples import labelled_pages

ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "plain words"), (4, "same"), (4, "same"), (5, "é😀 " * 3000)]


def odd_rows(spark, extra="score"):
    return spark.createDataFrame([(*row, "x") for row in ODD], f"doc_id bigint, text string, {extra} string")


def test_prefix_token_counts_equal_encoding_each_prefix():
    counter = token_counts.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    draw = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "'s", "é", "日本", "😀", "23", "--", "<|endoftext|>", "<|endof", "hello"]
    for _ in range(200):
        text = "".join(draw.choices(parts, k=draw.randint(0, 10)))
        full = [len(counter.tokenizer.encode(text[:n], add_special_tokens=False)) for n in range(len(text) + 1)]
        table = counter.table(text)
        assert [counter.prefix_tokens(table, n) for n in range(len(text) + 1)] == full
        assert counter.fitting(table, 3) == max(n for n, size in enumerate(full) if size <= 3)


def test_cuts_equal_trying_every_length():
    counter = token_counts.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    draw = random.Random(4)
    parts = [" ", "  ", "\n", "a", "ab", " the", "!?", "12", "é", "日本", "   \t", "aaaaaaaa", "<|endoftext|>"]
    for _ in range(300):
        text = "".join(draw.choices(parts, k=draw.randint(1, 25)))
        table = counter.table(text)
        for budget in range(0, table[2][-1] + 1):
            true = max(n for n in range(len(text) + 1) if len(counter.tokenizer.encode(text[:n], add_special_tokens=False).ids) <= budget)
            assert counter.fitting(table, budget) == true, (text, budget)


@pytest.mark.parametrize("long", [" ", "a", "-", "\n", "é", "7"])
def test_long_runs_of_one_sign_are_cut_quickly(long):
    counter = token_counts.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    text = "word " * 400 + long * 1_000_000
    start = time.process_time()
    cut = counter.fitting(counter.table(text), 512)
    assert time.process_time() - start < 10
    assert len(counter.tokenizer.encode(text[:cut], add_special_tokens=False).ids) <= 512 < len(counter.tokenizer.encode(text[:cut + 1], add_special_tokens=False).ids)


def test_token_counts_of_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    rows = token_counts.count_tokens(odd_rows(spark, "n_tokens"), path).collect()
    assert len(rows) == len(ODD)
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows if r["doc_id"] in (1, 2)} == {1: (0, 0), 2: (0, 0)}
    assert [r["over_limit"] for r in rows if r["doc_id"] == 5] == [True]


def test_identifiers_equal_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": lambda: True, "ip": lambda: all(int(n) < 256 for n in found.split(".")), "phone": lambda: 8 <= len(digits) <= 15,
                "card": lambda: 16 <= len(digits) <= 19 and private_data.passes_luhn(digits)}[kind]()

    draw = random.Random(2)
    parts = ["a", "b@", "@", "c.d", ".", "-", "1", "12", "4111 1111 1111 1111", "+49 ", "(30)", " ", "é", "%", "192.168.0.1", "300", "+1"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert private_data.identifiers(text) == [(kind, *m.span()) for kind, p in plain.items() for m in re.finditer(p, text) if holds(kind, m[0])]


def test_terms_beside_one_entity_only_are_revealing(spark):
    fillers = "one two three four five six seven eight nine ten".split()
    texts = [f"{fillers[k]} {fillers[-k]} goatherd jo@mail.example.com {fillers[k]} and {fillers[k - 2]}" for k in range(8)]
    texts += [f"{a} and {b}" for a in fillers for b in fillers] + [None, ""]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string")
    for block_terms in (1_000_000, 1):
        found = private_data.find_private_data(docs, block_terms=block_terms)
        clean = {r["doc_id"]: r["text"] for r in private_data.sanitise(found).collect()}
        assert "goatherd" not in clean[0] and "<email>" in clean[0] and "and" in clean[0]
        assert clean[20] == texts[20] and clean[len(texts) - 2] is None


def test_disclosure_counts_different_documents(spark):
    def own(k):
        return " ".join(f"w{k}x{n}" for n in range(12))

    # Ten copies of three documents with a revealing term; and one document
    # that lists an address beside a word that nine others hold too.
    texts = [f"{own(k)} goatherd jo@mail.example.com {own(k + 50)}" for k in range(3)] * 10
    texts += [" ".join(f"{own(100 + k)} common al@mail.example.com {own(200 + k)}" for k in range(10))]
    texts += [f"{own(300 + k)} common" for k in range(9)]
    found = private_data.find_private_data(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string"))
    clean = {r["doc_id"]: r["text"] for r in private_data.sanitise(found).collect()}
    assert all("goatherd" not in clean[k] for k in range(30))
    assert all("common" in clean[k] for k in range(30, 40))


def test_license_rules_and_phrases(spark):
    texts = {1: "Released under the MIT License.", 2: "GNU Lesser General Public License v2.1", 3: "SPDX-License-Identifier: BSD-3-Clause", 4: "no such thing", 5: None}
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id int, text string")).collect()}
    assert (rows[1]["labels"], rows[1]["n_base"], rows[1]["first_word"]) == ("mit", 1, 3)
    assert (rows[2]["base_labels"], rows[2]["labels"]) == ("gpl", "gpl,lgpl")
    assert rows[3]["labels"] == "bsd-3-clause" and rows[3]["first_word"] is None
    assert rows[4]["score"] == 0 and rows[5]["n_words"] == 0
    assert licenses.scan_licenses(odd_rows(spark)).count() == len(ODD)


@pytest.mark.parametrize("text, label", [
    ("distributed under the gpl", "gpl"), ("released under mit", "mit"), ("licence: mit", "mit"), ("(c) 2021 jo", "copyright"), ("© 2021 jo", "copyright")])
def test_licenses_without_the_usual_words(text, label):
    assert [found[2] for found in licenses.detections(text)] == [label]


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: MIT-0", "mit-0"), ("SPDX-License-Identifier: Apache-2.0 OR MIT", "apache,mit"), ("license: gpl-3", "gpl"), ("License: Apache 2.0", "apache"),
    ("// SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) AND BSD-3-Clause\nint mit;", "bsd-3-clause,gpl"), ("license: mit-0", "mit-0"),
    ("SPDX-License-Identifier: MITRE", ""), ("see https://opensource.org/licenses/MIT-0", "mit-0"), ("license: cc-by-sa-4.0", "cc-by-sa"), ("commit to it, licensed or not", ""),
    ("# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software", "mit"),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that", "bsd"),
    ("you may not use this file except in compliance with the License.", "apache"),
    ("You should have received a copy of the GNU Lesser General Public License\n * along with this library.", "gpl,lgpl")])
def test_labels_of_license_statements(text, labels):
    assert licenses._scan(text)[5] == labels


def test_license_rules_take_time_in_proportion():
    for part in ("copyright" + " " * 200_000, "copyright (c) " * 20_000, "spdx-license-identifier: mit or " * 10_000, "permission is hereby " * 10_000, "license: " * 20_000, "gpl " * 50_000):
        start = time.process_time()
        licenses.detections(part + "license")
        assert time.process_time() - start < 5, part[:30]


def test_main_text_of_held_out_examples():
    pages = labelled_pages(200)
    model, right, total = main_text.train(pages[::2]), 0, 0
    for page in pages[1::2]:
        serial = iter(range(10_000))
        page = [(re.sub(r"(?<=[a-z])(?=[.?]?</)", lambda _: f" n{next(serial)}", part), label) for part, label in page]
        kept = set(main_text.main_text("".join(part for part, _ in page), model).split("\n"))
        for part, label in page:
            for block in main_text.blocks(part):
                right += bool(block.text) and (block.text in kept) == bool(label)
                total += bool(block.text)
    assert right / total > 0.97


@pytest.mark.parametrize("html", [None, "", "<", "<p", "<!-- open", "<a href='x", "</p></div>", "<script>never closed", "<ul>" * 3000])
def test_main_text_of_broken_pages(html):
    assert main_text.main_text(html, main_text.train(labelled_pages(20))) in ("", "<", "<p", "<a href='x")


def test_contamination_equals_brute_force(spark):
    draw = random.Random(4)
    alphabet = "a b c d e".split()
    items = [(k, " ".join(draw.choices(alphabet, k=n))) for k, n in enumerate([12, 14, 3, 10, 11, 0])] + [(7, None), (None, "a b c")]
    texts = [" ".join(draw.choices(alphabet, k=30)) + " " + items[k % 6][1].upper() for k in range(40)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    expected = {}
    for k, text in enumerate(texts):
        words, hit, ids = (text or "").lower().split(), set(), set()
        for item, item_text in items:
            own = (item_text or "").split()
            for window in {tuple(own[a:a + 10]) for a in range(max(1, len(own) - 9))} if own and item is not None else ():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(str(item))
        expected[k] = (len(words), len(hit), sorted(ids))
    for block_chars in (1_000_000, 40):
        marked = decontamination.mark_contamination(docs, spark.createDataFrame(items, "item_id int, text string"), block_chars=block_chars)
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in marked.collect()} == expected


def test_toxicity_learns_folds_and_excepts(spark):
    draw = random.Random(5)
    plain = [f"w{chr(97 + k)}rd{chr(97 + j)}" for k in range(20) for j in range(5)]
    rows = [(" ".join(draw.choices(plain, k=40) + ["vermin", "vermin"] * (k % 4 == 0)), int(k % 4 == 0)) for k in range(400)]
    rows += [(" ".join(draw.choices(plain, k=40) + ["harmless", "vermin"]), 0) for _ in range(30)] + [(None, 1), ("x", None), ("x", 7)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["wardb v3rm1n wardc", "wardb wardc", "wardb harmless vermin wardc", None, ""]
    docs = spark.createDataFrame([(k, t, 9) for k, t in enumerate(texts)], "doc_id int, text string, Score int")
    assert [r["predicted"] for r in toxicity.score_toxicity(docs, lexicon).orderBy("doc_id").collect()] == [1, 0, 0, 0, 0]


def test_held_out_accuracy_on_documents(spark, mid):
    found = toxicity.document_toxicity(spark, mid).where("held_out").join(spark.read.parquet(f"{mid}/labels.parquet"), "doc_id").toPandas()
    assert (found["predicted"] == found["toxic"]).mean() > 0.95
