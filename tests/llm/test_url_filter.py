"""Address rules, and the classifier on held-out hosts. All addresses are made up."""

import zlib

import pytest

from spamsift.llm import url_filter

CASES = {
    None: ("", "", None), "": ("", "", None), "example.org/es/": ("", "", None),
    "http://example.org/es/1": ("example.org", "/es/1", "block"), "https://WWW.Example.ORG/en/17#x": ("www.example.org", "/en/17", "block"),
    "https://www.example.org/en/21?q=/en/1": ("www.example.org", "/en/21", "allow"), "ftp://badexample.org/es/": ("badexample.org", "/es/", "allow"),
    "http://shop.com/fr/x": ("shop.com", "/fr/x", "allow"), "http://shop.com/FR/x": ("shop.com", "/FR/x", None), "http://shop.com/de/?a#b": ("shop.com", "/de/", "block"),
    "http://example.org": ("example.org", "", None), "a://b?x://c/d": ("b", "", None), "http:///x": ("", "/x", None), "http://É.ORG/\n/x": ("É.org", "/\n/x", "allow"),
}


@pytest.fixture(scope="module")
def model():
    return url_filter.learn_addresses(url_filter.labelled_addresses())


def test_rules_and_parts_of_addresses(spark, model):
    urls = [*CASES, "http://shop.com/fr/" + "ab1/" * 100_000, "http://shop.com/fr/x"]
    found = url_filter.judge_addresses(spark.createDataFrame([(u, 1) for u in urls], "url string, SCORE int"), model).collect()
    assert len(found) == len(urls) and [c.lower() for c in found[0].asDict()] == ["url", "host", "path", "rule", "verdict", "score"]
    for row in found:
        host, path, verdict = CASES.get(row["url"], ("shop.com", row["path"], "allow"))
        assert (row["host"], row["path"]) == (host, path)
        assert row["verdict"] == verdict if verdict else row["rule"] is None and row["verdict"] == ("block" if row["score"] >= 0.5 else "allow")
        assert url_filter.split_address(row["url"] or "") == (host, path)


def test_held_out_hosts():
    """Hosts that the classifier has not seen are told apart better than by
    calling all of them harmless."""
    labelled = [(url, label, zlib.crc32(url_filter.split_address(url)[0].encode()) % 5) for url, label in url_filter.labelled_addresses()]
    right = 0
    for fold in range(5):
        own = url_filter.learn_addresses([(url, label) for url, label, part in labelled if part != fold])
        right += sum((own.score(*url_filter.split_address(url)) >= 0.5) == label for url, label, part in labelled if part == fold)
    assert right / len(labelled) > 0.7
    assert sum(label == 0 for _, label, _ in labelled) / len(labelled) < 0.56


def test_an_empty_table(spark, model):
    assert url_filter.judge_addresses(spark.createDataFrame([], "url string"), model).count() == 0
