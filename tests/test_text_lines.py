"""Growing text files read as a stream. All envelope lines are made up."""

import io
import json
import re

import pytest

from spamsift.sources import text_lines
from spamsift.sources.text_lines import end_of_lines, lines_between
from spamsift.streaming.store import EpochTable
from spamsift.streaming.text_landing import ingest_text_lines

TEXTS = [b"", b"\n", b"\r\n", b"a", b"a\r", b"a\r\nb\n\n\rc\r\r\nlast", b"\x0b\x0c\x85\x1c one line \xe2\x80\xa8 still\n" * 3, b"long" * 9 + b"\r\n" + b"\xff\n"]


@pytest.mark.parametrize("text", TEXTS)
@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_pieces_of_any_size_hold_each_line_once(text, block, monkeypatch):
    monkeypatch.setattr(text_lines, "BLOCK_BYTES", block)
    whole = re.split(rb"\r\n|\r|\n", text)[:-1]
    end = end_of_lines(io.BytesIO(text), 0, len(text))
    assert end == len(text) - len(re.split(rb"\r\n|\r|\n", text)[-1])
    for size in range(1, len(text) + 2):
        assert [line for first in range(0, end, size) for line in lines_between(io.BytesIO(text), first, min(first + size, end))] == whole


def envelope(*labels):
    return json.dumps({str(k): {"s": f"re {k}", "t": "win cash now", "l": label} for k, label in enumerate(labels)}).encode()


def landed(spark, tmp_path, split_bytes):
    rows = ingest_text_lines(spark, str(tmp_path / "feed"), str(tmp_path / "landed"), split_bytes).collect()
    return sorted((r.stream, r.line_no, r.pos, r.feature0, r.feature2) for r in rows)


@pytest.mark.parametrize("split_bytes", [50, 10 ** 6])
def test_appended_lines_are_read_once(spark, tmp_path, split_bytes):
    for stream in ("train", "stream=test"):
        (tmp_path / "feed" / stream).mkdir(parents=True)
    train, test = tmp_path / "feed/train/lines.txt", tmp_path / "feed/stream=test/part-0.txt"
    train.write_bytes(envelope("ham", "spam") + b"\r\n\n" + envelope("ham") + b"\r" + envelope("spam")[:9])
    first = [("train", 0, 0, "re 0", "ham"), ("train", 0, 1, "re 1", "spam"), ("train", 2, 0, "re 0", "ham")]
    assert landed(spark, tmp_path, split_bytes) == first
    assert landed(spark, tmp_path, split_bytes) == first
    with train.open("ab") as file:
        file.write(envelope("spam")[9:] + b"\n" + envelope("ham", "eggs") + b"\r")
    test.write_bytes(b"not json\n" + envelope("ham") + b"\n" + envelope("ham") + b"\n")
    second = [("test", 1, 0, "re 0", "ham"), ("test", 2, 0, "re 0", "ham"), *first, ("train", 3, 0, "re 0", "spam"), ("train", 4, 0, "re 0", "ham")]
    assert landed(spark, tmp_path, split_bytes) == second
    with train.open("ab") as file:  # the line feed belongs to the line before
        file.write(b"\n" + envelope("spam") + b"\n")
    assert landed(spark, tmp_path, split_bytes) == [*second, ("train", 5, 0, "re 0", "spam")]
    rejected = EpochTable(spark, str(tmp_path / "landed/quarantine"), "stream string, line_no bigint, pos int, reason string").read().collect()
    assert {(r.stream, r.line_no, r.pos, r.reason) for r in rejected} == {
        ("train", 1, None, "bad_envelope"), ("test", 0, None, "bad_envelope"), ("train", 4, 1, "bad_label")}
