"""Growing text files as a stream of lines.

Spark's own text stream reads a file once, when it appears. Producers that append
to a file need a source that comes back to it: here the offset of the stream is the
place in every file up to which whole lines have been read. A restart goes on from
the offsets in the checkpoint, and a replayed micro-batch reads the same bytes.

A line ends with a carriage return, a line feed, or both in this order, and with
nothing else. The last line of a file is left until it has ended. Files may only
grow. Large ones are read in pieces side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SPLIT_BYTES = 64 * 1024 ** 2
BLOCK_BYTES = 1024 ** 2
LINES_PER_BATCH = 10_000
# Lines can be long, so a batch also ends once it holds this much text.
BATCH_BYTES = 4 * 1024 ** 2

LINES = "file string, split bigint, place bigint, value string"


@dataclass
class Split(InputPartition):
    """The lines of a file that start at `first` or later, but before `last`."""
    file: str
    first: int
    last: int


def end_of_lines(file, known: int, size: int) -> int:
    """Where the last whole line of an open file ends; `known` is where one does."""
    upto = size
    while upto > known:
        start = max(known, upto - BLOCK_BYTES)
        file.seek(start)
        block = file.read(upto - start)
        found = max(block.rfind(b"\n"), block.rfind(b"\r"))
        if found >= 0:
            return start + found + 1
        upto = start
    return known


def lines_between(file, first: int, last: int) -> Iterator[bytes]:
    """The lines, without their ends, that start between two places of an open file.

    Reading starts one byte early: what comes before the next line start is either
    the end of the line before or its rest, and belongs to an earlier piece.
    """
    at = max(first - 1, 0)
    file.seek(at)
    held = b""
    while at < last:
        block = file.read(max(BLOCK_BYTES, len(held)))
        lines = (held + block).splitlines(keepends=True)
        # The last line may go on in the next block, as may a carriage return.
        held = lines.pop() if lines and block and not lines[-1].endswith(b"\n") else b""
        for line in lines:
            if first <= at < last and line.endswith((b"\n", b"\r")):
                yield line.rstrip(b"\r\n")
            at += len(line)
        if not block:
            return


def in_batches(lines: Iterator[bytes]) -> Iterator[list[bytes]]:
    """The lines in lists of bounded number and size."""
    held, size = [], 0
    for line in lines:
        held.append(line)
        size += len(line)
        if len(held) == LINES_PER_BATCH or size >= BATCH_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


class GrowingFiles(DataSourceStreamReader):
    def __init__(self, folder: str, split_bytes: int):
        self.folder, self.split_bytes, self.ends = folder, split_bytes, {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, root = fs.FileSystem.from_uri(self.folder)
        for found in files.get_file_info(fs.FileSelector(root, recursive=True)):
            if found.is_file and found.base_name[0] not in "._":
                known = self.ends.get(found.path, 0)
                if found.size > known:
                    with files.open_input_file(found.path) as file:
                        self.ends[found.path] = end_of_lines(file, known, found.size)
        return {path: end for path, end in sorted(self.ends.items()) if end}

    def partitions(self, start: dict, end: dict) -> list[Split]:
        return [Split(path, first, min(first + self.split_bytes, last)) for path, last in end.items()
                for first in range(start.get(path, 0), last, self.split_bytes)]

    def read(self, partition: Split) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.folder)
        place = 0
        with files.open_input_file(partition.file) as file:
            for lines in in_batches(lines_between(file, partition.first, partition.last)):
                n = len(lines)
                yield pa.record_batch([
                    pa.array([partition.file] * n, pa.string()), pa.array([partition.first] * n, pa.int64()),
                    pa.array(range(place, place + n), pa.int64()), pa.array([line.decode("utf-8", "replace") for line in lines], pa.string()),
                ], names=["file", "split", "place", "value"])
                place += n


class TextLineSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_text"

    def schema(self) -> str:
        return LINES

    def streamReader(self, schema) -> GrowingFiles:
        return GrowingFiles(self.options["path"], int(self.options.get("splitbytes", SPLIT_BYTES)))


def read_text_lines(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Streaming DataFrame of the lines of all files under `folder`, a path or a URI
    that Arrow can open: the file, the piece of it by its first byte, the line's
    place in that piece from 0, and the line as UTF-8 text, unreadable bytes
    replaced. Files whose names start with a dot or an underscore are left out."""
    spark.dataSource.register(TextLineSource)
    return spark.readStream.format("growing_text").option("splitBytes", split_bytes).load(folder)
