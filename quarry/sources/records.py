"""A Spark data source for multi-line records in text files.

A record begins at a line that starts with a given text and runs to the line
before the next such line. Files are cut into byte ranges, one task's work each.
A range owns the records that begin in it: its task skips what the range before
it owns and reads on past its own end to finish its last record. So records are
whole whatever the ranges, and no text is shuffled.

    spark.dataSource.register(TextRecords)
    spark.read.format("text_records").option("start", "[Event ").load("/archive")

Files are opened with pyarrow, so any store that it knows can be read (local
folders, ``hdfs://``, ``s3://``, ``gs://``). Hidden files, with a name that begins
with ``_`` or ``.``, are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

BLOCK_BYTES = 4 << 20
BATCH_BYTES = 8 << 20
SPLIT_BYTES = 128 << 20
LEAST_SPLIT_BYTES = 4 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path``, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def records_in_range(file: BinaryIO, start: bytes, begin: int, end: int, block: int = BLOCK_BYTES) -> Iterator[bytes]:
    """The records of an open file that begin at a byte from ``begin`` up to ``end``.

    Only the record at hand and one block are in memory. A record loses the line
    feed before the next record, or the file's last one."""
    border = b"\n" + start
    # The line feed before a record may be the byte before the range.
    place = max(begin - 1, 0)
    file.seek(place)
    held = b"" if begin else b"\n"  # as if a line feed came before the file
    place -= len(held)
    record, searched = None, 0  # where the open record begins in ``held``
    while True:
        while (at := held.find(border, searched)) >= 0:
            if record is not None:
                yield held[record:at]
            if place + at + 1 >= end:
                return
            record, searched = at + 1, at + 1
        searched = max(len(held) - len(border) + 1, searched)
        if record is None and place + searched + 1 >= end:
            return
        more = file.read(block)
        if not more:
            if record is not None:
                yield held[record:].removesuffix(b"\n")
            return
        done = searched if record is None else record
        held, place, searched = held[done:] + more, place + done, searched - done
        record = None if record is None else 0


@dataclass
class ByteRanges(InputPartition):
    """The ranges that one task reads: path, first byte and the byte after the last."""

    ranges: list[tuple[str, int, int]]


class TextRecordsReader(DataSourceReader):
    def __init__(self, path: str, start: str, split_bytes: int, tasks: int):
        self.path, self.start, self.split_bytes, self.tasks = path, start.encode(), split_bytes, tasks

    def partitions(self) -> list[ByteRanges]:
        store, root = open_store(self.path)
        found = store.get_file_info(root)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))

        def hidden(path: str) -> bool:
            return any(name.startswith(("_", ".")) for name in path[len(root) :].strip("/").split("/"))

        files = sorted((f for f in files if f.is_file and (found.is_file or not hidden(f.path))), key=lambda f: f.path)
        share = sum(f.size for f in files) // self.tasks
        split = min(self.split_bytes, max(share, LEAST_SPLIT_BYTES))
        tasks, room = [], 0
        for file in files:
            for begin in range(0, file.size, split):
                end = min(begin + split, file.size)
                if not tasks or end - begin > room:
                    tasks.append(ByteRanges([]))
                    room = split
                tasks[-1].ranges.append((file.path, begin, end))
                room -= end - begin
        return tasks

    def read(self, partition: ByteRanges) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(self.path)
        texts, size = [], 0
        for path, begin, end in partition.ranges:
            with store.open_input_file(path) as file:
                for record in records_in_range(file, self.start, begin, end):
                    texts.append(record.replace(b"\r\n", b"\n").removesuffix(b"\r").decode("utf-8", "replace"))
                    size += len(record)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["value"])
                        texts, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["value"])


class TextRecords(DataSource):
    """Options: ``start``, the text that begins a record; ``splitBytes``, the most
    bytes a task owns; ``tasks``, among how many a small folder is dealt."""

    @classmethod
    def name(cls) -> str:
        return "text_records"

    def schema(self) -> str:
        return "value string"

    def reader(self, schema) -> TextRecordsReader:
        split, tasks = int(self.options.get("splitBytes", SPLIT_BYTES)), int(self.options.get("tasks", 1))
        return TextRecordsReader(self.options["path"], self.options["start"], split, tasks)
