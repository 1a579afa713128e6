"""Python-worker fallback reader for the few files that Spark's text source would misread."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from lexitally.sources.file_names import GZIP_SUFFIX, is_misread
from lexitally.storage.worker_files import resolve_filesystem

LINES_SCHEMA = "doc string, line string, _file string, _split bigint, _sequence bigint"

_BATCH_CHARACTERS = 1 << 20


def iter_line_batches(
    name: str, stream: BinaryIO, errors: str = "replace"
) -> Iterator[list[str]]:
    """Stream the decompressed, decoded lines of the file ``name`` in batches of about 1 MB."""
    decompressed = gzip.open(stream) if name.endswith(GZIP_SUFFIX) else stream
    reader = io.TextIOWrapper(decompressed, encoding="utf-8", errors=errors)
    chunk = reader.read(_BATCH_CHARACTERS).removeprefix("\N{BYTE ORDER MARK}")
    while chunk:
        yield (chunk + reader.readline()).removesuffix("\n").split("\n")
        chunk = reader.read(_BATCH_CHARACTERS)


def open_file(location: str) -> BinaryIO:
    """Open a file as a raw byte stream, without decompression."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_stream(path, compression=None)


def read_lines(location: str) -> Iterator[pa.RecordBatch]:
    """Yield the lines of one file as record batches matching :data:`LINES_SCHEMA`."""
    name, offset = location.rpartition("/")[2], 0
    with open_file(location) as stream:
        for lines in iter_line_batches(name, stream):
            count = len(lines)
            split_cols = {"_file": [location] * count, "_split": [0] * count}
            sequence = range(offset, offset + count)
            yield pa.record_batch(
                {
                    "doc": [name] * count,
                    "line": lines,
                    **split_cols,
                    "_sequence": sequence,
                }
            )
            offset += count


class _MisreadFileReader(DataSourceStreamReader):
    """Stream reader whose offset lists the files seen so far. Misread names are rare, so it stays small."""

    def __init__(self, folder: str):
        self._folder = folder

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        filesystem, root = resolve_filesystem(self._folder)
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        paths = (entry.path[len(root) + 1 :] for entry in entries if entry.is_file)
        return {"files": sorted(filter(is_misread, paths))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(path)
            for path in sorted(set(end["files"]) - set(start["files"]))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return read_lines(f"{self._folder}/{partition.value}")


class MisreadFiles(DataSource):
    """Streaming source for lines of files that Spark would misread, under the ``folder`` option."""

    def schema(self) -> str:
        return LINES_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _MisreadFileReader(self.options["folder"])
