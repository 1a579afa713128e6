"""Reader for directory trees of many small text files, which are listed and opened on executors.

Spark's text source collects every file's status on the driver and initializes a reader per file,
which costs far more than reading a small file.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from lexitally.session import add_package_to_worker_path
from lexitally.storage.paths import HIDDEN_PREFIXES, SharedPath
from lexitally.storage.scratch import materialize
from lexitally.storage.worker_files import is_reachable, resolve_filesystem

Batches = Iterable[pa.RecordBatch]

SPLIT_BYTES = 4 << 20
_BYTES_PER_TASK = 64 << 20

_FILES_SCHEMA = pa.schema(
    {"_file": pa.string(), "size": pa.int64(), "alone": pa.bool_()}
)
_LINES_SCHEMA = pa.schema(
    {"_file": pa.string(), "_split": pa.int64(), "lines": pa.list_(pa.binary())}
)


def _list_visible_children(files: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    entries = files.get_file_info(fs.FileSelector(folder))
    return [
        entry for entry in entries if not entry.base_name.startswith(HIDDEN_PREFIXES)
    ]


def _list_top_level_names(_: Batches, location: str) -> Batches:
    names = [
        entry.base_name
        for entry in _list_visible_children(*resolve_filesystem(location))
    ]
    yield pa.record_batch({"name": pa.array(names, pa.string())})


def _list_files_recursively(batches: Batches, location: str) -> Batches:
    filesystem, root = resolve_filesystem(location)

    def walk(entries: list[fs.FileInfo]) -> Iterator[dict]:
        for entry in entries:
            if entry.is_file:
                yield {"_file": entry.path[len(root) + 1 :], "size": entry.size}
            else:
                yield from walk(_list_visible_children(filesystem, entry.path))

    for batch in batches:
        entries = filesystem.get_file_info(
            [f"{root}/{name}" for name in batch["name"].to_pylist()]
        )
        subtrees = (list(walk([entry])) for entry in entries)
        rows = [
            {**file, "alone": len(subtree) == 1}
            for subtree in subtrees
            for file in subtree
        ]
        yield pa.RecordBatch.from_pylist(rows, _FILES_SCHEMA)


def _split_lines(content: io.BufferedReader, start: int, end: int) -> list[bytes]:
    """Return lines starting in byte range ``(start, end]``, plus the first if ``start`` is 0."""
    if start:
        content.seek(start)
        content.readline()
    if content.tell() > end:
        return []
    chunk = content.read(end - content.tell()) + content.readline()
    lines = chunk.splitlines()
    if lines and not start:
        lines[0] = lines[0].removeprefix("\N{BYTE ORDER MARK}".encode())
    return lines


def _read_splits(batches: Batches, location: str) -> Batches:
    filesystem, root = resolve_filesystem(location)
    buffer, buffered_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        with io.BufferedReader(
            filesystem.open_input_file(f"{root}/{split['_file']}")
        ) as reader:
            buffer.append(
                {**split, "lines": _split_lines(reader, split["_split"], split["end"])}
            )
        buffered_bytes += split["end"] - split["_split"]
        if buffered_bytes >= SPLIT_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _LINES_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _LINES_SCHEMA)


def _read_file_lines(files: DataFrame, size: int, location: str) -> DataFrame:
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    read_splits = partial(_read_splits, location=location)
    return (
        files.where("size > 0")
        .withColumn("_split", explode(expr(f"sequence(0L, size - 1, {SPLIT_BYTES})")))
        .select(
            "_file", "_split", least(col("_split") + SPLIT_BYTES, "size").alias("end")
        )
        .repartition(max(parallelism, size // _BYTES_PER_TASK), "_file", "_split")
        .mapInArrow(read_splits, "_file string, _split long, lines array<binary>")
        .select("_file", "_split", posexplode("lines"))
        .selectExpr("string(col) AS line", "_file", "_split", "pos + 1L AS _sequence")
    )


def scan_small_files(folder: SharedPath, mark_whole: bool = False) -> DataFrame | None:
    """Read each ``line`` under ``folder`` with its position columns, splitting large files.

    Return None unless PyArrow can access the directory and all its visible files end in ``.txt``.
    ``mark_whole`` adds ``_whole``, which is true if the line's split is the only one in its
    subdirectory. Filtering on that column prunes the other files without opening them.
    """
    spark, location = folder.spark, str(folder)
    if not is_reachable(location):
        return None
    filesystem, root = resolve_filesystem(location)
    if filesystem.get_file_info(root).type != fs.FileType.Directory:
        return None
    add_package_to_worker_path(spark)
    parallelism = spark.sparkContext.defaultParallelism
    list_files = partial(_list_files_recursively, location=location)
    files_df = materialize(
        spark.range(1, numPartitions=1)
        .mapInArrow(partial(_list_top_level_names, location=location), "name string")
        .repartition(parallelism, "name")
        .mapInArrow(list_files, "_file string, size long, alone boolean")
    )
    is_single_split = col("alone") & (col("size") <= SPLIT_BYTES)
    total_bytes, single_split_bytes, non_txt_count = files_df.agg(
        zeroifnull(F.sum("size")),
        zeroifnull(F.sum(when(is_single_split, col("size")))),
        count_if(~col("_file").endswith(".txt")),
    ).first()
    if non_txt_count:
        return None
    if not mark_whole:
        return _read_file_lines(files_df, total_bytes, location)
    single_split_df = _read_file_lines(
        files_df.where(is_single_split), single_split_bytes, location
    )
    multi_split_df = _read_file_lines(
        files_df.where(~is_single_split), total_bytes - single_split_bytes, location
    )
    return single_split_df.withColumn("_whole", lit(True)).union(
        multi_split_df.withColumn("_whole", lit(False))
    )
