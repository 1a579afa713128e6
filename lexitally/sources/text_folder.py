"""Readers for directories of raw text files.

Hidden files (names starting with ``_`` or a dot) are skipped, ``.gz`` files are decompressed and
all other files are read as plain text, regardless of extension. A leading byte-order mark is dropped
and invalid UTF-8 is replaced with U+FFFD. Lines end at LF, CR or CRLF. Large plain files are read in
parallel splits, never whole. Directories are read recursively, and files with the same name form
one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
)

from lexitally.operators.ordering import number_presorted_rows
from lexitally.session import add_package_to_worker_path
from lexitally.sources.direct_text import LINES_SCHEMA, read_lines
from lexitally.sources.file_names import MISREAD_GLOB, SPARK_READABLE_GLOB
from lexitally.storage.paths import NO_CHECKSUM_SETTINGS, Location, SharedPath

READ_OPTIONS = {
    # Spark's hidden-file filter allows names such as "_a=b.txt", treating them as partitions.
    "pathGlobFilter": "[!_.]*",
    # An unreadable file must fail the job, regardless of the session configuration.
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
    "recursiveFileLookup": "true",
    **NO_CHECKSUM_SETTINGS,
}
INPUT_OPTIONS = {**READ_OPTIONS, "pathGlobFilter": SPARK_READABLE_GLOB}


def base_name(uri: Column | str) -> Column:
    """Return the URL-decoded base name of a file name or URI reported by Spark."""
    # Spark percent-encodes the name but leaves plus signs as is, so escape them before decoding.
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))


def doc_and_line_columns() -> list[Column]:
    """Return the ``doc`` (decoded base name) and ``line`` columns for Spark's text source."""
    return [
        base_name("_metadata.file_name").alias("doc"),
        make_valid_utf8("value").alias("line"),
    ]


def read_position_columns() -> list[Column]:
    """Return position columns for :func:`number_lines`, to select directly from the text source."""
    return [
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_sequence"),
    ]


def _read_directly(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for location in batch["location"].to_pylist():
            yield from read_lines(location)


def scan_lines(
    spark: SparkSession, *locations: Location, placed: bool = False
) -> DataFrame:
    """Read paths into ``doc`` and ``line``, plus :func:`read_position_columns` if ``placed``."""
    paths = [SharedPath(spark, location).require_existing() for location in locations]
    raw_df = spark.read.options(**INPUT_OPTIONS).text(
        [path.as_pattern() for path in paths]
    )
    lines = raw_df.select(
        *doc_and_line_columns(), *(read_position_columns() if placed else [])
    )
    misread_files = [file for path in paths for file in path.find(MISREAD_GLOB)]
    if not misread_files:
        return lines
    add_package_to_worker_path(spark)
    files_df = spark.createDataFrame(misread_files, "location string, size bigint")
    return lines.union(
        files_df.mapInArrow(_read_directly, LINES_SCHEMA).select(*lines.columns)
    )


def scan_with_filename(spark: SparkSession, folder: Location) -> DataFrame:
    """Read all files into ``doc`` and ``line`` columns."""
    return scan_lines(spark, folder)


def scan_text_lines(spark: SparkSession, folder: Location) -> DataFrame:
    """Read all files into a single ``line`` column."""
    return scan_lines(spark, folder).select("line")


def scan_numbered_lines(spark: SparkSession, folder: Location) -> DataFrame:
    """Read all files into ``doc``, ``line_no`` (1-based, in file order) and ``line`` columns."""
    lines = scan_lines(spark, folder, placed=True)
    return number_lines(lines, ["doc"], "line_no").select("doc", "line_no", "line")


def number_lines(
    lines: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based line numbers within each group of complete files, ordering files by name.

    ``lines`` must include the columns from :func:`read_position_columns`.
    """
    return number_presorted_rows(lines, ["_file", "_split"], group_cols, output_col)
