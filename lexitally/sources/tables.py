"""Readers for a text collection's Parquet tables, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from lexitally.storage.paths import Location, read_parquet
from lexitally.storage.scratch import TEXT_BYTES_PER_TASK, estimate_source_bytes

_ROW_GROUP_BYTES = 64 << 20
_SMALL_TABLE_BYTES = 1 << 30

SCHEMAS = {
    "corpus_lines": "doc string, line_no bigint, line string",
    "documents": "doc_id bigint, text string, source string",
    "work_catalog": (
        "doc string, work_id bigint, title string, author string, genre string, written_year int"
    ),
    "input_files": "file_name string, modified_at timestamp, file_bytes binary",
    "stop_words": "line_no bigint, word string",
    "skip_patterns": "file_name string, line_no bigint, pattern string",
    "watch_words": "line_no bigint, word string",
    "line_feed": (
        "line_id bigint, doc string, written_at timestamp, arrived_at timestamp, line string"
    ),
    "doc_revisions": (
        "revision_id bigint, doc string, change_kind string, changed_at timestamp, "
        "arrived_at timestamp, body string"
    ),
    "shard_counts": "shard_id bigint, doc string, word string, cnt bigint",
    "frequency_lines": "run_id bigint, layout string, file_no int, line_no bigint, line string",
}


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def spread(df: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition a table by ``key`` if it is too small to have a row group for every core.

    The check uses source file sizes, so it triggers no Spark job and never shuffles a large input.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    source_bytes = estimate_source_bytes(df)
    if source_bytes > min(parallelism * _ROW_GROUP_BYTES, _SMALL_TABLE_BYTES):
        return df
    num_partitions = max(parallelism, source_bytes // TEXT_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, *key)
        if 0 < 2 * len(df.inputFiles()) <= parallelism
        else df
    )
