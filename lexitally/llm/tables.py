"""Readers for the Parquet tables of a training corpus.

- ``documents``: ``doc_id``, ``text`` and any other columns
- ``labels``: ``doc_id`` and ``quality`` (0 or 1) for a subset of the documents
- ``benchmark``: ``item_id`` and ``text`` of the test items that must be excluded from training
- ``pages``: ``page_id`` and ``url``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.sources.tables import spread
from lexitally.storage.paths import Location, read_parquet


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory), including any extra columns."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Read ``doc_id`` and ``text`` for all documents, with enough partitions to use every core."""
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
