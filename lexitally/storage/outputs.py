"""Atomic writes to output directories."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lexitally.storage.paths import Location, OwnedFolder, SharedPath
from lexitally.storage.scratch import scratch_path, scratch_scope


@contextmanager
def new_output(spark: SparkSession, output: Location) -> Iterator[SharedPath]:
    """Yield a staging directory that is renamed to ``output`` on success and deleted on failure.

    Raises ``FileExistsError`` before any work is done if ``output`` already exists. Intermediate
    tables created inside the block are deleted on exit.
    """
    target = SharedPath(spark, output).require_unused()
    staging_dir = OwnedFolder(target.unique_sibling())
    try:
        with scratch_scope(spark):
            yield staging_dir
        staging_dir.move_to(target)
    finally:
        staging_dir.remove()


def output_or_scratch(
    spark: SparkSession, output: Location | None, label: str
) -> SharedPath:
    """Return ``output``, or a new temporary scratch path if ``output`` is None."""
    return scratch_path(spark, label) if output is None else SharedPath(spark, output)
