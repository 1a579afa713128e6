"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor, cuts lineage, and tells the optimizer its true
size. Intermediate tables last until the innermost :func:`scratch_scope` ends or, outside any
scope, until the application ends, so lazy results that read them stay valid.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from lexitally.session import (
    Settings,
    default_settings,
    scoped_settings,
    get_shuffle_partitions,
)
from lexitally.storage.paths import Location, OwnedFolder, SharedPath, read_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a table is written, the shuffle files that produced it are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Target on-disk text size per task. Aggregating its words needs a hash table about 20x as large.
TEXT_BYTES_PER_TASK = 8 << 20

# Ratio of uncompressed to on-disk size that the target above assumes.
_TYPICAL_COMPRESSION_RATIO = 2

# Shuffling the text is only worthwhile when a task exceeds this multiple of the target size.
_MAX_TASK_LOAD_FACTOR = 4

_scope_folder: ContextVar[OwnedFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_application_folders: dict[str, OwnedFolder] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode may fall back to local disk."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise ValueError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def _create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    return OwnedFolder(
        SharedPath(spark, f"{get_scratch_root(spark)}/lexitally-{uuid.uuid4().hex}")
    )


def _get_application_folder(spark: SparkSession) -> OwnedFolder:
    scratch_root = get_scratch_root(spark)
    if scratch_root not in _application_folders:
        _application_folders[scratch_root] = _create_scratch_folder(spark)
        _application_folders[scratch_root].remove_at_exit()
    return _application_folders[scratch_root]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all intermediate data written inside the block when it exits."""
    folder = _create_scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently in the caller's scratch scope and return their results.

    This lets one step use the cores left idle by another's short stages. Exceptions are raised
    only after all steps have finished, so no step is still writing while the caller cleans up.
    """
    # Apply the setting once here so that the threads do not race to set and restore it.
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), ThreadPoolExecutor(
        len(steps)
    ) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def scratch_path(spark: SparkSession, label: str) -> SharedPath:
    """Return a unique path in the current scratch directory."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return SharedPath(spark, f"{folder}/{label}-{uuid.uuid4().hex[:12]}")


def write_table(rows: DataFrame, path: Location) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` and return a DataFrame that reads from it."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(str(path))
    materialized_df = read_parquet(rows.sparkSession, path, rows.schema)
    _table_paths[materialized_df] = str(path)
    return materialized_df


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, unless it is already materialized."""
    if rows in _table_paths:
        return rows
    return write_table(rows, scratch_path(rows.sparkSession, "table"))


def stored_bytes(materialized_df: DataFrame) -> int:
    """Return the on-disk size of a DataFrame returned by :func:`materialize`."""
    return SharedPath(
        materialized_df.sparkSession, _table_paths[materialized_df]
    ).total_bytes()


def estimate_task_count(
    materialized_df: DataFrame, bytes_per_task: int = 32 << 20
) -> int:
    """Estimate the task count for heavy or repeated work on a table, at least one per core."""
    cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(stored_bytes(materialized_df) / bytes_per_task))


def estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the known source sizes of ``rows`` from plan statistics, without running a job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in sizes if size != unknown_size)


def _estimate_required_tasks(rows: DataFrame, expansion: int = 1) -> int | None:
    """Return the number of target-sized tasks for ``rows``, or None if at most one per core."""
    source_bytes = 0 if rows.isStreaming else estimate_source_bytes(rows)
    n_tasks = math.ceil(source_bytes * expansion / TEXT_BYTES_PER_TASK)
    return (
        n_tasks if n_tasks > rows.sparkSession.sparkContext.defaultParallelism else None
    )


def bounded_partitions(rows: DataFrame) -> int | None:
    """Return a shuffle partition count that bounds task size, or None if the input is small.

    By default, Spark never exceeds ``spark.sql.shuffle.partitions`` and coalesces partitions by
    their compressed size. Sorting counts takes many times that much memory.
    """
    n_tasks = _estimate_required_tasks(rows)
    return n_tasks and max(n_tasks, get_shuffle_partitions(rows.sparkSession))


def _bounded_task_settings(rows: DataFrame, expansion: int) -> Settings:
    """Return settings that split ``rows`` into target-sized tasks; empty if the input is small."""
    if not (n_tasks := _estimate_required_tasks(rows, expansion)):
        return {}
    return {
        "spark.sql.files.maxPartitionBytes": str(TEXT_BYTES_PER_TASK // expansion),
        "spark.sql.shuffle.partitions": str(n_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def compute_in_bounded_tasks(rows: DataFrame, expansion: int = 1) -> DataFrame:
    """Materialize a large text aggregation, scaling task count rather than task size with input.

    Spark sizes tasks by their input, but word aggregation state is many times larger than the
    text. ``expansion`` is the number of groups a word may contribute to. The task size settings
    apply only while the result is being written. Streaming DataFrames, and inputs that need at
    most one task per core, are returned unchanged.
    """
    if not (settings := _bounded_task_settings(rows, expansion)):
        return rows
    with scoped_settings(rows.sparkSession, settings):
        return materialize(rows)


def _should_measure_text_size(lines: DataFrame) -> bool:
    """Return whether ``lines`` reads more than ``TEXT_BYTES_PER_TASK`` from Parquet files.

    Parquet file size is a poor estimate of the uncompressed text size.
    """
    if lines.isStreaming or estimate_source_bytes(lines) <= TEXT_BYTES_PER_TASK:
        return False
    files = lines.inputFiles()
    return bool(files) and all(file.endswith(".parquet") for file in files)


def _measure_text_load(lines: DataFrame, expansion: int = 1) -> tuple[float, float]:
    """Return the total and maximum per-task uncompressed text size, as multiples of the target."""
    spark = lines.sparkSession
    line_load = octet_length("line") / (
        _TYPICAL_COMPRESSION_RATIO * TEXT_BYTES_PER_TASK
    )
    task_load_df = (
        lines.select(spark_partition_id().alias("task"), line_load.alias("shares"))
        .groupBy("task")
        .agg(F.sum("shares").alias("shares"))
    )
    settings = _bounded_task_settings(lines, expansion)
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), scoped_settings(
        spark, settings
    ):
        total_load, max_load = task_load_df.agg(
            F.sum("shares"), F.max("shares")
        ).first()
    return total_load or 0, max_load or 0


def aggregate_lines(
    lines: DataFrame, by: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``aggregate(lines)``, which groups words by ``by``, via :func:`compute_in_bounded_tasks`.

    Repetitive text compresses well in Parquet, and a row group is always read by a single task
    regardless of split size. A first pass therefore measures the uncompressed text per task.
    Highly compressed files are read in smaller splits. The lines are repartitioned only if a task
    would still be far above the target size.
    """
    if not _should_measure_text_size(lines):
        return compute_in_bounded_tasks(aggregate(lines))
    total_load, max_load = _measure_text_load(lines)
    expansion = max(
        1, round(total_load * TEXT_BYTES_PER_TASK / estimate_source_bytes(lines))
    )
    if expansion > 1 and max_load > _MAX_TASK_LOAD_FACTOR:
        _, max_load = _measure_text_load(lines, expansion)
    if max_load > _MAX_TASK_LOAD_FACTOR:
        cores = lines.sparkSession.sparkContext.defaultParallelism
        lines = lines.repartition(
            _estimate_required_tasks(lines, expansion) or cores, *by, "line"
        )
    return compute_in_bounded_tasks(aggregate(lines), expansion)


def sort_in_bounded_tasks(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Globally sort ``rows``, scaling partition count rather than partition size with input."""
    if n_partitions := bounded_partitions(rows):
        return rows.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
    return rows.orderBy(*sort_cols)
