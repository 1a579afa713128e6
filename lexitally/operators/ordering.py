"""Running totals, row numbers and top-k that never send a whole group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from lexitally.operators.lookups import join_in_bounded_tasks
from lexitally.session import get_shuffle_partitions
from lexitally.storage.scratch import bounded_partitions, materialize

SortOrder = Sequence[Column | str]

# Operations that depend on a file's line order are split into blocks of this many line numbers.
LINES_PER_BLOCK = 8_192


def line_block(lines_per_block: int = LINES_PER_BLOCK) -> Column:
    """Return the index of the block that contains ``line_no``."""
    return expr(f"line_no div {lines_per_block:d}")


def number_presorted_rows(
    df: DataFrame, run_cols: Sequence[str], by: Sequence[str], name: str
) -> DataFrame:
    """Number each group's rows from 1, given that they arrive in presorted runs.

    ``run_cols`` identify and order the runs of a group. Within a run, the ``_sequence`` column
    must increase by one per row. Only one offset per run then has to be computed, and no rows are
    sorted. Runs that are already numbered correctly need no offset, however many there are. The
    helper columns are dropped.
    """
    df = materialize(df)
    # A struct join key is null-safe, so a group with a null key still matches its offset.
    run_key = struct(*by, *run_cols).alias("_run")
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*by).orderBy(*run_cols))
    offsets = (
        df.groupBy(*by, *run_cols)
        .agg(count("*").alias("_rows"), F.max("_sequence").alias("_last"))
        .select(run_key, (cumulative_rows - col("_last")).alias("_offset"))
        .where(col("_offset") != 0)
    )
    return (
        join_in_bounded_tasks(df.select("*", run_key), offsets, "_run", how="left")
        .withColumn(name, col("_sequence") + zeroifnull("_offset"))
        .drop(*run_cols, "_run", "_sequence", "_offset")
    )


def _range_partition(
    df: DataFrame, order: SortOrder, n_partitions: int | None = None
) -> DataFrame:
    """Sort the rows into range partitions of similar size, adding the partition ID as ``_slice``.

    Partition boundaries are sampled, so the result must be materialized before it is reused.
    """
    partitioned = (
        df.repartitionByRange(n_partitions, *order)
        if n_partitions
        else df.repartitionByRange(*order)
    )
    return partitioned.sortWithinPartitions(*order).withColumn(
        "_slice", spark_partition_id()
    )


def number_rows(
    df: DataFrame, order: SortOrder, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Add a 64-bit row number, starting at 1 in each group. A large group spans many tasks."""
    partitioned = _range_partition(df, [*by, *order], bounded_partitions(df))
    sequenced = partitioned.withColumn("_sequence", monotonically_increasing_id())
    return number_presorted_rows(sequenced, ["_slice"], by, name)


def running_totals(
    df: DataFrame, order: SortOrder, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each entry of ``totals``.

    Each range partition is summed independently, then offset by the total of the preceding ones.
    """
    partitioned = materialize(_range_partition(df, order))
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = struct(
        *(zeroifnull(F.sum(name).over(preceding_window)).alias(name) for name in totals)
    )
    # One row per shuffle partition.
    offsets = (
        partitioned.groupBy("_slice")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select("_slice", carry.alias("_carry"))
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(totals[name]).over(running_window) + col("_carry")[name]
        for name in totals
    }
    return (
        partitioned.join(broadcast(offsets), "_slice")
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
        .withColumns(running_sums)
        .select(*df.columns, *totals)
    )


def top_k_rows(
    df: DataFrame, order: SortOrder, k: int, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Each task emits only its local top ``k`` rows per group. Spark applies this optimization for
    ``k`` up to a threshold; above it, all rows are numbered across range partitions instead.
    """
    if k < 1:
        raise ValueError(f"the result size must be at least 1, not {k}")
    if not by:
        df = df.orderBy(*order).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows(df, order, by, name).where(col(name) <= k)
    numbered = df.withColumn(
        name, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return numbered.where(col(name) <= k).withColumn(name, col(name).cast("bigint"))
