"""Joins on skewed keys, such as joining counts to per-word or per-document totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lexitally.session import get_broadcast_threshold, get_shuffle_partitions
from lexitally.storage.scratch import bounded_partitions, materialize, stored_bytes

# A key is salted once its rows exceed this fraction of an average shuffle partition.
_HOT_KEY_PARTITION_FRACTION = 0.25

# Spark's in-memory size of each field, excluding any variable-length content.
_FIELD_BYTES = 8

# A key is frequent if it has at least 1/N of all rows, so there are at most N frequent keys.
_FREQUENT_KEYS = 1 << 18


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    *key: str,
    how: str = "inner",
    sizes: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` (``inner`` or ``left``) to a ``lookup`` table that has few rows per key.

    The lookup is materialized, and broadcast if it fits the session's broadcast threshold.
    Otherwise both sides are shuffled, with hot keys salted. That scans ``rows`` twice, so they
    should come from a table. If the lookup already has a column with each key's row count, pass
    its name as ``sizes`` to skip the first scan. ``tasks`` sets the number of partitions for the
    shuffle join; by default Spark decides.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(key), how)
    hot_keys = find_hot_keys(
        lookup if sizes else rows, *key, sizes=sizes, partitions=tasks
    )
    salted = with_one_salt(rows, hot_keys, *key)
    replicated = explode_salts(lookup, hot_keys, *key)
    if tasks:
        # Spark does not split skewed partitions when their number is explicit, so spread null
        # keys here. They never match, regardless of the salt.
        has_null_key = array_contains(array(*map(isnull, key)), True)
        salt = when(has_null_key, F.hash(*rows.columns)).otherwise(col("_salt"))
        salted = salted.withColumn("_salt", salt).repartition(tasks, *key, "_salt")
        replicated = replicated.repartition(tasks, *key, "_salt")
    # Force a sort-merge join, or the optimizer would use the on-disk size and broadcast anyway.
    return salted.join(replicated.hint("merge"), [*key, "_salt"], how).drop("_salt")


def join_in_bounded_tasks(
    rows: DataFrame, lookup: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Run :func:`join_lookup`, scaling task count, not task size, with the materialized ``rows``."""
    return join_lookup(rows, lookup, *key, how=how, tasks=bounded_partitions(rows))


def join_with_key_counts(
    rows: DataFrame, lookup: DataFrame, key: str, sizes: str, how: str = "inner"
) -> DataFrame:
    """Like :func:`join_lookup`, for a narrow lookup whose ``sizes`` column counts ``rows`` per key.

    The frequent keys, which account for most rows in a word table, use a broadcast join. Only the
    remaining rows are shuffled, and none of their keys is hot.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    total_rows = lookup.agg(F.sum(sizes)).first()[0] or 0
    frequent_lookup = broadcast(lookup.where(col(sizes) >= total_rows / _FREQUENT_KEYS))
    rare_joined = rows.join(frequent_lookup, key, "left_anti").join(
        lookup.hint("merge"), key, how
    )
    return rows.join(frequent_lookup, key).unionByName(rare_joined)


def join_many_to_many(rows: DataFrame, other: DataFrame, *key: str) -> DataFrame:
    """Run an inner :func:`join_lookup` that also handles hot keys in ``other``."""
    other = materialize(other)
    if fits_broadcast(other):
        return join_lookup(rows, other, *key)
    hot_keys = find_hot_keys(other, *key)
    replicated = explode_salts(rows, hot_keys, *key).withColumnRenamed("_salt", "_part")
    salted = with_one_salt(other, hot_keys, *key).withColumnRenamed("_salt", "_part")
    return join_lookup(replicated, salted, *key, "_part").drop("_part")


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of ``value`` in bytes."""
    content_bytes = lit(0)
    if isinstance(kind, StringType | BinaryType):
        content_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        content_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        zero = lit(0).cast("bigint")
        content_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
    elif isinstance(kind, MapType):
        content_bytes = _estimate_bytes(map_keys(value), ArrayType(kind.keyType))
        content_bytes += _estimate_bytes(map_values(value), ArrayType(kind.valueType))
    return coalesce(content_bytes, lit(0)).cast("bigint") + _FIELD_BYTES


def fits_broadcast(materialized: DataFrame) -> bool:
    """Check whether a materialized table's in-memory size is within the broadcast threshold.

    Repetitive data can compress 100x on disk, so file size can only rule a table out.
    """
    threshold = get_broadcast_threshold(materialized.sparkSession)
    if stored_bytes(materialized) > threshold:
        return False
    in_memory_bytes = materialized.agg(
        F.sum(_estimate_bytes(struct("*"), materialized.schema))
    ).first()[0]
    return (in_memory_bytes or 0) <= threshold


def find_hot_keys(
    rows: DataFrame, *key: str, sizes: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Return the keys that need salting, each with ``_salts``, its number of salt buckets.

    With ``sizes``, the input has one row per key and that column holds the key's row count.
    There are always fewer than four hot keys per shuffle partition, so they can be broadcast.
    ``partitions`` defaults to the session's number of shuffle partitions.
    """
    if sizes:
        key_counts = rows.select(*key, col(sizes).alias("_rows"))
    else:
        key_counts = rows.groupBy(*key).agg(count("*").alias("_rows"))
    n_buckets = (
        partitions or get_shuffle_partitions(rows.sparkSession)
    ) / _HOT_KEY_PARTITION_FRACTION
    n_salts = ceil(
        col("_rows") / key_counts.agg(F.sum("_rows")).scalar() * n_buckets
    ).cast("int")
    return materialize(
        key_counts.select(*key, n_salts.alias("_salts")).where(col("_salts") > 1)
    )


def with_one_salt(rows: DataFrame, hot: DataFrame, *key: str) -> DataFrame:
    """Add a ``_salt`` bucket to each row, hashed from its content so retries are deterministic."""
    salt = pmod(F.hash(*rows.columns), coalesce("_salts", lit(1)))
    return rows.join(broadcast(hot), list(key), "left").select(
        *rows.columns, salt.alias("_salt")
    )


def explode_salts(rows: DataFrame, hot: DataFrame, *key: str) -> DataFrame:
    """Replicate each row once for every ``_salt`` of its key."""
    salt = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
    return rows.join(broadcast(hot), list(key), "left").select(
        *rows.columns, salt.alias("_salt")
    )
