"""Exact dot products for selected pairs of sparse vectors, shuffled as arrays.

Each vector is split into ``parts`` (a power of two) by feature index modulo ``parts``, so row size
does not grow with the vector. Each pair consists of a query vector and a target vector. A target is
shuffled once for many queries, and hot targets are salted to spread their queries across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, ceil, count, greatest, lit, log2

from lexitally.operators.lookups import join_many_to_many, with_one_salt
from lexitally.session import add_package_to_worker_path
from lexitally.storage.scratch import materialize

FEATURES_PER_PART = 1 << 18
_QUERIES_PER_PART = 1 << 12

_SHUFFLE_KEYS = ("other", "part", "copy")


def num_vector_parts(size: Column) -> Column:
    """Return the number of parts for a vector with ``size`` features."""
    exponent = ceil(log2(greatest(size / FEATURES_PER_PART, lit(1))))
    return F.pow(2, exponent).cast("bigint")


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based offsets of a list array."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def _split_by_target_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each query row into one row per target part in which the query has features."""
    for batch in batches:
        (features, offsets), (values, _) = _flatten_lists(
            batch["features"]
        ), _flatten_lists(batch["values"])
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        keys = (
            row_indices << 32 | features & (batch["parts"].to_numpy() - 1)[row_indices]
        )
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys, part_offsets = keys[order[starts]], pa.array(
            np.append(starts, len(order)), pa.int32()
        )
        columns = {
            name: batch[name].take(keys >> 32) for name in ("id", "other", "copy")
        }
        columns["part"] = keys & 0xFFFFFFFF
        columns["features"] = pa.ListArray.from_arrays(part_offsets, features[order])
        columns["values"] = pa.ListArray.from_arrays(part_offsets, values[order])
        yield pa.record_batch(columns)


def _multiply_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each query row's dot product with the preceding target row (null ``id``)."""
    target_key = None
    for batch in batches:
        (features, offsets), (values, _) = _flatten_lists(
            batch["features"]
        ), _flatten_lists(batch["values"])
        products = np.zeros(len(batch))
        keys = zip(
            *(batch[name].to_pylist() for name in ("id", "other", "part")), strict=True
        )
        for row, (query_id, *join_key) in enumerate(keys):
            span = slice(offsets[row], offsets[row + 1])
            if query_id is None:
                order = features[span].argsort()
                target_key = join_key
                target_features = features[span][order]
                target_values = values[span][order]
            elif join_key == target_key:
                idx = target_features[:-1].searchsorted(features[span])
                products[row] = (
                    target_values[idx] * (target_features[idx] == features[span])
                ) @ values[span]
        result = batch.select(["id", "other"]).append_column(
            "product", pa.array(products)
        )
        yield result.filter(products > 0)


def compute_pair_dot_products(
    pairs: DataFrame, queries: DataFrame, targets: DataFrame, tasks: int
) -> DataFrame:
    """Return ``id``, ``other`` and the dot ``product`` for each pair that shares a feature.

    ``pairs`` holds the query's ``id`` and the target's ``other`` and ``parts``. ``queries`` (keyed
    by ``id``) and ``targets`` (keyed by ``other`` and ``part``) hold arrays of ``features`` and
    positive ``values``.
    """
    add_package_to_worker_path(pairs.sparkSession)
    pairs = materialize(pairs)
    num_salts = ceil(count("*") / F.max("parts") / _QUERIES_PER_PART).cast("int")
    hot_targets = (
        pairs.groupBy("other").agg(num_salts.alias("_salts")).where("_salts > 1")
    )
    pairs = with_one_salt(pairs, hot_targets, "other").withColumnRenamed(
        "_salt", "copy"
    )
    query_parts = join_many_to_many(queries, pairs, "id").mapInArrow(
        _split_by_target_parts,
        "id long, other long, copy int, part long, features array<long>, values array<double>",
    )
    target_salts = pairs.select("other", "copy").distinct()
    return (
        targets.where(F.size("features") > 0)
        .join(target_salts.hint("shuffle_hash"), "other")
        .unionByName(query_parts, allowMissingColumns=True)
        .repartition(tasks, *_SHUFFLE_KEYS)
        .sortWithinPartitions(*_SHUFFLE_KEYS, asc_nulls_first("id"))
        .mapInArrow(_multiply_vectors, "id long, other long, product double")
        .groupBy("id", "other")
        .agg(F.sum("product").alias("product"))
    )
