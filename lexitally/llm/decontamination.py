"""Benchmark contamination detection using spaced seeds, tolerant of word substitutions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    floor,
    octet_length,
    size,
    sort_array,
    zeroifnull,
)

from lexitally.llm.arrays import to_list_array
from lexitally.llm.batches import (
    Columns,
    annotate,
    text_or_empty,
    make_temp_column_name,
)
from lexitally.llm.spaced_seeds import SeedIndex, SeedOptions
from lexitally.operators.ordering import running_totals
from lexitally.storage.scratch import materialize


def _split_benchmark(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Split the benchmark into blocks that exceed ``block_bytes`` by at most one item."""
    item_bytes = octet_length("text") + 8
    n_blocks = items.agg(zeroifnull(F.sum(item_bytes))).first()[0] // block_bytes + 1
    if n_blocks == 1:
        yield items.toArrow()
        return
    with_offsets = materialize(
        running_totals(items, ["item_id", "text"], {"end": item_bytes})
    )
    for block_idx in range(n_blocks):
        yield with_offsets.where(floor(col("end") / block_bytes) == block_idx).toArrow()


def _find_overlapping_items(texts: pa.Array, index: Broadcast, column: str) -> Columns:
    doc_indices, item_indices = index.value.overlaps(texts)
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    return {column: to_list_array(index.value.item_ids.take(item_indices), offsets)}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    options: SeedOptions = SeedOptions(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``item_ids`` (sorted ids of overlapping benchmark items) and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased and stripped of
    leading and trailing punctuation before comparison. Seed hashes are joined map-side and the
    words around each hit are then verified, so documents are never shuffled. Phrases shared by many
    items and documents are never compared pairwise. A benchmark larger than one block takes one
    pass per block. Items shorter than the window are compared in full at the same substitution
    rate, so even a single-word item flags every document containing that word.

    Null and empty texts on either side never match. Long texts are not truncated. Duplicate items
    are listed once, and a null ``item_id`` is listed as null. Duplicate documents get identical
    results. Empty input returns no rows, and an empty benchmark flags no documents. Other columns
    pass through unchanged, except that those named like an output column are overwritten.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    matches_col = make_temp_column_name()
    block_matches_col = make_temp_column_name()
    docs = docs.withColumn(matches_col, array().cast("array<bigint>"))
    for block_idx, block in enumerate(_split_benchmark(items, options.block_bytes)):
        texts = block["text"].cast(pa.string()).combine_chunks()
        index = SeedIndex(block["item_id"].combine_chunks(), texts, options)
        search_fn = partial(
            _find_overlapping_items,
            index=docs.sparkSession.sparkContext.broadcast(index),
            column=block_matches_col,
        )
        # Materialize between passes so that each task holds only one block's index in memory.
        docs = materialize(docs) if block_idx else docs
        docs = annotate(
            docs, search_fn, f"{block_matches_col} array<bigint>", text_column
        )
        docs = docs.withColumn(
            matches_col, array_union(matches_col, block_matches_col)
        ).drop(block_matches_col)
    output_columns = {
        "item_ids": sort_array(matches_col),
        "contaminated": size(matches_col) > 0,
    }
    return docs.withColumns(output_columns).drop(matches_col)
