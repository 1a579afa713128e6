"""Find candidate duplicate passages in a corpus and assign identical ones to the same bucket.

A window's *anchor* is its minimizer: the word n-gram in the window with the smallest hash.
Identical windows have identical anchors, so a window with a unique anchor cannot be a duplicate,
and bucketing by anchor co-locates all copies of a window. The bucket (the ``home`` column) is the
anchor's first location. Adjacent anchors of a shared passage map to the same bucket, so the passage
is shuffled as one row. Hashes are used only for routing; words are compared exactly later.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
    sha2,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from lexitally.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    hash_windows,
    concat_ranges,
    find_run_starts,
)
from lexitally.llm.batches import Batches, Columns, slice_batches, map_batches
from lexitally.llm.words import Words
from lexitally.operators.lookups import join_lookup
from lexitally.storage.scratch import materialize

# Sentinel bucket for windows whose anchor is too frequent to co-locate them all.
HOT_ANCHOR_BUCKET = -1

# Each block of this many windows in a text is a separate bucket, and no run or passage crosses a
# block boundary. This splits up long texts, even ones that only repeat themselves.
_WINDOWS_PER_BUCKET = 4_096
# Kept small because near-duplicates can contain all n (n + 1) / 2 subranges of an n-window block.
_WINDOWS_PER_REFINED_BUCKET = 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)

_RUNS_SCHEMA = "anchor bigint, key binary, first int, windows int, copies bigint"
_PASSAGES_SCHEMA = (
    "source binary, start int, home bigint, text string, words int, copies bigint"
)


def content_key(*columns: Column | str) -> Column:
    """Return a 128-bit content hash of the given columns, for use as a row key."""
    return unhex(substring(sha2(concat_ws("\n", *columns), 256), 1, 32))


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, by top 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).astype(np.int64)


def _find_anchor_runs(
    batches: Batches, window: int, anchor_words: int
) -> Iterator[Columns]:
    """Yield each text's runs of consecutive windows that share an anchor."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        window_counts = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        text_indices = lengths_to_row_indices(window_counts)
        hashes = hash_windows(words.hashes(), range(anchor_words))
        anchor_positions = _find_minimizers(hashes, window - anchor_words + 1)[starts]
        local_starts = starts - words.offsets[text_indices]
        run_starts = find_run_starts(
            text_indices, local_starts // _WINDOWS_PER_BUCKET, hashes[anchor_positions]
        )
        run_lengths = np.diff(np.append(run_starts, len(starts)))
        # A run whose anchor occurs at two positions may contain duplicate windows itself.
        anchor_repeats = (
            anchor_positions[run_starts]
            != anchor_positions[run_starts + run_lengths - 1]
        )
        yield {
            "anchor": hashes[anchor_positions[run_starts]].view(np.int64),
            "key": batch["key"].take(text_indices[run_starts]),
            "first": local_starts[run_starts],
            "windows": run_lengths,
            "copies": batch["copies"].to_numpy()[text_indices[run_starts]]
            + anchor_repeats,
        }


def _extract_passages(batches: Batches, window: int) -> Iterator[Columns]:
    """Extract each text's routed runs as passages, merging adjacent runs in the same bucket."""
    for batch in slice_batches(batches):
        words, routes = Words.of(batch["text"]), batch["routes"]
        text_indices = lengths_to_row_indices(routes.value_lengths().to_numpy())
        run_starts, run_lengths, buckets = (
            field.to_numpy() for field in routes.flatten().flatten()
        )
        run_offsets = lengths_to_offsets(run_lengths)
        first_runs = find_run_starts(
            text_indices,
            run_starts // _WINDOWS_PER_BUCKET,
            buckets,
            run_starts - run_offsets[:-1],
        )
        lengths = (
            np.diff(run_offsets[np.append(first_runs, len(text_indices))]) + window - 1
        )
        word_indices = concat_ranges(
            words.offsets[text_indices[first_runs]] + run_starts[first_runs], lengths
        )
        yield {
            "source": batch["key"].take(text_indices[first_runs]),
            "start": run_starts[first_runs],
            "home": buckets[first_runs],
            "text": Words(
                words.values.take(word_indices), lengths_to_offsets(lengths)
            ).joined(),
            "words": lengths,
            "copies": batch["copies"].take(pa.array(text_indices[first_runs])),
        }


def find_candidate_passages(
    texts: DataFrame,
    window: int,
    anchor_words: int,
    windows_per_bucket: int,
    crowd: int | None = None,
) -> DataFrame:
    """Return a materialized table of passages that together cover every duplicated window.

    ``texts`` has a ``key``, a ``text`` and its number of ``copies``. Each passage has its
    ``source`` text's key, its ``start`` offset in that text, its bucket (``home``), its own
    ``text``, ``words`` and ``copies``, and a ``key`` shared by identical passages in that bucket.
    No window appears in two passages. A bucket corresponds to a block of ``windows_per_bucket``
    windows in some text. Windows whose anchor occurs in more than ``crowd`` runs are assigned to
    :data:`HOT_ANCHOR_BUCKET`.
    """
    find_runs = partial(_find_anchor_runs, window=window, anchor_words=anchor_words)
    runs = materialize(map_batches(texts, find_runs, _RUNS_SCHEMA))
    block = expr(f"first div {windows_per_bucket:d} % 65536")
    bucket_id = shiftleft(shiftrightunsigned(xxhash64("key"), 17), 16) + block
    is_hot = col("runs") > crowd if crowd else lit(False)
    anchors = (
        runs.groupBy("anchor")
        .agg(
            count("*").alias("runs"),
            F.max("copies").alias("most"),
            F.min(bucket_id).alias("home"),
        )
        .where("runs > 1 OR most > 1")
        .select(
            "anchor",
            "runs",
            when(is_hot, HOT_ANCHOR_BUCKET).otherwise(col("home")).alias("home"),
        )
    )
    routes = materialize(
        join_lookup(runs.drop("copies"), anchors, "anchor", sizes="runs")
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("first", "windows", "home"))).alias("routes")
        )
    )
    routed_texts = texts.join(routes.hint("merge"), "key")
    passages = map_batches(
        routed_texts, partial(_extract_passages, window=window), _PASSAGES_SCHEMA
    )
    return materialize(
        passages.withColumn("key", content_key(lit(anchor_words), "home", "text"))
    )


def deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Return one row per ``key``, summing the ``copies`` of identical passages."""
    return passages.groupBy("key", "home", "text", "words").agg(
        F.sum("copies").alias("copies")
    )


class Reference(NamedTuple):
    """Materialized tables: the deduplicated passages in ``shards`` and their lineage.

    ``passages`` are extracted from the input texts. ``crowded`` holds the distinct passages with
    hot anchors, which are split again to produce ``refined``.
    """

    shards: DataFrame
    passages: DataFrame
    crowded: DataFrame
    refined: DataFrame


def build_reference(
    texts: DataFrame, window: int, anchor_words: int, crowd: int
) -> Reference:
    """Assign a bucket to every candidate duplicate passage in ``texts``.

    To limit skew, passages with hot anchors are re-bucketed using whole windows as anchors. Only
    identical text then shares a bucket, and identical passages are deduplicated, so bucket size
    does not grow with the number of copies.
    """
    anchor_words = min(anchor_words, window)
    passages = find_candidate_passages(
        texts, window, anchor_words, _WINDOWS_PER_BUCKET, crowd
    )
    hot_passages = materialize(
        deduplicate_passages(passages.where(col("home") == HOT_ANCHOR_BUCKET))
    )
    refined = find_candidate_passages(
        hot_passages, window, window, _WINDOWS_PER_REFINED_BUCKET
    )
    bucketed = passages.where(col("home") != HOT_ANCHOR_BUCKET).unionByName(refined)
    return Reference(
        materialize(deduplicate_passages(bucketed)), passages, hot_passages, refined
    )
