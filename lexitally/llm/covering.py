"""Hamming-distance self-join of 64-bit fingerprints, using covering-code codewords as anchors.

The code is the perfect Hamming code on 63 bits, plus one unconstrained bit. Its covering radius
is 1: every fingerprint is at most one bit from its nearest anchor. A fingerprint within d bits of
another is therefore within 1 + d bits of the other's nearest anchor. So it is enough to replicate
each fingerprint to all anchors within that radius, and to compare it with the at most 64
fingerprints assigned to each of those anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from lexitally.llm.arrays import (
    to_list_array,
    slice_by_size,
    lengths_to_row_indices,
    concat_ranges,
    find_run_starts,
)
from lexitally.llm.batches import Batches, Columns, map_batches
from lexitally.operators.lookups import find_hot_keys, explode_salts, with_one_salt

COVERING_RADIUS = 1

# A fingerprint has about 33, 683 or 10,600 anchors at distances 1, 2 and 3, and 130,000 at 4.
MAX_DISTANCE = 3

_FINGERPRINTS_PER_CELL = 16_384
_MIN_CELL_BITS = 10
_REPLICAS_PER_STEP = 1 << 20
_CELLS_SCHEMA = "cell bigint, fingerprints array<bigint>"


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the XOR of the positions of each word's set bits, which is 0 exactly for anchors."""
    syndromes = np.zeros(len(words), np.uint64)
    for bit in range(6):
        parity_mask = np.uint64(
            sum(1 << position for position in range(64) if position >> bit & 1)
        )
        syndromes |= (np.bitwise_count(words & parity_mask) & 1).astype(
            np.uint64
        ) << np.uint64(bit)
    return syndromes


def find_nearest_anchors(words: np.ndarray) -> np.ndarray:
    """Return the anchor nearest to each word."""
    error_bit = compute_syndromes(words)
    return words ^ ((error_bit > 0).astype(np.uint64) << error_bit)


def _join_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join ``keys`` with ``sorted_keys`` and return the matching indices into each."""
    starts = np.searchsorted(sorted_keys, keys)
    matched = np.flatnonzero(sorted_keys.take(starts, mode="clip") == keys)
    counts = np.searchsorted(sorted_keys, keys[matched], "right") - starts[matched]
    return matched[lengths_to_row_indices(counts)], concat_ranges(
        starts[matched], counts
    )


class Anchors:
    """Enumerates the anchors within ``reach`` bits of a word, bucketed into cells by their low bits.

    A word's anchors are found by XORing it with each flip mask that has the same syndrome. Many of
    them share a cell, so the word only needs to be shuffled once per cell.
    """

    def __init__(self, reach: int, cell_bits: int):
        self._cell_bits = np.uint64(cell_bits)
        self.cell_mask = np.uint64((1 << cell_bits) - 1)
        bits = [1 << position for position in range(64)]
        patterns = (
            sum(flipped) for n in range(reach + 1) for flipped in combinations(bits, n)
        )
        flip_masks = np.fromiter(patterns, np.uint64)
        keys = (
            compute_syndromes(flip_masks) << self._cell_bits
            | flip_masks & self.cell_mask
        )
        order = np.argsort(keys)
        self._flips = flip_masks[order]
        self._keys = keys[order]
        self._moves = np.unique(keys)
        self.per_word = len(flip_masks) // 64 + 1
        self.cells_per_word = len(self._moves) // 64 + 1

    def cells(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a (word index, cell) pair for each cell that contains any of a word's anchors."""
        word_indices, key_indices = _join_sorted_keys(
            self._moves >> self._cell_bits, compute_syndromes(words)
        )
        return (
            word_indices,
            (words[word_indices] ^ self._moves[key_indices]) & self.cell_mask,
        )

    def in_cell(self, words: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a (word index, anchor) pair for each of a word's anchors in ``cell``."""
        keys = (
            compute_syndromes(words) << self._cell_bits
            | (words ^ np.uint64(cell)) & self.cell_mask
        )
        word_indices, flip_indices = _join_sorted_keys(self._keys, keys)
        return word_indices, words[word_indices] ^ self._flips[flip_indices]


@lru_cache(maxsize=1)
def _get_anchors(distance: int, cell_bits: int) -> Anchors:
    return Anchors(COVERING_RADIUS + distance, cell_bits)


def _iter_word_chunks(
    words: np.ndarray, replicas_per_word: int
) -> Iterator[np.ndarray]:
    for chunk in slice_by_size(
        np.full(len(words), replicas_per_word), _REPLICAS_PER_STEP
    ):
        yield words[chunk]


def _group_by_cell(cells: np.ndarray, words: np.ndarray) -> Columns:
    order = np.argsort(cells)
    starts = find_run_starts(cells[order])
    fingerprint_lists = to_list_array(
        words[order].view(np.int64), np.append(starts, len(order))
    )
    return {"cell": cells[order[starts]], "fingerprints": fingerprint_lists}


def _assign_to_cells(batches: Batches, cell_bits: int) -> Iterator[Columns]:
    """Assign each fingerprint to the cell of its nearest anchor."""
    for batch in batches:
        words = batch["fingerprint"].to_numpy().view(np.uint64)
        yield _group_by_cell(
            find_nearest_anchors(words) % np.uint64(1 << cell_bits), words
        )


def _replicate_to_nearby_cells(
    batches: Batches, distance: int, cell_bits: int
) -> Iterator[Columns]:
    """Replicate each fingerprint to the cells of all anchors within the search radius."""
    anchors = _get_anchors(distance, cell_bits)
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for words in _iter_word_chunks(fingerprints, anchors.cells_per_word):
            word_indices, cells = anchors.cells(words)
            yield _group_by_cell(cells, words[word_indices])


def _find_pairs_in_cell(
    anchors: Anchors, cell: int, build: np.ndarray, probe: np.ndarray, distance: int
) -> np.ndarray:
    """Return (probe, build) pairs, with probe < build, that match in ``cell`` within ``distance``."""
    build = build[np.argsort(find_nearest_anchors(build))]
    build_anchors = find_nearest_anchors(build)
    pairs = [np.zeros((0, 2), np.uint64)]
    for chunk in _iter_word_chunks(probe, anchors.per_word) if len(build) else ():
        probe_indices, probe_anchors = anchors.in_cell(chunk, cell)
        anchor_indices, build_indices = _join_sorted_keys(build_anchors, probe_anchors)
        left = chunk[probe_indices[anchor_indices]]
        right = build[build_indices]
        is_match = (left < right) & (np.bitwise_count(left ^ right) <= distance)
        pairs.append(np.column_stack([left[is_match], right[is_match]]))
    return np.concatenate(pairs)


def find_close_fingerprint_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return each pair of fingerprints at most ``distance`` bits apart once, as ``left`` and ``right``.

    ``fingerprints`` should be materialized and deduplicated on ``fingerprint``, which bounds the
    load per anchor for any input. The number of cells grows with the row count. Cells skewed by a
    large cluster of near-duplicates are salted to spread their probe side across several tasks.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_DISTANCE}, not {distance}"
        )
    fingerprints = fingerprints.select("fingerprint")
    cell_bits = max(
        _MIN_CELL_BITS, (fingerprints.count() // _FINGERPRINTS_PER_CELL).bit_length()
    )

    def compare_per_anchor(key: tuple, build: pa.Table, probe: pa.Table) -> pa.Table:
        sides = (x["fingerprints"].combine_chunks().flatten() for x in (build, probe))
        words = (side.to_numpy().view(np.uint64) for side in sides)
        pairs = _find_pairs_in_cell(
            _get_anchors(distance, cell_bits), key[0].as_py(), *words, distance
        )
        return pa.table(list(pairs.view(np.int64).T), ["left", "right"])

    replicate = partial(
        _replicate_to_nearby_cells, distance=distance, cell_bits=cell_bits
    )
    probe_side = map_batches(fingerprints, replicate, _CELLS_SCHEMA)
    build_side = map_batches(
        fingerprints, partial(_assign_to_cells, cell_bits=cell_bits), _CELLS_SCHEMA
    )
    cell_sizes = probe_side.groupBy("cell").agg(
        F.sum(size("fingerprints")).alias("load")
    )
    hot_cells = find_hot_keys(cell_sizes, "cell", sizes="load")
    return (
        explode_salts(build_side, hot_cells, "cell")
        .groupBy("cell", "_salt")
        .cogroup(with_one_salt(probe_side, hot_cells, "cell").groupBy("cell", "_salt"))
        .applyInArrow(compare_per_anchor, "left bigint, right bigint")
    )
