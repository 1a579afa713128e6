"""Batch word lookups against a table whose index is built only once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lexitally.llm.arrays import get_string_buffers, combine_hashes


def _outlines(words: pa.Array) -> np.ndarray:
    """Fingerprint each word by hashing its length and its first and last eight bytes."""
    data, offsets = get_string_buffers(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    windows = np.ndarray(len(data) + 1, ">u8", np.pad(data, (0, 8)), strides=1)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    prefix_and_suffix = (
        windows[pos] >> excess_bits
        for pos in (starts, np.maximum(offsets[1:] - 8, starts))
    )
    return combine_hashes([*prefix_and_suffix, lengths.astype(np.uint64)], len(words))


@dataclass(frozen=True)
class WordTable:
    """A table of ``rows`` with a unique ``word``. Lookup time scales with the words requested.

    Arrow's built-in lookup would scan the whole table for every batch.
    """

    rows: pa.Table

    @cached_property
    def _index(self) -> tuple[pa.Array, pd.Index, np.ndarray, np.ndarray]:
        """The words, their distinct fingerprints, the first row for each, and the colliding rows."""
        vocabulary = self.rows["word"].cast(pa.string()).combine_chunks()
        fingerprints = pd.Index(_outlines(vocabulary))
        is_duplicate = fingerprints.duplicated()
        return (
            vocabulary,
            fingerprints[~is_duplicate],
            np.flatnonzero(~is_duplicate),
            np.flatnonzero(is_duplicate),
        )

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's row index, or -1. Fingerprint matches are verified byte for byte."""
        vocabulary, fingerprints, first_rows, collision_rows = self._index
        indices = fingerprints.get_indexer(_outlines(words))
        candidates = np.flatnonzero(indices >= 0)
        indices[candidates] = first_rows[indices[candidates]]
        is_mismatch = pc.not_equal(
            vocabulary.take(indices[candidates]), words.take(candidates)
        )
        if len(unresolved := candidates[is_mismatch.to_numpy(zero_copy_only=False)]):
            collision_idx = pc.index_in(
                words.take(unresolved), vocabulary.take(collision_rows)
            )
            indices[unresolved] = (
                pa.array(collision_rows).take(collision_idx).fill_null(-1).to_numpy()
            )
        return indices
