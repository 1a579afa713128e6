"""NumPy helpers for ragged arrays: variable-length rows stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all ``columns``."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. The input must be sorted by start."""
    if not len(starts):
        return starts, ends
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] >= max_ends[:-1])
    return starts[np.append(0, gaps + 1)], max_ends[np.append(gaps, -1)]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; a larger row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def combine_hashes(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Combine uint64 ``columns`` of length ``num_rows`` into one hash per row."""
    combined = np.zeros(num_rows, np.uint64)
    for column in columns:
        combined += column
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined


def hash_windows(hashes: np.ndarray, positions: Iterable[int]) -> np.ndarray:
    """Hash the values at the given relative ``positions`` in each complete sliding window."""
    positions = list(positions)
    num_windows = max(len(hashes) - positions[-1], 0)
    return combine_hashes(
        (hashes[pos : pos + num_windows] for pos in positions), num_windows
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy Arrow binary array holding the bytes of each row's values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and zero-based offsets of an Arrow string array, which must have no nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Divide integer counts element-wise, treating a zero denominator as 1 so that 0 / 0 is 0."""
    return numerators / np.maximum(denominators, 1)


def byte_counts(strings: pa.Array) -> np.ndarray:
    """Return a 256-bin histogram of byte values for each string."""
    data, offsets = get_string_buffers(strings)
    bin_indices = np.repeat(256 * np.arange(len(strings)), np.diff(offsets)) + data
    return np.bincount(bin_indices, minlength=256 * len(strings)).reshape(-1, 256)


def entropy(counts: np.ndarray) -> np.ndarray:
    """Compute the Shannon entropy, in bits, of each row of counts."""
    probs = safe_divide(counts, counts.sum(axis=1, keepdims=True))
    return -(probs * np.log2(probs, out=np.zeros_like(probs), where=counts > 0)).sum(
        axis=1
    )
