"""Elias-Fano encoding: stores n sorted integers up to u in about n * (2 + log2(u / n)) bits."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: value count, low bits per value, and number of high-bit blocks.
_HEADER = struct.Struct("<III")
_BLOCK_BYTES = 32
_RANK_TYPE = np.dtype("<u4")

_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_ONES_IN_BYTE = _BITS.sum(axis=1, dtype=np.uint8)
_SELECT_IN_BYTE = np.argsort(1 - _BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of unsigned 64-bit integers with random access.

    ``low`` stores the ``low_width`` least significant bits of each value. The high part of value i
    is the position of the i-th set bit in ``high``, minus i. ``ranks`` stores the number of set
    bits before each block of ``high``, so :meth:`select` can locate that bit without a full scan.
    """

    size: int
    low_width: int
    ranks: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing, possibly empty array of ``values``."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must not decrease")
        size = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(size, 1)).bit_length() - 1, 0)
        bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little")
        low = np.packbits(bits.reshape(size, 64)[:, :low_width], bitorder="little")

        n_blocks = ((max_value >> low_width) + size) // (8 * _BLOCK_BYTES) + 1
        high_bits = np.zeros((n_blocks, 8 * _BLOCK_BYTES), bool)
        high_bits.flat[
            (values >> np.uint64(low_width)).astype(np.int64) + np.arange(size)
        ] = True
        popcounts = high_bits.sum(axis=1)
        ranks = (np.cumsum(popcounts) - popcounts).astype(_RANK_TYPE)
        return cls(
            size,
            low_width,
            ranks,
            np.packbits(high_bits, axis=1, bitorder="little"),
            low,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Deserialize the output of :meth:`to_bytes` without decoding any values."""
        size, low_width, n_blocks = _HEADER.unpack_from(data)
        ranks = np.frombuffer(data, _RANK_TYPE, n_blocks, _HEADER.size)
        payload = np.frombuffer(data, np.uint8, offset=_HEADER.size + ranks.nbytes)
        high, low = np.split(payload, [n_blocks * _BLOCK_BYTES])
        return cls(size, low_width, ranks, high.reshape(n_blocks, _BLOCK_BYTES), low)

    def to_bytes(self) -> bytes:
        """Serialize the header, block ranks, high bits and low bits, all little-endian."""
        header = _HEADER.pack(self.size, self.low_width, len(self.ranks))
        return header + self.ranks.tobytes() + self.high.tobytes() + self.low.tobytes()

    def _high_parts(self, indexes: np.ndarray) -> np.ndarray:
        block_idx = np.searchsorted(self.ranks, indexes, "right") - 1
        local_rank = indexes - self.ranks[block_idx]
        cum_popcounts = np.cumsum(
            _ONES_IN_BYTE[self.high[block_idx]], axis=1, dtype=np.int16
        )
        byte_idx = (cum_popcounts <= local_rank[:, None]).sum(axis=1)
        byte_value = self.high[block_idx, byte_idx]
        local_rank -= (
            cum_popcounts[np.arange(len(indexes)), byte_idx] - _ONES_IN_BYTE[byte_value]
        )
        bit_pos = (
            8 * (block_idx * _BLOCK_BYTES + byte_idx)
            + _SELECT_IN_BYTE[byte_value, local_rank]
        )
        return (bit_pos - indexes).astype(np.uint64)

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes``, reading one block per lookup."""
        indexes = np.asarray(indexes, np.int64)
        if np.any((indexes < 0) | (indexes >= self.size)):
            raise IndexError(f"the sequence has {self.size} values")
        values = self._high_parts(indexes) << np.uint64(self.low_width)
        for bit in range(self.low_width):
            bit_pos = indexes * self.low_width + bit
            values |= _BITS[self.low[bit_pos >> 3], bit_pos & 7].astype(
                np.uint64
            ) << np.uint64(bit)
        return values
