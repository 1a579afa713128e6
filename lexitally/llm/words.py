"""The words of a batch of texts, stored as one flat array with offsets."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from lexitally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


@dataclass
class Words:
    """A batch of tokenized texts. Text ``n`` consists of ``values[offsets[n]:offsets[n + 1]]``."""

    values: pa.StringArray
    offsets: np.ndarray

    @classmethod
    def _of_lists(cls, lists: pa.ListArray) -> Words:
        return cls(
            lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())
        )

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace only: space, tab, LF, vertical tab, form feed and CR."""
        tokens = cls._of_lists(pc.ascii_split_whitespace(texts))
        return tokens.where(pc.binary_length(tokens.values).to_numpy() > 0)

    @classmethod
    def lines_of(cls, texts: pa.Array) -> Words:
        """Split on LF into whole lines instead of words, dropping blank lines."""
        lines = cls._of_lists(pc.split_pattern(texts, "\n"))
        return lines.where(
            pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_row_indices(self.counts)

    @cached_property
    def coded(self) -> tuple[np.ndarray, pa.StringArray]:
        """The dictionary encoding: each word's code, and the distinct words."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def where(self, mask: np.ndarray) -> Words:
        """Return the same texts with only the words for which ``mask`` is true."""
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return Words(self.values.filter(mask), self.offsets - dropped_before)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        codes, distinct = self.coded
        return hash_strings(distinct)[codes]

    def local_symbols(self) -> np.ndarray:
        """Encode each word as an integer ID unique to its (text, word) pair, in text order."""
        codes, distinct = self.coded
        return self.owners * len(distinct) + codes

    def frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the count of each distinct (text, word) pair."""
        symbols, counts = np.unique(self.local_symbols(), return_counts=True)
        return symbols // max(len(self.coded[1]), 1), counts

    def distinct_counts(self) -> np.ndarray:
        """Count the distinct words in each text."""
        return np.bincount(self.frequencies()[0], minlength=len(self.counts))

    def sum_per_text(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-word ``weights`` within each text."""
        return np.bincount(self.owners, weights, len(self.counts))

    def joined(self) -> pa.StringArray:
        """Join each text's words with a single space."""
        return pc.binary_join(to_list_array(self.values, self.offsets), " ")
