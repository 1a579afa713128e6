"""A spaced-seed index for finding word windows that match up to a few substitutions."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_intdigest

from lexitally.llm.arrays import (
    slice_by_size,
    combine_hashes,
    lengths_to_row_indices,
    hash_windows,
    concat_ranges,
    find_run_starts,
)
from lexitally.llm.words import Words, hash_strings

# Punctuation stripped from both ends of a word.
_PUNCTUATION = string.punctuation + "‘’“”«»…–—"

_HITS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class SeedOptions:
    """Options for matching ``window`` consecutive words with at most ``substitutions`` mismatches.

    A mask hashes the words at its 1s and ignores those at its 0s. The masks must be lossless: for
    any placement of the substitutions, some mask must fit inside the window and avoid them all.

    An item shorter than the window is compared whole, with a proportional number of mismatches
    allowed, rounded down: by default one for 7 to 12 words, and none for shorter items.

    The remaining options only affect performance. About ``block_bytes`` of benchmark text are
    indexed and broadcast at a time. A hot seed, with more than ``crowd`` occurrences in both the
    documents and the items, is extended to avoid verifying every pair of occurrences.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")
    block_bytes: int = 8 << 20
    crowd: int = 32

    def __post_init__(self):
        placements = [
            {shift + offset for offset in seed}
            for seed in self.seeds
            for shift in range(self.window - seed[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"these masks miss substitutions at the places {mismatches}"
                )

    @property
    def seeds(self) -> list[list[int]]:
        """The word offsets that each mask hashes."""
        return [
            [i for i, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    def allowed(self, span_lengths: np.ndarray | int) -> np.ndarray | int:
        """Return the number of mismatches allowed in a window or short item of the given length."""
        return self.substitutions * span_lengths // self.window


@dataclass(frozen=True)
class _Tokens:
    """Hashes of normalised words, with each word's text index in ``owners``; -1 marks padding."""

    hashes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, padding: int) -> _Tokens:
        words = Words.of(texts)
        codes, vocabulary = words.coded
        normalised = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
        is_nonempty = (pc.binary_length(normalised).to_numpy() > 0)[codes]
        return cls(
            np.pad(hash_strings(normalised)[codes[is_nonempty]], padding),
            np.pad(
                words.owners[is_nonempty].astype(np.int32), padding, constant_values=-1
            ),
        )

    def distinct_places(self, positions: np.ndarray, window: int) -> np.ndarray:
        """Deduplicate positions that are in the same text and have identical surrounding words."""

        def iter_context() -> Iterator[np.ndarray]:
            for offset in range(1 - window, window):
                yield self.hashes.take(positions + offset, mode="clip")
                yield self.owners.take(positions + offset, mode="clip").astype(
                    np.uint64
                )

        return positions[
            np.unique(
                combine_hashes(iter_context(), len(positions)), return_index=True
            )[1]
        ]

    def texts_by_hash(self, positions: np.ndarray, mask: Sequence[int]) -> _Postings:
        """Map each ``mask`` hash to its distinct texts, using the positions where the mask fits."""
        first_text, last_text = (
            self.owners.take(positions + x, mode="clip") for x in (min(mask), max(mask))
        )
        positions = positions[(first_text == last_text) & (first_text >= 0)]
        hashes = combine_hashes(
            (self.hashes[positions + offset] for offset in mask), len(positions)
        )
        order = np.lexsort([self.owners[positions], hashes])
        hashes = hashes[order]
        text_indices = self.owners[positions[order]]
        run_starts = find_run_starts(hashes, text_indices)
        return _Postings(hashes[run_starts], text_indices[run_starts])


class _Postings(NamedTuple):
    """An inverted index from sorted hashes to word positions or text indices."""

    hashes: np.ndarray
    values: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each hash's posting list."""
        starts = np.searchsorted(self.hashes, hashes)
        return starts, np.searchsorted(self.hashes, hashes, "right") - starts

    def lists(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Return an iterator over each hash's posting list."""
        return (
            self.values[start : start + count]
            for start, count in zip(*self.find(hashes), strict=True)
        )


class _SeedTable:
    """An index of one mask's hashes in the selected items, with a prefilter on their top bits."""

    def __init__(
        self, items: _Tokens, is_selected: np.ndarray, seed: list[int], window: int
    ):
        self.seed, self._window = seed, window
        hashes = hash_windows(items.hashes, seed)
        first_item = items.owners[: len(hashes)]
        last_item = items.owners[seed[-1] :]
        positions = np.flatnonzero((first_item == last_item) & (first_item >= 0))
        positions = items.distinct_places(
            positions[is_selected[first_item[positions]]], window
        )
        positions = positions[np.argsort(hashes[positions])].astype(np.int32)
        self.places = _Postings(hashes[positions], positions)
        prefix_bits = max(len(positions).bit_length() + 3, 22)
        self._filter = np.zeros(1 << prefix_bits, bool)
        self._shift = np.uint64(64 - prefix_bits)
        self._filter[self.places.hashes >> self._shift] = True

    def join(self, docs: _Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document positions of seed hits, with their posting list starts and sizes."""
        hashes = hash_windows(docs.hashes, self.seed)
        hits = np.flatnonzero(self._filter[hashes >> self._shift])
        hits = docs.distinct_places(
            hits[self.places.find(hashes[hits])[1] > 0], self._window
        )
        return hits, *self.places.find(hashes[hits])


def _extend_seed(seed: list[int], span: int, weight: int) -> Iterator[list[int]]:
    """Yield every mask of ``weight`` offsets that contains the seed and fits in ``span`` words."""
    for shift in range(span - seed[-1]):
        unused_offsets = [
            offset for offset in range(-shift, span - shift) if offset not in seed
        ]
        for extra_offsets in combinations(unused_offsets, max(weight - len(seed), 0)):
            yield [*seed, *extra_offsets]


def _encode_pairs(doc_indices: np.ndarray, item_indices: np.ndarray) -> np.ndarray:
    return (doc_indices.astype(np.int64) << 32 | item_indices).ravel()


def _sorted_union(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Return the sorted distinct values, deduplicating incrementally to limit memory use."""

    def merge_distinct(arrays: list[np.ndarray]) -> np.ndarray:
        values = np.sort(np.concatenate(arrays))
        return values[find_run_starts(values)]

    buffer, pending_count = [np.zeros(0, np.int64)], 0
    for chunk in chunks:
        buffer.append(chunk)
        pending_count += len(chunk)
        if pending_count > max(len(buffer[0]), _HITS_PER_STEP):
            buffer = [merge_distinct(buffer)]
            pending_count = 0
    return merge_distinct(buffer)


class SeedIndex:
    """An index of the seed hashes and words of a set of benchmark items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, options: SeedOptions):
        self.item_ids = item_ids
        self._options = options
        self._window = options.window
        self._items = _Tokens.of(texts, options.window)
        lengths = np.bincount(self._items.owners + 1, minlength=len(texts) + 1)[1:]
        self._spans = np.minimum(lengths, options.window)
        is_short = lengths < options.window
        # Pigeonhole principle: k substitutions leave one of a short item's k + 1 segments intact.
        segment_lengths = is_short * (self._spans // (options.allowed(self._spans) + 1))
        table_specs = [(~is_short, seed) for seed in options.seeds]
        table_specs += [
            (segment_lengths == size, list(range(size)))
            for size in np.unique(segment_lengths[segment_lengths > 0])
        ]
        self._tables = [
            _SeedTable(self._items, *spec, options.window) for spec in table_specs
        ]

    def _needed(self, span_lengths: np.ndarray | int) -> np.ndarray | int:
        """Return the number of words that must match in a window or short item of this length."""
        return span_lengths - self._options.allowed(span_lengths)

    def _verified(
        self, docs: _Tokens, doc_positions: np.ndarray, item_positions: np.ndarray
    ) -> np.ndarray:
        """Return the document-item pairs with enough matches in any aligned window around a hit."""
        doc_indices = docs.owners[doc_positions]
        item_indices = self._items.owners[item_positions]
        offsets = np.arange(-self._window, self._window)
        doc_context = doc_positions[:, None] + offsets
        item_context = item_positions[:, None] + offsets
        matches = (
            docs.hashes.take(doc_context, mode="clip")
            == self._items.hashes[item_context]
        )
        matches &= docs.owners.take(doc_context, mode="clip") == doc_indices[:, None]
        matches &= self._items.owners[item_context] == item_indices[:, None]
        prefix_sums = matches.cumsum(axis=1)
        max_matches = (
            prefix_sums[:, self._window :] - prefix_sums[:, : self._window]
        ).max(axis=1)
        return _encode_pairs(doc_indices, item_indices)[
            max_matches >= self._needed(self._spans[item_indices])
        ]

    def _in_crowds(
        self,
        docs: _Tokens,
        doc_positions: np.ndarray,
        item_positions: np.ndarray,
        seed: list[int],
    ) -> Iterator[np.ndarray]:
        """Yield the overlaps for hot seeds, which are frequent in both documents and items.

        The seed is extended in every possible way to the number of words that must match. Equal
        hashes then imply an overlap, so near misses are never paired. Documents and items that
        share a passage match on many such hashes, but are paired only for the first.
        """
        span_lengths = self._spans[self._items.owners[item_positions]]
        seen_groups = set()
        for span in np.unique(span_lengths).tolist():
            for mask in _extend_seed(seed, span, self._needed(span)):
                doc_postings = docs.texts_by_hash(doc_positions, mask)
                item_postings = self._items.texts_by_hash(
                    item_positions[span_lengths == span], mask
                )
                shared_hashes = np.unique(
                    doc_postings.hashes[item_postings.find(doc_postings.hashes)[1] > 0]
                )
                for doc_indices, item_indices in zip(
                    doc_postings.lists(shared_hashes),
                    item_postings.lists(shared_hashes),
                    strict=True,
                ):
                    group_key = xxh3_128_intdigest(doc_indices), xxh3_128_intdigest(
                        item_indices
                    )
                    if group_key not in seen_groups:
                        seen_groups.add(group_key)
                        yield _encode_pairs(doc_indices[:, None], item_indices)

    def _search(self, docs: _Tokens, table: _SeedTable) -> Iterator[np.ndarray]:
        """Yield the overlaps found by one mask, in chunks that may contain duplicates."""
        hits, starts, counts = table.join(docs)
        _, first_hits, seed_indices, hit_counts = np.unique_all(starts)
        is_hot = np.minimum(hit_counts, counts[first_hits]) > self._options.crowd
        hot_item_positions = table.places.values[
            concat_ranges(starts[first_hits[is_hot]], counts[first_hits[is_hot]])
        ]
        yield from self._in_crowds(
            docs, hits[is_hot[seed_indices]], hot_item_positions, table.seed
        )

        hits, starts, counts = (
            column[~is_hot[seed_indices]] for column in (hits, starts, counts)
        )
        for chunk in slice_by_size(counts, _HITS_PER_STEP):
            item_positions = table.places.values[
                concat_ranges(starts[chunk], counts[chunk])
            ]
            yield self._verified(
                docs, hits[chunk][lengths_to_row_indices(counts[chunk])], item_positions
            )

    def overlaps(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and item indices of all overlapping pairs, sorted and distinct."""
        docs = _Tokens.of(texts, self._window)
        pairs = _sorted_union(
            chunk for table in self._tables for chunk in self._search(docs, table)
        )
        return pairs >> 32, pairs & 0xFFFFFFFF
