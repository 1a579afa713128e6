"""Suffix arrays with longest-common-prefix (LCP) values, built by vectorised prefix doubling."""

from __future__ import annotations

import numpy as np


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and the rank of each suffix by its first 1, 2, 4, ... symbols.

    Each pass sorts only the suffixes that are still tied. In natural language, few ties remain
    after the first passes.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    positions = np.arange(size)
    rank = np.empty(size, np.int32)
    ranks_by_level = []
    while True:
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[positions]] = np.maximum.accumulate(
            np.where(is_group_start, positions, 0)
        )
        positions = positions[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(positions):
            return suffix_array, ranks_by_level
        tied = suffix_array[positions]
        keys = (
            rank[tied].astype(np.int64) * size + rank[tied + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(rank.copy())
        sort_order = np.argsort(keys, kind="stable")
        suffix_array[positions], keys = tied[sort_order], keys[sort_order]


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP length with its predecessor in sorted order.

    The last symbol must be a unique sentinel.
    """
    suffix_array, ranks_by_level = _sort_suffixes(symbols)
    lcp = np.zeros(len(symbols), np.int64)
    positions = 1 + np.flatnonzero(
        symbols[suffix_array[1:]] == symbols[suffix_array[:-1]]
    )
    left = suffix_array[positions - 1]
    right = suffix_array[positions]
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        matching = np.flatnonzero(rank[left] == rank[right])
        left[matching] += 1 << level
        right[matching] += 1 << level
    lcp[positions] = right - suffix_array[positions]
    return suffix_array, lcp


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer one.

    An LCP interval of depth d is a range of the suffix array whose suffixes share d symbols,
    that is, a repeat that cannot be extended to the right. The deepest interval containing a suffix
    gives the longest repeat that starts there. It cannot be extended to the left either unless
    the suffix one symbol earlier lies in a deeper interval.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    depth = np.empty(len(symbols), np.int64)
    depth[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero((depth > 0) & (depth >= np.append(0, depth[:-1])))
    return starts, depth[starts]
