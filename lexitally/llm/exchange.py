"""Exchange clustering for the Brown class model (Kneser and Ney, 1993).

Up to a constant, the log-likelihood of a class bigram model is the sum of n log n over the class
bigram counts, minus twice the same sum over the class unigram counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lexitally.llm.arrays import lengths_to_offsets


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def compute_log_likelihood(joint: np.ndarray) -> float:
    """Return a clustering's log-likelihood, up to a constant, from its class bigram counts."""
    return float(_n_log_n(joint).sum() - 2 * _n_log_n(joint.sum(axis=1)).sum())


def count_class_pairs(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate a bigram count matrix by row class and column class."""
    counts = np.zeros((n_classes, n_classes))
    for row, row_class in zip(bigrams, classes, strict=True):
        counts[row_class] += np.bincount(classes, row, n_classes)
    return counts


def run_exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign a class to each unit, where ``bigrams[i, j]`` counts how often ``j`` follows ``i``.

    Class 0 is reserved for unit 0, the text boundary. Each sweep visits the other units in
    descending frequency order and moves each to the class with the largest likelihood gain. Stops
    when no unit moves or after ``max_sweeps``. The likelihood never decreases, and a unit keeps its
    current class on ties.
    """
    units = 1 + np.argsort(-bigrams.sum(axis=1)[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[units] = 1 + np.arange(len(units)) % (n_classes - 1)
    return refine_classes(bigrams, classes, n_classes, max_sweeps, movable=len(bigrams))


def refine_classes(
    bigrams: np.ndarray,
    start: np.ndarray,
    n_classes: int,
    max_sweeps: int,
    movable: int,
) -> np.ndarray:
    """Run :func:`run_exchange_clustering` sweeps from ``start`` on the first ``movable`` units."""
    unit_counts = bigrams.sum(axis=1)
    classes = start.copy()
    units = 1 + np.argsort(-unit_counts[1:movable], kind="stable")
    joint = count_class_pairs(bigrams, classes, n_classes)
    class_totals = joint.sum(axis=1)

    def reassign_unit(unit: int) -> bool:
        old, loops = classes[unit], bigrams[unit, unit]
        after = np.bincount(classes, bigrams[unit], n_classes)
        before = np.bincount(classes, bigrams[:, unit], n_classes)
        after[old] -= loops
        before[old] -= loops

        def update_counts(target: int, sign: int) -> None:
            joint[target] += sign * after
            joint[:, target] += sign * before
            joint[target, target] += sign * loops
            class_totals[target] += sign * unit_counts[unit]

        update_counts(old, -1)
        right = after.nonzero()[0]
        left = before.nonzero()[0]
        diag = joint.diagonal()
        cells = np.concatenate(
            [joint.T[right], joint[left], [diag, diag, diag, class_totals]]
        )
        increments = np.empty_like(cells)
        increments[:-4] = np.concatenate([after[right], before[left]])[:, None]
        increments[-4:-1], increments[-1] = (
            after + before + loops,
            after,
            before,
        ), unit_counts[unit]
        deltas = _n_log_n_delta(cells, increments)
        gains = deltas[:-3].sum(axis=0) - deltas[-3] - deltas[-2] - 2 * deltas[-1]
        best = 1 + gains[1:].argmax()
        classes[unit] = (
            old if gains[best] - gains[old] <= 1e-9 + 1e-12 * abs(gains[old]) else best
        )
        update_counts(classes[unit], 1)
        return classes[unit] != old

    for _ in range(max_sweeps):
        if not sum(reassign_unit(unit) for unit in units[unit_counts[units] > 0]):
            break
    return classes


def _fast_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true entries, several times faster than ``np.nonzero``."""
    flat_indices = np.flatnonzero(mask)
    rows = flat_indices // mask.shape[1]
    return rows, flat_indices - rows * mask.shape[1]


def _accumulate_gains(
    gains: np.ndarray,
    cells: np.ndarray,
    words: np.ndarray,
    rows: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Add to each ``gains[word]`` the n log n delta from incrementing ``cells[row]`` by its count.

    ``words`` must be sorted ascending. There are few distinct (row, count) pairs, so deduplicating
    them saves most of the logarithms. Words with the same number of entries are summed as a batch.
    """
    encoded = pa.array(counts.astype(np.int64) * len(cells) + rows).dictionary_encode()
    increments, cell_rows = np.divmod(encoded.dictionary.to_numpy(), len(cells))
    deltas = (
        _n_log_n(cells[cell_rows] + increments[:, None]) - _n_log_n(cells)[cell_rows]
    )
    lengths = np.bincount(words, minlength=len(gains))
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(lengths)
    for length in 1 + np.flatnonzero(np.bincount(lengths)[1:]):
        batch_words = np.flatnonzero(lengths == length)
        first_codes, *remaining_codes = codes[
            offsets[batch_words] + np.arange(length)[:, None]
        ]
        sums = deltas.take(first_codes, axis=0)
        for next_codes in remaining_codes:
            sums += deltas.take(next_codes, axis=0)
        gains[batch_words if len(batch_words) < len(gains) else slice(None)] += sums


def best_classes(
    joint: np.ndarray,
    old: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    loops: np.ndarray,
) -> np.ndarray:
    """Return the class with the largest likelihood gain for each word, holding other words fixed.

    ``after`` and ``before`` count each word's successors and predecessors by class, excluding
    self-loops (a word following itself), which are counted in ``loops``. Class 0 is never chosen,
    and a word keeps its ``old`` class on ties. The neighbour counts are sparse for most words, so
    only nonzero entries are evaluated.
    """
    words = np.arange(len(old))
    diag = joint.diagonal()
    class_totals = joint.sum(axis=1)
    word_counts = after.sum(axis=1) + loops
    unique_counts, inverse = np.unique(word_counts, return_inverse=True)
    gains = (-2 * _n_log_n_delta(class_totals, unique_counts[:, None])).take(
        inverse, axis=0
    )
    self_loop_words = np.flatnonzero(loops)
    gains[self_loop_words] += _n_log_n_delta(diag, loops[self_loop_words, None])

    # The gain for keeping a word in its class equals the likelihood lost by removing it.
    old_after = after[words, old]
    old_before = before[words, old]
    baseline_gain = 2 * _n_log_n_delta(class_totals[old], -word_counts)
    baseline_gain -= _n_log_n_delta(diag[old], -(old_after + old_before + loops))

    has_after, has_before = after > 0, before > 0
    directions = (joint.T, after, has_after, old_before), (
        joint,
        before,
        has_before,
        old_after,
    )
    for cells, counts, nonzero_mask, reverse_counts in directions:
        word, target = _fast_nonzero(nonzero_mask)
        moved_counts = counts[word, target]
        old_class = old[word]
        _accumulate_gains(gains, cells, word, target, moved_counts)
        cell = cells[target, old_class]
        removal_delta = (
            _n_log_n(cell - moved_counts) - _n_log_n(cells)[target, old_class]
        )
        baseline_gain -= np.bincount(
            word, removal_delta * (target != old_class), len(old)
        )
        # On a move to a neighbour's class, one direction decrements the cell the other increments.
        idx = np.flatnonzero((reverse_counts > 0)[word])
        word, target = word[idx], target[idx]
        gains[word, target] += (
            _n_log_n_delta(cell[idx] + reverse_counts[word], -moved_counts[idx])
            - removal_delta[idx]
        )

    # On a move to a neighbour's class, both directions and the self-loops share one diagonal cell.
    overlap_mask = has_after & has_before
    overlap_mask[self_loop_words] = (
        has_after[self_loop_words] | has_before[self_loop_words]
    )
    word, target = _fast_nonzero(overlap_mask)
    right = after[word, target]
    left = before[word, target]
    cell = diag[target]
    separate_deltas = _n_log_n_delta(cell, right) + _n_log_n_delta(cell, left)
    gains[word, target] += (
        _n_log_n_delta(cell + loops[word], right + left) - separate_deltas
    )

    gains[words, old], gains[:, 0] = baseline_gain, -np.inf
    best = gains.argmax(axis=1)
    tolerance = 1e-9 + 1e-15 * _n_log_n(class_totals.sum())
    return np.where(gains[words, best] > baseline_gain + tolerance, best, old)
