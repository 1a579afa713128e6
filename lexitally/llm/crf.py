"""A linear-chain conditional random field with batched training and decoding.

Sequences are concatenated into flat arrays, with a separate array of sequence lengths.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from lexitally.llm.arrays import lengths_to_offsets, lengths_to_row_indices

# Number of tokens to inspect on each side when proving that a token has label 0.
_NEIGHBOURS = 3


def _get_time_step_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the flat token indices for each time step, ordered by descending sequence length."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the labels of each sequence's best path, given the per-token label ``scores``."""
    steps = _get_time_step_indices(lengths)
    best_scores = scores.copy()
    for tokens in steps[1:]:
        best_scores[tokens] += (best_scores[tokens - 1, :, None] + transitions).max(
            axis=1
        )
    labels = best_scores.argmax(axis=1)
    for tokens in reversed(steps[1:]):
        labels[tokens - 1] = (
            best_scores[tokens - 1] + transitions.T[labels[tokens]]
        ).argmax(axis=1)
    return labels


def _find_candidate_tokens(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask that is False for tokens that provably have label 0 in every best path.

    Take a path with a nonzero label at a token, and relabel that token and its nonzero neighbours
    as 0. ``margin`` bounds the score lost at each token, including its incoming transition, and
    ``left_bound`` and ``right_bound`` bound the loss on either side. If the sum is negative, the
    original path was not optimal.
    """
    slack = transitions.max() - transitions[0, 0]
    margin = scores[:, 1:].max(axis=1, initial=-np.inf) - scores[:, 0] + slack
    left_bound = max_entry_loss = (transitions - transitions[:, :1]).max()
    right_bound = max_exit_loss = (transitions - transitions[:1]).max()
    for _ in range(_NEIGHBOURS):
        left_bound = np.roll(left_bound + margin, 1).clip(0, max_entry_loss)
        right_bound = np.roll(right_bound + margin, -1).clip(slack, max_exit_loss)
    return left_bound + margin + right_bound >= 0


def decode(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the same labels as :func:`viterbi`, but faster on long, mostly label-0 sequences.

    Tokens that must have label 0 split each sequence into short segments that can be decoded
    independently.
    """
    is_candidate = _find_candidate_tokens(scores, transitions)
    tokens = np.flatnonzero(is_candidate)
    labels = np.zeros(len(scores), np.int64)
    if not len(tokens):
        return labels

    has_previous = np.ones(len(scores) + 1, bool)
    has_previous[lengths_to_offsets(lengths)] = False
    continues_segment = has_previous[tokens] & is_candidate[tokens - 1]
    segment_scores = scores[tokens].astype(np.float64)
    segment_scores[has_previous[tokens] & ~continues_segment] += transitions[0]
    segment_scores[
        has_previous[tokens + 1] & ~np.append(continues_segment[1:], False)
    ] += transitions[:, 0]
    segment_lengths = np.diff(
        np.append(np.flatnonzero(~continues_segment), len(tokens))
    )
    labels[tokens] = viterbi(segment_scores, transitions, segment_lengths)
    return labels


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition function, label marginals and expected transition counts."""
    max_scores = scores.max(axis=1, keepdims=True)
    potentials = np.exp(transitions)
    emissions = np.exp(scores - max_scores)
    steps = _get_time_step_indices(lengths)
    scale = emissions.sum(axis=1, keepdims=True)
    forward = emissions / scale
    backward = np.ones_like(emissions)
    expected_counts = np.zeros_like(potentials)
    for tokens in steps[1:]:
        unnormalized = forward[tokens - 1] @ potentials * emissions[tokens]
        scale[tokens] = unnormalized.sum(axis=1, keepdims=True)
        forward[tokens] = unnormalized / scale[tokens]
    for tokens in reversed(steps[1:]):
        message = emissions[tokens] * backward[tokens] / scale[tokens]
        backward[tokens - 1] = message @ potentials.T
        expected_counts += forward[tokens - 1].T @ message * potentials
    return (
        float((np.log(scale) + max_scores).sum()),
        forward * backward,
        expected_counts,
    )


def _minimize_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a convex ``loss`` with L-BFGS. ``loss`` returns its value and gradient."""
    value, grad = loss(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iter):
        if np.abs(grad).max() < 1e-3:
            break
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        direction /= max(1, np.abs(direction).max())
        while (trial := loss(params + direction))[0] > value + 1e-4 * (
            grad @ direction
        ):
            direction /= 2
        history.append((direction, trial[1] - grad))
        params, (value, grad) = params + direction, trial
    return params


def _sum_rows_by_group(
    rows: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack([np.bincount(groups, column, n_groups) for column in rows.T])


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with parameters ``weights[feature, label]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        max_iter: int = 60,
        l2: float = 0.1,
    ) -> LinearChainCrf:
        """Maximise the L2-penalised likelihood of ``labels``.

        ``features`` has one row per token, containing the ids of that token's active features.
        """
        n_features = features.max(initial=0) + 1
        n_labels = labels.max(initial=0) + 1
        one_hot = np.eye(n_labels)[labels]
        observed_counts = np.zeros((n_labels, n_labels))
        for tokens in _get_time_step_indices(lengths)[1:]:
            np.add.at(observed_counts, (labels[tokens - 1], labels[tokens]), 1)
        # Deduplicate feature rows: tokens with identical features share scores and gradient terms.
        unique_rows, inverse = np.unique(features, axis=0, return_inverse=True)
        row_indices = lengths_to_row_indices(
            np.full(len(unique_rows), features.shape[1])
        )

        def unpack_params(params: np.ndarray) -> list[np.ndarray]:
            return np.split(params.reshape(-1, n_labels), [n_features])

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = unpack_params(params)
            scores = weights[unique_rows].sum(axis=1)[inverse]
            log_partition, marginals, expected_counts = forward_backward(
                scores, transitions, lengths
            )
            gold_score = (scores * one_hot).sum() + (
                transitions * observed_counts
            ).sum()
            row_grad = _sum_rows_by_group(
                marginals - one_hot, inverse, len(unique_rows)
            )
            weight_grad = _sum_rows_by_group(
                row_grad[row_indices], unique_rows.ravel(), n_features
            )
            grad = np.vstack([weight_grad, expected_counts - observed_counts]).ravel()
            return (
                log_partition - gold_score + l2 / 2 * (params @ params),
                grad + l2 * params,
            )

        return cls(
            *unpack_params(
                _minimize_lbfgs(
                    loss, np.zeros((n_features + n_labels) * n_labels), max_iter
                )
            )
        )
