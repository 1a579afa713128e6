"""Test that dot products stay exact when sparse vectors are shuffled as chunked arrays."""

from __future__ import annotations

import re

import numpy as np
import pytest

from lexitally.learning import sparse_products
from lexitally.learning.neighbours import find_nearest_neighbours
from lexitally.operators import lookups
from tests.support import assert_same_rows, rows, written_plans


def test_chunked_vectors_are_scored_exactly_without_per_feature_join(
    frame, monkeypatch
):
    monkeypatch.setattr(sparse_products, "FEATURES_PER_PART", 4)
    rng = np.random.default_rng(4)
    matrix = rng.random((12, 30)) * (
        rng.random((12, 30)) < np.linspace(0.1, 1, 12)[:, None]
    )
    matrix[:, 0] = 0.5
    weights = [(i, j, float(x)) for (i, j), x in np.ndenumerate(matrix) if x] + [
        (99, 99, 1.0)
    ]
    with written_plans() as plans:
        actual = rows(
            find_nearest_neighbours(
                frame(weights, "item int, feature int, weight double"), 11
            )
        )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        (i, j): x for (i, j), x in np.ndenumerate(normalized @ normalized.T) if i != j
    }
    assert len(actual) == len(expected)
    assert {(i, j): x for i, _, j, x in actual} == pytest.approx(expected, rel=1e-12)
    assert not re.search(r"Join \[other#\w+, feature#", "".join(plans))


def test_hot_and_rare_join_keys_match_exactly_once(frame, monkeypatch, as_if_large):
    monkeypatch.setattr(lookups, "_FREQUENT_KEYS", 2)
    words_df = frame([("king",)] * 5 + [("queen",), (None,)], "word string")
    joined_df = lookups.join_with_key_counts(
        words_df, words_df.groupBy("word").count(), "word", "count", "left"
    )
    assert_same_rows(joined_df, [("king", 5)] * 5 + [("queen", 1), (None, None)])
