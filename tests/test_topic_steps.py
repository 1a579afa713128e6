"""Test the per-document steps of topic model training."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from lexitally.learning import topics
from lexitally.learning.features import build_hashed_vectors
from tests.support import rows


def test_batched_inference_matches_per_document_inference():
    rng = np.random.default_rng(1)
    models = rng.dirichlet(np.ones(40), (2, 3))
    indices = [np.sort(rng.choice(40, size, replace=False)) for size in range(1, 41)]
    docs = pd.DataFrame(
        {"indices": indices, "values": [rng.random(len(x)) for x in indices]}
    )
    expected = np.zeros((2, 3, 41))
    for word_ids, counts in docs.itertuples(index=False):
        word_probs = models[:, :, word_ids]
        mixture = topics._infer_mix(counts, word_probs)
        expected[:, :, word_ids] += (
            mixture.swapaxes(1, 2) * word_probs * counts / (mixture @ word_probs)
        )
        expected[:, :, -1] += np.log(mixture @ word_probs) @ counts
    with patch.object(topics, "_infer_mix", wraps=topics._infer_mix) as infer_spy:
        assert topics._compute_expected_counts(docs, models) == pytest.approx(
            expected.reshape(6, 41), 1e-9
        )
    assert infer_spy.call_count == 1


def test_hashed_vectors_preserve_total_weight_for_any_document_size(frame):
    doc_sizes = {"large": 500, "small": 9, "tiny": 1}
    weights = [
        (doc, f"word{n}", 0.5) for doc, size in doc_sizes.items() for n in range(size)
    ]
    actual = rows(
        build_hashed_vectors(
            frame(weights, "doc string, word string, weight double"), 4
        )
    )
    assert sorted((doc, 2 * sum(values)) for doc, _, values in actual) == list(
        doc_sizes.items()
    )
    assert all(list(indices) == sorted(set(indices)) for _, indices, _ in actual)
