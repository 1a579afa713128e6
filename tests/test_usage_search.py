"""Test that the blocked similar-word search prunes candidates without changing the results."""

from __future__ import annotations

import numpy as np

from lexitally.learning import embeddings
from lexitally.storage.scratch import materialize
from tests.support import rows


def test_block_batching_and_thresholds_prune_only_candidates_below_threshold(
    spark, frame, monkeypatch
):
    embeddings.add_package_to_worker_path(spark)
    vectors = np.random.default_rng(2).standard_normal((150, 4))
    embedding_rows = [(str(idx), list(vector)) for idx, vector in enumerate(vectors)]
    embeddings_df = materialize(
        frame(embedding_rows, "word string, vector array<double>")
    )

    def collect_candidates(blocks_per_batch, thresholds):
        monkeypatch.setattr(embeddings, "_BLOCKS_PER_STRETCH", blocks_per_batch)
        thresholds = frame(thresholds.items(), "word string, bar double")
        return sorted(
            rows(
                embeddings._generate_block_candidates(
                    embeddings_df, thresholds, 3, range(2), 8, 0
                )
            )
        )

    thresholds = {word: 2.0 for word, _ in embedding_rows[::2]}
    unpruned = collect_candidates(1, {})
    expected = [row for row in unpruned if row[2] >= thresholds.get(row[0], 0)]
    assert collect_candidates(4, thresholds) == expected != unpruned
