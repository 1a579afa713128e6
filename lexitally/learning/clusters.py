"""K-means clustering of documents by vocabulary.

Several runs share each pass over the data, and the lowest-cost run is kept. Each run uses random
partition initialization. MLlib can only initialize centroids from individual documents, and text
vectors are so far apart that this tends to produce singleton clusters plus one huge cluster.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from lexitally.learning.features import compute_idf, build_sparse_vectors
from lexitally.learning.matrices import sum_batch_matrices
from lexitally.operators.lookups import join_lookup
from lexitally.operators.ordering import number_rows
from lexitally.storage.scratch import materialize

# Pickle the helpers below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _KMeansRun(NamedTuple):
    """State of one k-means run.

    Clusters are defined by the ``assigning`` centroids, or by the initial random assignment if None.
    """

    start: int
    assigning: np.ndarray | None = None
    # The recomputed centroids of those clusters, and the within-cluster sum of squares.
    means: np.ndarray | None = None
    cost: float = np.inf


class _SparseBatch:
    """A batch of L2-normalized sparse rows, stored as flat arrays in coordinate (COO) format."""

    def __init__(self, docs: pd.DataFrame):
        self.splits = np.stack(docs["splits"].array, axis=1)
        self.owners = np.repeat(np.arange(len(docs)), docs["indices"].map(len))
        self.indices = np.hstack(docs["indices"].array)
        values = np.hstack(docs["values"].array)
        self.values = values / np.sqrt(np.bincount(self.owners, values**2))[self.owners]

    def distances(self, means: np.ndarray) -> np.ndarray:
        """Return squared distances, one row per centroid; infinite for an empty cluster's zero mean."""
        dot_products = [
            np.bincount(self.owners, self.values * mean[self.indices]) for mean in means
        ]
        sq_norms = (means**2).sum(axis=1, keepdims=True)
        return np.where(
            sq_norms > 0,
            np.maximum(1 - 2 * np.array(dot_products) + sq_norms, 0),
            np.inf,
        )

    def clusters(self, start: int, means: np.ndarray | None) -> np.ndarray:
        """Return each row's nearest cluster, or its initial random cluster if ``means`` is None."""
        return (
            self.splits[start]
            if means is None
            else self.distances(means).argmin(axis=0)
        )


def _compute_cluster_sums(
    docs: pd.DataFrame, searches: list[_KMeansRun], k: int, words: int
) -> np.ndarray:
    """Return the vector sum, size and reassigned document count per run and updated cluster."""
    batch = _SparseBatch(docs)
    sums = np.zeros((len(searches), k, words + 2))
    for run, run_sums in zip(searches, sums):
        labels = batch.clusters(run.start, run.means)
        np.add.at(run_sums, (labels[batch.owners], batch.indices), batch.values)
        np.add.at(run_sums, (labels, -2), 1)
        np.add.at(
            run_sums, (labels, -1), labels != batch.clusters(run.start, run.assigning)
        )
    return sums.reshape(-1, words + 2)


def _run_kmeans_step(
    vectors: DataFrame, searches: list[_KMeansRun], k: int, words: int
) -> Iterator[tuple[_KMeansRun, float]]:
    """Advance each run by one iteration; yield its state and the fraction of documents reassigned."""
    batch_fn = partial(_compute_cluster_sums, searches=searches, k=k, words=words)
    stacked_sums = sum_batch_matrices(vectors, batch_fn, (len(searches) * k, words + 2))
    for run, run_sums in zip(searches, np.vsplit(stacked_sums, len(searches))):
        sums, sizes, reassigned = np.hsplit(run_sums, [words, words + 1])
        means = sums / np.maximum(sizes, 1)
        cost = sizes.sum() - (sums * means).sum()
        reassign_rate = (
            np.inf if run.means is None else reassigned.sum() / max(sizes.sum(), 1)
        )
        yield _KMeansRun(run.start, run.means, means, cost), reassign_rate


def _assign_clusters(vectors: DataFrame, run: _KMeansRun) -> DataFrame:
    def assign_batch(docs: pd.DataFrame) -> pd.DataFrame:
        batch = _SparseBatch(docs)
        labels = batch.clusters(run.start, run.assigning)
        distances = batch.distances(run.means)[labels, np.arange(len(docs))]
        return docs[["doc"]].assign(cluster_id=labels, distance=distances)

    return vectors.mapInPandas(
        lambda batches: map(assign_batch, batches),
        "doc string, cluster_id int, distance double",
    )


def _build_tf_idf_vectors(
    doc_counts: DataFrame, min_doc_freq_divisor: int
) -> tuple[DataFrame, int]:
    """Return sparse tf-idf vectors and the vocabulary size, after filtering by document frequency."""
    doc_counts = materialize(doc_counts)
    vocabulary = materialize(
        number_rows(compute_idf(doc_counts, min_doc_freq_divisor), ["word"])
    )
    entries = join_lookup(doc_counts, vocabulary, "word")
    index = col("rank") - 1
    value = col("cnt") * col("idf")
    return build_sparse_vectors(entries, "doc", index, value), vocabulary.count()


def cluster_docs(
    doc_counts: DataFrame,
    clusters: int = 12,
    min_doc_freq_divisor: int = 25,
    num_runs: int = 4,
    tolerance: float = 0.01,
    max_steps: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Cluster documents; return ``doc``, ``cluster_id`` and the squared ``distance`` to the centroid.

    Features are L2-normalized tf-idf vectors over the words that occur in at least
    ``1 / min_doc_freq_divisor`` of the documents. This caps the dimensionality at
    ``min_doc_freq_divisor`` times the average document's vocabulary size. Documents with none of
    those words are omitted. A run converges once the fraction of documents closer to another
    cluster's centroid is at most ``tolerance``.
    """
    tf_idf, vocab_size = _build_tf_idf_vectors(doc_counts, min_doc_freq_divisor)
    initial_labels = [
        pmod(xxhash64(lit(seed + i), "doc"), clusters) for i in range(num_runs)
    ]
    vectors = materialize(tf_idf.withColumn("splits", array(*initial_labels)))
    active_runs = [_KMeansRun(i) for i in range(num_runs)]
    converged_runs = []
    for _ in range(max_steps):
        steps = list(
            zip(
                active_runs,
                _run_kmeans_step(vectors, active_runs, clusters, vocab_size),
            )
        )
        converged_runs += [
            run for run, (_, reassign_rate) in steps if reassign_rate <= tolerance
        ]
        active_runs = [
            updated
            for _, (updated, reassign_rate) in steps
            if reassign_rate > tolerance
        ]
        if not active_runs:
            return _assign_clusters(
                vectors, min(converged_runs, key=lambda run: run.cost)
            )
    raise ArithmeticError(f"the clusters did not settle within {max_steps} steps")
