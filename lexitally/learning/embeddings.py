"""Word embeddings trained on co-occurrence counts, and approximate nearest neighbour search.

Each word is represented by its positive pointwise mutual information (PPMI) with its contexts, then
reduced with PCA, which removes much of the noise (Levy and Goldberg, 2014). No context is dropped:
the most frequent get one column each, and the rest are mapped to additional columns by feature
hashing. Tasks do the linear algebra on their own rows; only one square matrix of that fixed width
is ever collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    ln,
    xxhash64,
)

from lexitally.learning.features import hashed_index, build_sparse_vectors
from lexitally.learning.matrices import sum_batch_matrices
from lexitally.operators.counts import total_count
from lexitally.operators.ordering import top_k_rows, number_rows
from lexitally.operators.ranking import top_k
from lexitally.session import add_package_to_worker_path
from lexitally.storage.scratch import (
    compute_in_bounded_tasks,
    materialize,
    estimate_task_count,
)

logger = logging.getLogger(__name__)

Batches = Iterator[pd.DataFrame]

_SIGNATURE_BITS = 48
_NUM_PROBE_WORDS = 200
_BLOCKS_PER_STRETCH = 16
_CANDIDATES_SCHEMA = "word string, neighbour string, similarity double"


def _build_context_profiles(pairs: DataFrame, contexts: int, pools: int) -> DataFrame:
    """Build a sparse PPMI vector (``indices``, ``values``) of width ``contexts + pools`` per word."""
    pairs = materialize(pairs)
    totals = materialize(pairs.groupBy("word").agg(F.sum("pair_cnt").alias("cnt")))
    top_contexts = broadcast(
        top_k(totals, contexts).selectExpr("word AS partner", "rank")
    )
    column_index = coalesce(col("rank") - 1, contexts + hashed_index("partner", pools))
    cells = pairs.join(top_contexts, "partner", "left").groupBy(
        "word", column_index.alias("column")
    )
    cells = materialize(
        compute_in_bounded_tasks(cells.agg(F.sum("pair_cnt").alias("pair_cnt")))
    )
    context_probs = cells.groupBy("column").agg(
        (F.sum("pair_cnt") / total_count(totals)).alias("share")
    )
    pmi = ln(col("pair_cnt") / (col("cnt") * col("share")))
    # A word has at most one cell per column, so compute its total in the shuffle that groups them.
    word_total = F.sum("pair_cnt").over(Window.partitionBy("word"))
    entries = cells.withColumn("cnt", word_total).join(
        broadcast(materialize(context_probs)), "column"
    )
    profiles = build_sparse_vectors(
        entries, "word", col("column"), greatest(pmi, lit(0))
    )
    return compute_in_bounded_tasks(profiles)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _to_dense_matrix(profiles: pd.DataFrame, contexts: int) -> np.ndarray:
    matrix = np.zeros((len(profiles), contexts))
    row_indices = np.repeat(np.arange(len(profiles)), profiles["indices"].map(len))
    matrix[row_indices, np.hstack(profiles["indices"].array)] = np.hstack(
        profiles["values"].array
    )
    return _normalize_rows(matrix)


def _compute_moments(profiles: pd.DataFrame, contexts: int) -> np.ndarray:
    """Compute the Gram matrix. An extra column of ones adds the column sums and the row count."""
    augmented = np.column_stack(
        [_to_dense_matrix(profiles, contexts), np.ones(len(profiles))]
    )
    return augmented.T @ augmented


def _compute_principal_axes(
    profiles: DataFrame, contexts: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of the profiles and a matrix with their top principal axes as columns."""
    shape = (contexts + 1, contexts + 1)
    moments = sum_batch_matrices(
        profiles, partial(_compute_moments, contexts=contexts), shape
    )
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    _, axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    axes = axes[:, -dimensions:]
    # Eigenvector signs are arbitrary; normalize them so they do not depend on rounding in the sums.
    return mean, axes * np.where((axes**3).sum(axis=0) < 0, -1, 1)


def _project_profiles(batches: Batches, mean: np.ndarray, axes: np.ndarray) -> Batches:
    for profiles in batches:
        vectors = _normalize_rows((_to_dense_matrix(profiles, len(mean)) - mean) @ axes)
        yield pd.DataFrame({"word": profiles["word"], "vector": list(vectors)})


def train_word_embeddings(
    pairs: DataFrame, dimensions: int = 32, contexts: int = 1_000, pools: int = 200
) -> DataFrame:
    """Return an L2-normalized embedding ``vector`` for every ``word`` that has a context.

    ``pairs`` holds co-occurrence counts in both directions. The ``contexts`` most frequent contexts
    get one column each, and the rest are hashed into ``pools`` buckets.
    """
    add_package_to_worker_path(pairs.sparkSession)
    profiles = materialize(_build_context_profiles(pairs, contexts, pools))
    mean, axes = _compute_principal_axes(profiles, contexts + pools, dimensions)
    project = partial(_project_profiles, mean=mean, axes=axes)
    return profiles.mapInPandas(project, "word string, vector array<double>")


def _compute_lsh_signatures(batches: Batches, orderings: range, seed: int) -> Batches:
    for batch in batches:
        vectors = np.stack(batch["vector"].array)
        for ordering in orderings:
            rng = np.random.default_rng([seed, ordering])
            hyperplanes = rng.standard_normal((vectors.shape[1], _SIGNATURE_BITS))
            signatures = (vectors @ hyperplanes > 0) @ (1 << np.arange(_SIGNATURE_BITS))
            yield batch[["word"]].assign(ordering=ordering, signature=signatures)


def _find_nearest_in_block(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return up to ``k + 1`` nearest ``candidates`` for each query word, excluding self-matches."""
    similarities = (
        np.stack(queries["vector"].array) @ np.stack(candidates["vector"].array).T
    )
    # Round off floating-point noise so that equal vectors tie and ties break deterministically.
    similarities = similarities.round(9)
    top_indices = np.argpartition(-similarities, min(k, len(candidates) - 1))[
        :, : k + 1
    ]
    matches = pd.DataFrame(
        {
            "word": queries["word"].to_numpy().repeat(top_indices.shape[1]),
            "neighbour": candidates["word"].to_numpy()[top_indices].ravel(),
            "similarity": np.take_along_axis(similarities, top_indices, axis=1).ravel(),
        }
    )
    return matches[
        (matches["word"] != matches["neighbour"]) & (matches["similarity"] > 0)
    ]


def _generate_block_candidates(
    embeddings: DataFrame,
    thresholds: DataFrame,
    k: int,
    orderings: range,
    block_size: int,
    seed: int,
) -> DataFrame:
    """Compare each block of each ordering with itself and the nearer half of each adjacent block.

    Consecutive blocks are shuffled as one segment (``stretch``), so only vectors at segment
    boundaries are duplicated. Candidates below their word's threshold (``bar``), the ``k``-th best
    similarity found so far, are pruned.
    """
    segment_size = block_size * _BLOCKS_PER_STRETCH

    def search_block(segment: pd.DataFrame, block: int) -> pd.DataFrame:
        block_offset = segment["place"] / block_size - block
        queries = segment[block_offset.between(0, 1, "left")]
        matches = _find_nearest_in_block(
            queries, segment[block_offset.between(-0.5, 1.5, "left")], k
        )
        return matches[
            matches["similarity"]
            >= matches["word"].map(queries.groupby("word")["bar"].min())
        ]

    def search_segment(segment: pd.DataFrame) -> pd.DataFrame:
        segment = segment.sort_values("place")
        core_positions = segment["place"][
            segment["place"] // segment_size == segment["stretch"]
        ]
        matches = [
            search_block(segment, block)
            for block in (core_positions // block_size).unique()
        ]
        return pd.concat(matches) if matches else pd.DataFrame()

    signature_fn = partial(_compute_lsh_signatures, orderings=orderings, seed=seed)
    signatures = embeddings.mapInPandas(
        signature_fn, "word string, ordering int, signature bigint"
    )
    positions = number_rows(
        materialize(signatures), ["signature", "word"], ["ordering"], "place"
    )
    segment_ids = (
        floor((col("place") + shift * block_size) / segment_size)
        for shift in (-0.5, 0.5)
    )
    with_thresholds = embeddings.join(thresholds.hint("merge"), "word", "left").fillna(
        {"bar": 0}
    )
    return (
        positions.join(with_thresholds.hint("merge"), "word")
        .withColumn("stretch", explode(array_distinct(array(*segment_ids))))
        .repartition(
            len(orderings) * estimate_task_count(embeddings), "ordering", "stretch"
        )
        .groupBy("ordering", "stretch")
        .applyInPandas(search_segment, _CANDIDATES_SCHEMA)
    )


def _select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    # Each word has few candidates, so one shuffle by word serves both deduplication and ranking.
    by_pair = candidates.repartition("word").groupBy("word", "neighbour")
    deduplicated = by_pair.agg(F.max("similarity").alias("similarity"))
    return materialize(
        top_k_rows(deduplicated, [desc("similarity"), "neighbour"], k, ["word"])
    )


def _compute_probe_ground_truth(embeddings: DataFrame, k: int) -> DataFrame:
    """Return the ``cnt`` and ``least`` similarity of the exact neighbours of a fixed-size sample."""
    probes = (
        embeddings.orderBy(xxhash64("word"))
        .limit(_NUM_PROBE_WORDS)
        .toArrow()
        .to_pandas()
    )

    def search_exact(batches: Batches) -> Batches:
        return (_find_nearest_in_block(probes, batch, k) for batch in batches)

    exact = _select_top_candidates(
        embeddings.mapInPandas(search_exact, _CANDIDATES_SCHEMA), k
    ).groupBy("word")
    return exact.agg(count("*").alias("cnt"), F.min("similarity").alias("least"))


def find_nearest_words(
    embeddings: DataFrame,
    k: int = 5,
    orderings: int = 8,
    block_size: int = 1_024,
    min_recall: float = 0.9,
    max_passes: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return ``word``, ``rank``, ``neighbour`` and positive cosine ``similarity``, up to ``k`` per word.

    Sorting by random-hyperplane LSH signature places similar vectors close together (Charikar,
    2002). Each word is compared within overlapping blocks of that order, which are defined by row
    number and so do not depend on partitioning. Each pass tries several random ``orderings``, at a
    cost linear in the vocabulary size. Passes repeat until recall, measured against an exact search
    for a sample of probe words, reaches ``min_recall``; a warning is logged if it is still lower
    after ``max_passes``.
    """
    add_package_to_worker_path(embeddings.sparkSession)
    embeddings = materialize(embeddings)
    ground_truth = materialize(_compute_probe_ground_truth(embeddings, k))
    expected_hits = total_count(ground_truth)
    neighbours = embeddings.sparkSession.createDataFrame([], _CANDIDATES_SCHEMA)
    thresholds = neighbours.selectExpr("word", "similarity AS bar")
    for offset in range(0, max_passes * orderings, orderings):
        ordering_ids = range(offset, offset + orderings)
        candidates = _generate_block_candidates(
            embeddings, thresholds, k, ordering_ids, block_size, seed
        )
        neighbours = _select_top_candidates(
            neighbours.drop("rank").unionByName(candidates), k
        )
        thresholds = neighbours.where(col("rank") == k).selectExpr(
            "word", "similarity AS bar"
        )
        hits = (
            neighbours.join(broadcast(ground_truth), "word")
            .where("similarity > least - 1e-8")
            .count()
        )
        logger.info(
            "%d orderings found %d of %d true neighbours",
            offset + orderings,
            hits,
            expected_hits,
        )
        if hits >= min_recall * expected_hits:
            break
    else:
        logger.warning(
            "recall stayed below %.2f; allow more passes or larger blocks", min_recall
        )
    return neighbours.select("word", "rank", "neighbour", "similarity")
