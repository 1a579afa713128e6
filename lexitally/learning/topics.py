"""Topic modelling with latent Dirichlet allocation (LDA), fitted by expectation-maximisation (EM).

In each iteration, every task infers the topic mixtures of its documents and sums the expected
counts per topic and feature. Only that fixed-size matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    posexplode,
    sort_array,
    struct,
)

from lexitally.learning.features import (
    hashed_index,
    build_hashed_vectors,
    reliability_weight,
)
from lexitally.learning.matrices import sum_batch_matrices
from lexitally.operators.counts import doc_frequencies, count_docs
from lexitally.operators.lookups import join_with_key_counts, join_lookup
from lexitally.operators.ordering import top_k_rows
from lexitally.session import add_package_to_worker_path
from lexitally.storage.scratch import materialize

# Dirichlet prior pseudo-counts for the document-topic and topic-feature distributions.
_DOC_TOPIC_PRIOR = 0.1
_TOPIC_FEATURE_PRIOR = 1e-3
_INFERENCE_STEPS = 12

# Documents are processed in groups small enough for their probabilities to fit in the CPU cache.
_ENTRIES_PER_GROUP = 2_048

_WORDS_SCHEMA = "topic_id int, rank int, word string, weight double"
_DOC_TOPICS_SCHEMA = "doc string, topic_id int, share double"


class Topics(NamedTuple):
    """Top ``words`` per topic with their probabilities, and topic proportions per document."""

    words: DataFrame
    mixes: DataFrame

    def labelled_mixes(self) -> DataFrame:
        """Return the topic mixtures with each topic's ``leading_words`` joined in rank order."""
        ranked_words = sort_array(collect_list(struct("rank", "word")))["word"]
        label = array_join(ranked_words, " ").alias("leading_words")
        labels = self.words.groupBy("topic_id").agg(label)
        labelled = self.mixes.join(broadcast(labels), "topic_id")
        return labelled.select("doc", "topic_id", "share", "leading_words")


def _infer_mix(counts: np.ndarray, probable: np.ndarray) -> np.ndarray:
    """Infer each document's ``mixture[..., 1, topic]`` from ``probable[..., topic, feature]``.

    ``probable`` holds the topic-feature probabilities for the document's own features only.
    """
    mixture = np.ones((*probable.shape[:-2], 1, probable.shape[-2]))
    for _ in range(_INFERENCE_STEPS):
        mixture = (
            mixture * (counts / (mixture @ probable) @ probable.swapaxes(-2, -1))
            + _DOC_TOPIC_PRIOR
        )
    return mixture / mixture.sum(axis=-1, keepdims=True)


def _group_docs_by_length(
    docs: pd.DataFrame,
) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Yield the documents' indices and counts in groups of similar length, longest first."""
    rows = sorted(
        zip(docs["indices"], docs["values"], strict=True), key=lambda row: -len(row[0])
    )
    start = 0
    while start < len(rows):
        stop = start + max(1, _ENTRIES_PER_GROUP // max(len(rows[start][0]), 1))
        yield rows[start:stop]
        start = stop


def _compute_expected_counts(docs: pd.DataFrame, models: np.ndarray) -> np.ndarray:
    """Run the E-step and return one row per model and topic.

    Each row holds the expected count of every feature, followed by the model's log-likelihood.
    """
    feature_probs = np.ascontiguousarray(models.transpose(2, 0, 1))
    sums = np.zeros((len(feature_probs) + 1, *models.shape[:2]))
    for group in _group_docs_by_length(docs):
        # Pad shorter documents with zero counts, which do not affect any sum.
        feature_ids = np.zeros((len(group), len(group[0][0])), np.intp)
        counts = np.zeros((len(group), 1, 1, feature_ids.shape[1]))
        for row, (indices, values) in enumerate(group):
            feature_ids[row, : len(indices)], counts[row, ..., : len(indices)] = (
                indices,
                values,
            )
        probs = np.ascontiguousarray(
            feature_probs.take(feature_ids, axis=0).transpose(0, 2, 3, 1)
        )
        mixtures = _infer_mix(counts, probs)
        likelihoods = mixtures @ probs
        # Lay the mixtures out block-diagonally so that one matrix product covers all models.
        block_diag = (mixtures * np.eye(len(models))[:, :, None]).reshape(
            len(group), len(models), -1
        )
        contributions = (counts / likelihoods)[:, :, 0].swapaxes(1, 2) @ block_diag
        for (indices, _), contribution in zip(group, contributions, strict=True):
            sums[indices] += contribution[: len(indices)].reshape(-1, *models.shape[:2])
        sums[-1] += (np.log(likelihoods) * counts).sum(axis=(0, 3))
    sums[:-1] *= feature_probs
    return sums.reshape(len(sums), -1).T


def _fit_best_model(
    docs: DataFrame, shape: tuple[int, int, int], max_iter: int, seed: int
) -> np.ndarray:
    """Fit several models at once and return the highest-likelihood one as ``[topic, feature]``."""
    models = np.random.default_rng(seed).dirichlet(np.full(shape[2], 10), shape[:2])
    for _ in range(max_iter):
        e_step = partial(_compute_expected_counts, models=models)
        sums = sum_batch_matrices(docs, e_step, (shape[0] * shape[1], shape[2] + 1))
        models = sums[:, :-1].reshape(shape) + _TOPIC_FEATURE_PRIOR
        models /= models.sum(axis=2, keepdims=True)
    return models[sums[:: shape[1], -1].argmax()]


def _infer_doc_topics(
    batches: Iterator[pd.DataFrame], model: np.ndarray
) -> Iterator[pd.DataFrame]:
    for docs in batches:
        rows = zip(docs["indices"], docs["values"], strict=True)
        mixtures = [
            _infer_mix(counts, model[:, indices][None]).ravel()
            for indices, counts in rows
        ]
        yield pd.DataFrame({"doc": docs["doc"], "mix": mixtures})


def _get_top_topic_words(
    weights: DataFrame, probable: np.ndarray, num_words: int
) -> DataFrame:
    """Return each topic's top words, ranked by probability times log lift over the topic average.

    Words that hash to the same feature split its probability in proportion to their corpus weight.
    """
    lift = np.log(probable / probable.mean(axis=1, keepdims=True))
    columns = {
        "index": range(len(probable)),
        "probable": list(probable),
        "lift": list(lift),
    }
    features = weights.sparkSession.createDataFrame(pa.table(columns))
    words = weights.groupBy("word").agg(F.sum("weight").alias("own"))
    words = materialize(words.withColumn("index", hashed_index("word", len(probable))))
    feature_stats = (
        words.groupBy("index").agg(F.sum("own").alias("shared")).join(features, "index")
    )
    scored = (
        join_lookup(words, feature_stats, "index")
        .select("*", posexplode("probable").alias("topic_id", "probability"))
        .withColumn("weight", col("probability") * col("own") / col("shared"))
        .selectExpr("topic_id", "word", "weight", "weight * lift[topic_id] AS score")
    )
    ranked = top_k_rows(scored, [desc("score"), "word"], num_words, ["topic_id"])
    return ranked.select("topic_id", col("rank").cast("int"), "word", "weight")


def train_topic_model(
    doc_counts: DataFrame,
    topics: int = 12,
    num_top_words: int = 10,
    features: int = 1 << 14,
    max_iter: int = 20,
    num_inits: int = 3,
    seed: int = 0,
) -> Topics:
    """Fit an LDA model with ``topics`` topics and infer each non-empty document's topic mixture.

    Words are hashed into ``features`` buckets, which fixes the model size, and each of the
    ``max_iter`` iterations is a full pass over the corpus. Words with a very high or very low
    document frequency say little about a topic, so their counts are down-weighted, though never to
    zero. The best of ``num_inits`` random initializations is kept.
    """
    spark = doc_counts.sparkSession
    doc_counts = materialize(doc_counts)
    if not (num_docs := count_docs(doc_counts)):
        return Topics(
            *(
                spark.createDataFrame([], ddl)
                for ddl in (_WORDS_SCHEMA, _DOC_TOPICS_SCHEMA)
            )
        )
    weight = (
        col("cnt")
        * reliability_weight(num_docs)
        * (1 - col("doc_cnt") / (num_docs + 1))
    )
    with_doc_freq = join_with_key_counts(
        doc_counts, doc_frequencies(doc_counts), "word", "doc_cnt"
    )
    weights = materialize(with_doc_freq.select("doc", "word", weight.alias("weight")))
    add_package_to_worker_path(spark)
    vectors = materialize(build_hashed_vectors(weights, features))
    model = _fit_best_model(vectors, (num_inits, topics, features), max_iter, seed)
    mixtures = vectors.mapInPandas(
        partial(_infer_doc_topics, model=model), "doc string, mix array<double>"
    )
    doc_topics = mixtures.select("doc", posexplode("mix").alias("topic_id", "share"))
    return Topics(_get_top_topic_words(weights, model.T, num_top_words), doc_topics)
