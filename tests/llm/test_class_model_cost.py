"""Tests for the cost and exactness of the class model's sweeps and lookups."""

from __future__ import annotations

import pickle
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from lexitally.llm import exchange, word_graph
from lexitally.llm.class_model import ClassModelOptions, score_texts, train_class_model
from lexitally.llm.exchange import best_classes, count_class_pairs
from tests.llm.texts import DOCS_SCHEMA, make_doc_rows, generate_text
from tests.support import get_physical_plan

N_WORDS, N_FREQUENT, N_CLASSES = 600, 5, 8


@pytest.fixture(scope="module")
def shard():
    """Return a shard's messages, bigram counts and classes. Word ``n`` has key ``n - N_WORDS``."""
    rng = np.random.default_rng(0)
    word_ids = np.append(np.arange(N_WORDS), rng.zipf(1.2, 60_000) % N_WORDS)
    sequence = np.pad(rng.permutation(word_ids), 1)
    classes = np.append(0, rng.integers(1, N_CLASSES, N_WORDS - 1)).astype(np.uint8)
    bigram_counts = np.zeros((N_WORDS, N_WORDS))
    np.add.at(bigram_counts, (sequence[:-1], sequence[1:]), 2)

    sequences = [
        (
            np.where(sequence < N_FREQUENT, sequence, sequence - N_WORDS),
            classes[sequence],
        )
    ]
    (neighbour_counts,) = word_graph._count_neighbours(sequences, iter, N_FREQUENT, 1)
    duplicated_messages = list(
        word_graph._deserialize_messages(2 * [pa.record_batch(neighbour_counts)])
    )
    graph = list(word_graph._merge_pair_counts(0, duplicated_messages, N_FREQUENT, 1))
    return [*graph, *word_graph._build_routes(0, graph)], bigram_counts, classes


@pytest.mark.parametrize(("divisor", "remainder"), [(1, 0), (2, 1), (4, 2)])
def test_reassignment_evaluates_only_active_words(
    shard, monkeypatch, divisor, remainder
):
    messages, bigram_counts, classes = shard
    joint = count_class_pairs(bigram_counts, classes, N_CLASSES)
    one_hot = np.eye(N_CLASSES)[classes]
    off_diagonal = bigram_counts - np.diag(bigram_counts.diagonal())
    best = best_classes(
        joint,
        classes,
        off_diagonal @ one_hot,
        off_diagonal.T @ one_hot,
        bigram_counts.diagonal(),
    )
    is_active = np.arange(-N_WORDS, 0) % divisor == remainder

    monkeypatch.setattr(word_graph, "_WORDS_PER_STEP", 100)
    with patch.object(
        word_graph, "best_classes", wraps=best_classes
    ) as best_classes_spy:
        classes_message, _ = word_graph._reassign_words(
            0, messages, classes[:N_FREQUENT], joint, (divisor, remainder)
        )
    assert (
        classes_message.content[0].tolist()
        == np.where(is_active, best, classes)[N_FREQUENT:].tolist()
    )
    assert (
        sum(len(call.args[1]) for call in best_classes_spy.mock_calls)
        == is_active[N_FREQUENT:].sum()
    )


def test_serialized_pairs_use_under_two_bytes_per_neighbour(shard):
    messages, bigram_counts, _ = shard
    n_neighbours = np.count_nonzero(bigram_counts[N_FREQUENT:]) + np.count_nonzero(
        bigram_counts[:, N_FREQUENT:]
    )
    assert (
        len(pickle.dumps(word_graph._get_payloads(messages, "pairs")))
        < 2 * n_neighbours
    )


def test_singleton_words_need_few_log_evaluations():
    classes, right_classes, left_classes = np.random.default_rng(0).integers(
        1, 32, (3, 10_000)
    )
    joint = np.full((32, 32), 1_000.0)
    one_hot = np.eye(32)
    with patch.object(exchange, "_n_log_n", wraps=exchange._n_log_n) as n_log_n_spy:
        best_classes(
            joint,
            classes,
            one_hot[right_classes],
            one_hot[left_classes],
            np.zeros(len(classes)),
        )
    assert sum(np.size(call.args[0]) for call in n_log_n_spy.mock_calls) < 10 * len(
        classes
    )


def test_rare_words_are_aggregated_after_repartitioning_by_row(frame, as_if_large):
    docs_df = frame(
        make_doc_rows(generate_text(n, 30, 20) for n in range(3)), DOCS_SCHEMA
    )
    model = train_class_model(docs_df, ClassModelOptions(classes=3, ending_groups=2))
    plan = get_physical_plan(score_texts(docs_df, model, common_words=0))
    upstream_plan = plan.partition("partial_collect_list")[2]
    assert upstream_plan.partition("Exchange ")[2].startswith("hashpartitioning(row")
