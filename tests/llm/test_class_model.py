"""Tests of exchange clustering and the class bigram model against reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from lexitally.llm import exchange
from lexitally.llm.class_model import ClassModelOptions, score_texts, train_class_model
from lexitally.llm.exchange import (
    best_classes,
    count_class_pairs,
    run_exchange_clustering,
)
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_row_counts,
    make_doc_rows,
    generate_text,
    split_words,
)

END_TOKEN = " "
OPTIONS = ClassModelOptions(classes=6, single_words=12, ending_groups=7, max_sweeps=20)
WORD_CLASSES = [
    ("the", "a", "one"),
    ("cat", "dog", "hen", "fox"),
    ("runs", "eats", "naps"),
]


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(count) for words in WORD_CLASSES)


def compute_log_likelihood(bigram_counts, classes, n_classes):
    joint = count_class_pairs(bigram_counts, classes, n_classes)
    nonzero_counts = joint[joint > 0]
    marginals = joint.sum(axis=1)[joint.any(axis=1)]
    return nonzero_counts @ np.log(nonzero_counts) - 2 * marginals @ np.log(marginals)


@pytest.mark.parametrize("seed", range(5))
def test_exchange_clustering_reaches_local_optimum(seed):
    sequence = np.random.default_rng(seed).zipf(1.5, 400) % 12
    bigram_counts = np.zeros((12, 12))
    np.add.at(bigram_counts, (sequence, np.roll(sequence, 1)), 1)
    classes = run_exchange_clustering(bigram_counts, 4, max_sweeps=50)
    assert (classes == 0).tolist() == [True] + [False] * 11
    for unit in range(1, 12):
        for target in range(1, 4):
            candidate = np.where(np.arange(12) == unit, target, classes)
            assert (
                compute_log_likelihood(bigram_counts, candidate, 4)
                <= compute_log_likelihood(bigram_counts, classes, 4) + 1e-6
            )


@pytest.mark.parametrize("seed", range(5))
def test_best_classes_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    sequence = rng.zipf(1.3, 300) % 40
    classes = np.append(0, rng.integers(1, 5, 39))
    bigram_counts = np.zeros((40, 40))
    np.add.at(bigram_counts, (sequence, np.roll(sequence, 1)), 1)
    self_loops = bigram_counts.diagonal()
    one_hot = np.eye(5)[classes]
    off_diagonal = bigram_counts - np.diag(self_loops)
    joint = count_class_pairs(bigram_counts, classes, 5)
    best = best_classes(
        joint, classes, off_diagonal @ one_hot, off_diagonal.T @ one_hot, self_loops
    )
    for unit in range(1, 40):
        candidates = (
            np.where(np.arange(40) == unit, target, classes) for target in range(5)
        )
        scores = [
            compute_log_likelihood(bigram_counts, candidate, 5)
            for candidate in candidates
        ]
        assert scores[best[unit]] == pytest.approx(max(scores[1:]), abs=1e-6)


def test_n_log_n_call_count_is_independent_of_class_count():
    def count_n_log_n_calls(n_classes):
        rng = np.random.default_rng(0)
        bigram_counts = rng.poisson(0.5, (90, 90)) * (1 - np.eye(90))
        classes = np.arange(90) % n_classes
        one_hot = np.eye(n_classes)[classes]
        joint = count_class_pairs(bigram_counts, classes, n_classes)
        with patch.object(exchange, "_n_log_n", wraps=exchange._n_log_n) as n_log_n_spy:
            best_classes(
                joint,
                classes,
                bigram_counts @ one_hot,
                bigram_counts.T @ one_hot,
                np.zeros(90),
            )
        return n_log_n_spy.call_count

    assert count_n_log_n_calls(32) == count_n_log_n_calls(4)


def test_rare_words_with_same_suffix_are_clustered_individually(frame):
    nouns = [*(f"noun{n}er" for n in range(1_400)), "long" * 20 + "er"]
    verbs = [f"verb{n}er" for n in range(1_400)]
    extra_nouns = [f"young{n}er" for n in range(100)]
    texts = [
        *(f"the {noun}" for noun in nouns + extra_nouns),
        *(f"to {verb} it" for verb in verbs),
    ]
    model = train_class_model(frame(make_doc_rows(texts), DOCS_SCHEMA))
    classes = dict(
        collect_row_counts(model.word_classes(), "word", "word_class").keys()
    )
    assert {classes[noun] for noun in nouns + extra_nouns}.isdisjoint(
        classes[verb] for verb in verbs
    )


def test_trained_word_classes_are_locally_optimal(frame):
    texts = [
        generate_text(n, 60, 40) + " echo echo " + generate_sentences(n, 5)
        for n in range(3)
    ]
    model = train_class_model(frame(make_doc_rows(texts), DOCS_SCHEMA), OPTIONS)
    class_by_word = {
        END_TOKEN: 0,
        **dict(collect_row_counts(model.word_classes(), "word", "word_class").keys()),
    }
    words = list(class_by_word)
    classes = np.array(list(class_by_word.values()))
    bigram_counts = np.zeros((len(words), len(words)))
    for text in texts:
        for left, right in pairwise([END_TOKEN, *tokenize(text)]):
            bigram_counts[words.index(left), words.index(right)] += 1
    assert (
        count_class_pairs(bigram_counts, classes, OPTIONS.classes) == model.class_pairs
    ).all()
    trained_log_likelihood = compute_log_likelihood(
        bigram_counts, classes, OPTIONS.classes
    )
    for word_id in range(1, len(words)):
        for target in range(1, OPTIONS.classes):
            candidate = np.where(np.arange(len(words)) == word_id, target, classes)
            assert (
                compute_log_likelihood(bigram_counts, candidate, OPTIONS.classes)
                <= trained_log_likelihood + 1e-6
            )


def test_recovers_word_classes_and_predicts_held_out_text(frame):
    docs_df = frame(
        make_doc_rows(generate_sentences(seed, 30) for seed in range(20)), DOCS_SCHEMA
    )
    model = train_class_model(
        docs_df, ClassModelOptions(classes=4, ending_groups=3, max_sweeps=20)
    )
    classes = dict(
        collect_row_counts(model.word_classes(), "word", "word_class").keys()
    )
    assert sorted(len({classes[word] for word in words}) for words in WORD_CLASSES) == [
        1,
        1,
        1,
    ]
    assert len(set(classes.values())) == 3

    fluent_text = generate_sentences(99, 30)
    held_out_df = frame(
        make_doc_rows([fluent_text, " ".join(reversed(fluent_text.split()))]),
        DOCS_SCHEMA,
    )
    fluent_row, reversed_row = (
        score_texts(held_out_df, model).orderBy("doc_id").collect()
    )
    assert fluent_row.score > fluent_row.base_score > reversed_row.score
    assert fluent_row.perplexity < 4 < 100 < reversed_row.perplexity


def tokenize(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


@pytest.mark.parametrize("common_words", [0, 5, 10_000])
def test_scores_match_reference_implementation(frame, as_if_large, common_words):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(n, 60, 40) + " " + generate_sentences(n, 5)
            for n in [1, 2, 3, 3]
        ),
    ]
    model = train_class_model(frame(make_doc_rows(train_texts), DOCS_SCHEMA), OPTIONS)

    classes = {
        END_TOKEN: 0,
        **dict(collect_row_counts(model.word_classes(), "word", "word_class").keys()),
    }
    units = {
        word: model.units.of(pa.array([word]))[0]
        for word in classes
        if word != END_TOKEN
    }

    def get_unit_class_probs(unit):
        class_counts = Counter(classes[word] for word in units if units[word] == unit)
        class_counts = class_counts or Counter(
            [model.ending_shares[unit - len(model.units)].argmax()]
        )
        return {
            class_id: count / class_counts.total()
            for class_id, count in class_counts.items()
        }

    def get_class_probs(token):
        if token in classes:
            return {classes[token]: 1}
        return get_unit_class_probs(model.units.of(pa.array([token]))[0])

    token_counts = Counter(token for text in train_texts for token in tokenize(text))
    class_sequences = [[0, *map(classes.get, tokenize(text))] for text in train_texts]
    transition_counts = Counter(
        bigram for sequence in class_sequences for bigram in pairwise(sequence)
    )
    class_totals = Counter(
        class_id for sequence in class_sequences for class_id in sequence[1:]
    )
    class_vocab_sizes = Counter(classes[token] for token in token_counts)
    for unit in range(len(model.units))[-OPTIONS.ending_groups :]:
        class_vocab_sizes.update(get_unit_class_probs(unit))

    def compute_joint_prob(prev_class, class_id, token):
        emission = (token_counts[token] + 0.5) / (
            class_totals[class_id] + 0.5 * class_vocab_sizes[class_id]
        )
        return (
            (transition_counts[prev_class, class_id] + 0.5)
            / (class_totals[prev_class] + 0.5 * len(class_vocab_sizes))
            * emission
        )

    def compute_bigram_prob(prev_token, token):
        class_pairs = product(
            get_class_probs(prev_token).items(), get_class_probs(token).items()
        )
        return sum(
            a * b * compute_joint_prob(prev_class, class_id, token)
            for (prev_class, a), (class_id, b) in class_pairs
        )

    texts = [*train_texts, "Never SEEN before", generate_text(9, 200, 80)]
    scored_rows = score_texts(
        frame(make_doc_rows(texts), DOCS_SCHEMA), model, common_words
    ).collect()
    assert len(scored_rows) == len(texts)
    assert (model.n_tokens, model.n_distinct) == (
        token_counts.total(),
        len(token_counts),
    )
    for row in scored_rows:
        tokens = tokenize(texts[row.doc_id])
        unigram_probs = [
            (token_counts[token] + 1) / (token_counts.total() + len(token_counts) + 1)
            for token in tokens
        ]
        bigram_probs = [
            compute_bigram_prob(a, b) for a, b in pairwise([END_TOKEN, *tokens])
        ]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(x in token_counts for x in tokens),
        )
        assert row.base_score == pytest.approx(sum(map(math.log10, unigram_probs)))
        assert row.score == pytest.approx(sum(map(math.log10, bigram_probs)))


def test_very_long_text_is_not_truncated(frame):
    docs_df = frame([(1, generate_sentences(1, 400_000))], DOCS_SCHEMA)
    model = train_class_model(docs_df, OPTIONS)
    assert collect_row_counts(score_texts(docs_df, model), "n_tokens", "n_known") == {
        (1_200_001, 1_200_001): 1
    }
    assert model.n_tokens == 1_200_001


def test_model_trained_on_empty_input_scores_text(frame):
    model = train_class_model(frame([], DOCS_SCHEMA), OPTIONS)
    (row,) = score_texts(frame([(1, "two words")], DOCS_SCHEMA), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert -10 < row.score < 0
