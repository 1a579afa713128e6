"""Tests for suffix automata and substring deduplication, checked against brute-force n-gram counts."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexitally.llm.automaton import SuffixAutomaton
from lexitally.llm.reference_shards import build_reference
from lexitally.llm.substrings import SubstringOptions, remove_repeated_passages
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    find_duplicate_positions,
    make_doc_rows,
    generate_text,
    get_ngrams,
    split_words,
)

WORDS = st.lists(st.sampled_from("ab"), max_size=14)
PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "broadcast_words", [10**6, -1], ids=["broadcast", "routed"]
)


@given(st.lists(st.tuples(WORDS, st.integers(1, 2)), max_size=4), WORDS)
def test_matching_statistics_match_brute_force(passages, text):
    def count_occurrences(ngram):
        return sum(
            n * get_ngrams(words, len(ngram)).count(tuple(ngram))
            for words, n in passages
        )

    expected = [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(text[start:end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert SuffixAutomaton(passages).matching_statistics(text) == expected


def assert_matches_brute_force(frame, rows, options):
    ngram_size = options.min_words
    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text), ngram_size)
    )
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        removed_positions = find_duplicate_positions(words, ngram_size, ngram_counts)
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), kept_text] += 1
    result_df = remove_repeated_passages(frame(rows, DOCS_SCHEMA), options)
    assert (
        collect_row_counts(result_df, "doc_id", "n_words", "n_removed", "kept_text")
        == expected
    )


@PARAMETRIZE_JOIN_STRATEGY
def test_removes_injected_duplicate_passages(frame, as_if_large, broadcast_words):
    at_threshold = generate_text(1, 35)
    below_threshold = generate_text(2, 34)
    boilerplate = generate_text(3, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        f"a {at_threshold} b {below_threshold} c",
        f"d {below_threshold} e\n" + at_threshold.replace(" ", " \t"),
        at_threshold.upper(),
        f"{generate_text(4, 40)} within {generate_text(4, 40)}",
        "ha " * 35,
        "ho " * 36,
        "tick tock " * 18 + "tick",
        *(
            f"{generate_text(n, n % 50)} {boilerplate} {generate_text(-n - 500, n % 7)}"
            for n in range(100, 200)
        ),
    ]
    rows = [
        *make_doc_rows(texts),
        *[(900, generate_text(5, 50))] * 2,
        *[(None, below_threshold)] * 2,
    ]
    rows += [(900, generate_text(6, 50)), (None, generate_text(7, 50))]
    assert_matches_brute_force(
        frame, rows, SubstringOptions(broadcast_words=broadcast_words)
    )


@PARAMETRIZE_JOIN_STRATEGY
@pytest.mark.parametrize("crowd", [1, 12])
def test_removes_dense_random_repeats(frame, broadcast_words, crowd):
    rows = make_doc_rows(generate_text(seed, seed, vocabulary=4) for seed in range(90))
    options = SubstringOptions(min_words=7, anchor_words=4, crowd=crowd, shard_words=50)
    assert_matches_brute_force(
        frame, rows, replace(options, broadcast_words=broadcast_words)
    )


def test_very_long_text_is_searched_in_full(frame):
    words = generate_text(1, 250_000).split()
    rows = make_doc_rows([" ".join(words), " ".join(words[-12_000:] + words[:35])])
    assert_matches_brute_force(frame, rows, SubstringOptions(broadcast_words=0))


def build_test_reference(frame, texts):
    rows = [(b"%d" % doc_id, text, 1) for doc_id, text in make_doc_rows(texts)]
    texts_df = frame(rows, "key binary, text string, copies bigint")
    return build_reference(texts_df, window=35, anchor_words=8, crowd=10)


def get_max_shard_size(reference) -> int:
    return reference.shards.groupBy("home").count().agg(F.max("count")).first()[0]


def test_phrase_in_every_document_does_not_skew_shards(frame):
    texts = [
        f"{generate_text(n, 40)} {generate_text(0, 30)} {generate_text(n + 999, 40)}"
        for n in range(1, 400)
    ]
    reference = build_test_reference(frame, texts)
    assert reference.crowded.count() > len(texts) / 2
    assert get_max_shard_size(reference) <= 20


def test_near_duplicate_cluster_does_not_skew_shards(frame):
    words = generate_text(0, 100).split()
    excerpts = [
        " ".join(words[start:end])
        for start in range(66)
        for end in range(start + 35, 101)
    ]
    assert get_max_shard_size(build_test_reference(frame, excerpts)) <= 16 * 17 / 2


def test_long_repetitive_text_produces_small_reference(frame):
    texts = [f"once {'ha ' * 150_000}", f"{generate_text(1, 64)} " * 2_500 + "end"]
    shards_df = build_test_reference(frame, texts).shards
    assert shards_df.agg(F.sum("words")).first()[0] < 20_000
    assert_matches_brute_force(
        frame, make_doc_rows(texts), SubstringOptions(broadcast_words=-1)
    )
