"""Tests for suffix arrays and the repetition filter, checked against brute-force n-gram counts."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lexitally.llm.repetition import RepetitionLimits, judge_repetition
from lexitally.llm.suffix_array import find_maximal_repeats, build_suffix_array
from lexitally.llm.words import Words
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

SEQUENCES = st.lists(st.integers(0, 2), max_size=40).map(lambda symbols: [*symbols, -1])


@given(
    st.lists(
        st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé", max_size=8), min_size=1, max_size=5
    )
)
def test_words_are_split_on_ascii_whitespace_only(texts):
    joined = Words.of(pa.array(["ignored", *texts])[1:]).joined().to_pylist()
    assert joined == [" ".join(split_words(text)) for text in texts]


@given(SEQUENCES)
def test_suffix_array_matches_naive_sort(symbols):
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in get_ngrams(suffixes, 2)),
    ]


@given(SEQUENCES)
def test_maximal_repeats_are_not_contained_in_longer_repeats(symbols):
    repeats = {
        (start, size)
        for size in range(1, len(symbols))
        for ngrams in [get_ngrams(symbols, size)]
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
    }
    maximal_repeats = {
        (start, n)
        for start, n in repeats
        if not {(start, n + 1), (start - 1, n + 1)} & repeats
    }
    assert (
        set(zip(*find_maximal_repeats(np.array(symbols)), strict=True))
        == maximal_repeats
    )


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    longest_repeat = next(
        size
        for size in range(len(words) + 1)
        if not find_duplicate_positions(words, size + 1)
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_duplicate_positions(words, 3)),
        "n_covered_words": len(find_duplicate_positions(words, 8)),
        "longest_repeat": longest_repeat,
    }


def test_metrics_match_brute_force(frame):
    line = generate_text(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 120, vocabulary=2 + seed) for seed in range(12)),
        "ha " * 70,
        f"{line}\n \n{line}\n \n{line}\r\n<b> $5 & 7% | #*\n{line}",
        "ends with these three",
        "with these three begins",
    ]
    for row in judge_repetition(
        frame(make_doc_rows(texts), DOCS_SCHEMA).coalesce(2)
    ).collect():
        expected = compute_expected_metrics(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected
        positions = [
            position
            for start, end in row.repeat_spans
            for position in range(start, end)
        ]
        assert positions == sorted(find_duplicate_positions(split_words(row.text), 8))


def make_text_with_repeat(repeat_words: int, total_words: int) -> str:
    passage = [f"again{n}" for n in range(repeat_words)]
    return " ".join(
        [
            *passage,
            *(f"once{n}" for n in range(total_words - 2 * repeat_words)),
            *passage,
        ]
    )


def test_thresholds_are_inclusive(frame):
    cases = [
        (make_text_with_repeat(0, 50), False, True),
        (make_text_with_repeat(0, 49), True, False),
        (make_text_with_repeat(25, 100), False, False),
        (make_text_with_repeat(25, 99), True, False),
        (make_text_with_repeat(15, 100), False, True),
        (make_text_with_repeat(15, 99), False, False),
        (make_text_with_repeat(200, 2_000), False, True),
        (make_text_with_repeat(201, 2_000), False, False),
        (None, True, False),
    ]
    result_df = judge_repetition(
        frame(make_doc_rows(text for text, *_ in cases), DOCS_SCHEMA)
    )
    assert set(collect_row_counts(result_df, "text", "base_failed", "kept")) == set(
        cases
    )


def test_text_longer_than_batch_slice_is_not_truncated(frame):
    docs = frame(
        [(1, make_text_with_repeat(300, 300_000)), (2, "go " * 100_000)], DOCS_SCHEMA
    )
    result_df = judge_repetition(docs, RepetitionLimits(max_repeat_words=300))
    expected = {(300_000, 600, 300, True): 1, (100_000, 100_000, 99_999, False): 1}
    assert (
        collect_row_counts(
            result_df, "n_words", "n_covered_words", "longest_repeat", "kept"
        )
        == expected
    )
