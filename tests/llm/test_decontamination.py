"""Tests for spaced-seed decontamination, checked against brute-force sliding-window alignment."""

from __future__ import annotations

from functools import partial
from itertools import combinations
from operator import eq

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.llm.decontamination import find_contamination
from lexitally.llm.spaced_seeds import SeedIndex, SeedOptions
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_doc_rows,
    generate_text,
    get_ngrams,
)

ITEMS_SCHEMA = "item_id bigint, text string"
PASSAGE = [f"word{n}" for n in range(13)]


def search(docs, items, **options) -> set[tuple[int, int]]:
    index = SeedIndex(
        pa.array(range(len(items))), pa.array(items), SeedOptions(**options)
    )
    return set(zip(*index.overlaps(pa.array(docs)), strict=True))


@pytest.fixture(
    params=[0, 1, SeedOptions.crowd], ids=["all crowded", "some crowded", "default"]
)
def overlaps(request):
    return partial(search, crowd=request.param)


@pytest.fixture
def verified_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate position pairs checked by each verification call."""
    pair_counts = []
    original_verify = SeedIndex._verified

    def verify_spy(index, docs, doc_positions, item_positions):
        pair_counts.append(len(doc_positions))
        return original_verify(index, docs, doc_positions, item_positions)

    monkeypatch.setattr(SeedIndex, "_verified", verify_spy)
    return pair_counts


def mutate_passage(positions) -> str:
    return " ".join(
        "other" if n in positions else word for n, word in enumerate(PASSAGE)
    )


def test_matches_with_two_substitutions_but_not_three(overlaps):
    for n_substitutions, should_match in [(2, True), (3, False)]:
        docs = [
            f"before {mutate_passage(x)} after"
            for x in combinations(range(13), n_substitutions)
        ]
        assert len(overlaps(docs, [mutate_passage(())])) == should_match * len(docs)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss substitutions"):
        SeedOptions(masks=("11111111",))


def test_overlaps_match_brute_force_alignment(overlaps):
    docs = [generate_text(seed, 8 + seed % 50, vocabulary=3) for seed in range(150)]
    items = [
        generate_text(-seed - 1_000, 13 + seed, vocabulary=3) for seed in range(12)
    ]

    def has_overlap(doc, item):
        doc_ngrams = get_ngrams([1, 1, *doc.split(), 1, 1], 13)
        item_ngrams = get_ngrams([2, 2, *item.split(), 2, 2], 13)
        return any(
            sum(map(eq, left, right)) >= 11
            for left in doc_ngrams
            for right in item_ngrams
        )

    expected = {
        (d, i)
        for d, doc in make_doc_rows(docs)
        for i, item in make_doc_rows(items)
        if has_overlap(doc, item)
    }
    assert 20 < len(expected) < 500
    assert overlaps(docs, items) == expected


@pytest.mark.parametrize("length", range(1, 13))
def test_short_items_allow_proportional_substitutions(overlaps, length):
    item = " ".join(PASSAGE[:length])
    max_substitutions = int(length >= 7)
    for n_substitutions in range(max_substitutions + 2):
        docs = [
            f"so {mutate_passage(x)}"
            for x in combinations(range(length), n_substitutions)
        ]
        assert len(overlaps(docs, [item])) == (
            n_substitutions <= max_substitutions
        ) * len(docs)


def test_short_items_match_brute_force_alignment(overlaps):
    docs = [generate_text(seed, 1 + seed % 40, vocabulary=3) for seed in range(150)]
    items = [
        generate_text(-seed - 1_000, 1 + seed % 12, vocabulary=3) for seed in range(36)
    ]

    def has_overlap(doc, item):
        words = item.split()
        min_matches = len(words) - (len(words) >= 7)
        doc_ngrams = get_ngrams([1, *doc.split(), 1], len(words))
        return any(sum(map(eq, ngram, words)) >= min_matches for ngram in doc_ngrams)

    expected = {
        (d, i)
        for d, doc in make_doc_rows(docs)
        for i, item in make_doc_rows(items)
        if has_overlap(doc, item)
    }
    assert overlaps(docs, [*items, mutate_passage(())]) == expected


def test_overlap_never_spans_two_texts(overlaps):
    halves = [" ".join(PASSAGE[:9]), " ".join(PASSAGE[9:])]
    assert not overlaps(halves, [mutate_passage(())])
    assert not overlaps(
        [mutate_passage(())],
        [f"{generate_text(1, 9)} {halves[0]}", f"{halves[1]} {generate_text(2, 9)}"],
    )


BINARY_VOCAB_TEXTS = st.lists(
    st.text("ab", min_size=7, max_size=24).map(" ".join), min_size=1
)


@settings(deadline=None, max_examples=40)
@given(BINARY_VOCAB_TEXTS, BINARY_VOCAB_TEXTS)
def test_seed_extension_matches_pairwise_verification(docs, items):
    assert search(docs, items, crowd=0) == search(docs, items, crowd=10**9)


def test_common_phrase_avoids_quadratic_verification(verified_pairs):
    prefix = "which of the following is the best answer"
    items = [f"{prefix} {generate_text(n, 20)}" for n in range(2_000)]
    docs = [f"{prefix} {generate_text(n, 20)}" for n in range(1_995, 4_000)]
    assert search(docs, items) == {(n, 1_995 + n) for n in range(5)}
    assert sum(verified_pairs) < 10 * len(docs)


def test_long_runs_of_one_word_avoid_quadratic_verification(verified_pairs):
    assert search(["0 " * 200_000, "0 " * 10], ["0 " * 5_000, "0 1 " * 5_000]) == {
        (0, 0)
    }
    assert sum(verified_pairs) < 2_000


def test_passage_shared_by_all_texts_matches_every_item():
    items = [f"{mutate_passage(())} {generate_text(n, 10)}" for n in range(100)]
    docs = [
        f"{generate_text(n, 10)} {mutate_passage([n % 13])}" for n in range(100, 400)
    ]
    assert len(search(docs, items)) == len(docs) * len(items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1_500], ids=["one block", "several"])
def test_flags_documents_with_matching_item_ids(frame, block_bytes):
    first_item = generate_text(1, 40)
    second_item = generate_text(2, 300)
    items = [
        (5, first_item),
        (5, first_item),
        (3, second_item),
        (None, generate_text(3, 20)),
        *make_doc_rows(EDGE_CASE_TEXTS),
    ]
    reformatted_item = " | ".join(f"“{word.upper()}”," for word in first_item.split())
    expected = {
        **{text: [] for text in [*EDGE_CASE_TEXTS[:3], generate_text(4, 500)]},
        **{EDGE_CASE_TEXTS[n]: [n] for n in range(3, 6)},
        reformatted_item: [5],
        f"{generate_text(5, 300_000)} {first_item}\n{' '.join(second_item.split()[100:113])}": [
            3,
            5,
        ],
        generate_text(3, 20): [None],
    }
    docs = frame(make_doc_rows(expected), DOCS_SCHEMA)
    options = SeedOptions(block_bytes=block_bytes)
    rows = find_contamination(docs, frame(items, ITEMS_SCHEMA), options).collect()
    assert {row.text: row.item_ids for row in rows} == expected
    assert all(row.contaminated == bool(row.item_ids) for row in rows)


def test_empty_benchmark_flags_no_documents(frame):
    result_df = find_contamination(
        frame(make_doc_rows(EDGE_CASE_TEXTS), DOCS_SCHEMA), frame([], ITEMS_SCHEMA)
    )
    assert [row.contaminated for row in result_df.collect()] == [False] * len(
        EDGE_CASE_TEXTS
    )
