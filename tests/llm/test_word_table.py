"""Tests for indexed word table lookups, checked against ``list.index``."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lexitally.llm import word_table
from lexitally.llm.word_table import WordTable

SHORT_WORDS = st.text("ab\0é", max_size=10)
WORDS = SHORT_WORDS | SHORT_WORDS.map("same-start-{}-same-end".format)
SAME_AFFIX_WORDS = [f"same-start-{letter}-same-end" for letter in "abcd"]


def make_word_table(words):
    return WordTable(
        pa.table({"word": pa.chunked_array([words[:1], words[1:]], pa.string())})
    )


@settings(deadline=None)
@given(st.lists(WORDS, unique=True), st.lists(WORDS))
@example([], ["a"])
@example(SAME_AFFIX_WORDS[:1], SAME_AFFIX_WORDS)
@example(SAME_AFFIX_WORDS[:3], SAME_AFFIX_WORDS)
def test_lookup_matches_list_index(vocabulary, extra_words):
    queries = [*extra_words, *reversed(vocabulary)]
    indices = make_word_table(vocabulary).places(pa.array(["cut off", *queries])[1:])
    assert indices.tolist() == [
        vocabulary.index(word) if word in vocabulary else -1 for word in queries
    ]


def test_table_is_hashed_once_across_lookups():
    table = make_word_table([f"word{n}" for n in range(1_000)])
    with patch.object(word_table, "_outlines", wraps=word_table._outlines) as hash_spy:
        assert [table.places(pa.array([f"word{n}"]))[0] for n in range(5)] == [
            0,
            1,
            2,
            3,
            4,
        ]
    assert sum(len(call.args[0]) for call in hash_spy.mock_calls) == 1_005
