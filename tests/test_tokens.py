"""Test the word rules: case folding, pattern scrubbing, tokenization and the three filters."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally import ASCII_PUNCTUATION, WordList, WordRules, count_words, top_k
from lexitally.analysis.rule_effects import count_skip_pattern_hits
from lexitally.functions.patterns import InvalidPatternError, build_scrub_passes
from lexitally.operators import tokens
from lexitally.operators.counts import input_word_count
from tests.awkward import generate_edge_case_lines
from tests.support import (
    LINES_SCHEMA,
    PLAY_COUNTS,
    PLAY_LINES,
    RULES,
    STOP_WORDS,
    assert_same_rows,
    naive_tokenize,
    naive_extract_words,
    rows,
)

OVERLAPPING_PATTERNS = [r"\,", r"\.", r"\]", r"\^", *",- a…🍂", "a b", "^b", ".,"]


@pytest.fixture
def values(frame):
    """Provide a function that applies an operator to one column of inputs and returns a list."""

    def apply_operator(operator, column, inputs, *args):
        result_df = operator(
            frame([(value,) for value in inputs], f"{column} string"), *args
        )
        return [row[0] for row in rows(result_df)]

    return apply_operator


def _make_unit_counts(words: str) -> list[tuple[str, int]]:
    return [(word, 1) for word in words.split()]


@pytest.mark.parametrize(
    ("rules", "token_cnt", "input_words", "ranking"),
    [
        (RULES, 28, 22, PLAY_COUNTS),
        (replace(RULES, skip_patterns=(r"[!-/:-@\[-`{-~]",)), 28, 22, PLAY_COUNTS),
        (
            replace(RULES, case_sensitive=True),
            28,
            22,
            _make_unit_counts(
                "KING King QUEEN The Thou art boe00 king men met nan queen thou well éa"
            ),
        ),
        (
            replace(RULES, skip_patterns=()),
            25,
            21,
            [("thou", 2)]
            + _make_unit_counts(
                "3.14 art boe00 king king's king, men! nan queen queen; well-met éa"
            ),
        ),
    ],
    ids=["punctuation", "one character class", "case sensitive", "no patterns"],
)
def test_counts_match_hand_counted_corpus(
    frame, rules, token_cnt, input_words, ranking
):
    lines_df = frame(PLAY_LINES, LINES_SCHEMA)
    assert tokens.tokenize_lines(lines_df, rules).count() == token_cnt
    assert rows(input_word_count(tokens.tokenize_lines(lines_df, rules))) == [
        (input_words,)
    ]
    assert [row[1:] for row in rows(top_k(count_words(lines_df, rules)))] == ranking


def test_tokenize_splits_on_only_five_delimiters(values):
    lines = ["a\vb c\xa0d", " e\tf\rg\fh\ni ", "", None]
    assert values(tokens.tokenize, "line", lines) == ["a\vb", "c\xa0d", *"efghi"]


def test_numeric_filter_matches_whole_token(values):
    expected = ["3.14", "1st", "123\u2028", "--1", "٢٤٧", "boe00"]
    assert (
        values(tokens.drop_numeric, "word", ["-42", "+", "007", *expected]) == expected
    )


def test_length_is_measured_in_bytes(values):
    assert values(tokens.drop_short, "word", ["ox", "é", "éa", "山", "men"]) == [
        "éa",
        "山",
        "men",
    ]


def test_stop_word_filter_matches_exactly_and_preserves_other_duplicates(values):
    words = ["the", "The", "the", "men", "men"]
    actual = values(
        tokens.remove_stopwords, "word", words, WordList.of(["the", "men "])
    )
    assert actual == ["The", "men", "men"]


def test_split_lines_handles_crlf_cr_and_lf(values):
    assert values(tokens.split_lines, "text", ["a\r\nb\rc\nd\u2028e", None]) == [
        *"abc",
        "d\u2028e",
    ]


def test_patterns_are_applied_sequentially(values):
    assert values(tokens.scrub_patterns, "line", ["abc"], ["bc", "ab"]) == ["a "]
    assert values(tokens.scrub_patterns, "line", ["abc"], ["ab", "bc"]) == [" c"]


def test_empty_pattern_is_ignored(values):
    assert values(tokens.scrub_patterns, "line", ["abc", None], [""]) == ["abc", None]


def test_invalid_pattern_fails_before_any_line_is_read(frame):
    with pytest.raises(InvalidPatternError, match="Unclosed group"):
        tokens.scrub_patterns(frame([], "line string"), ["("])


def test_punctuation_is_scrubbed_in_a_single_pass():
    assert len(build_scrub_passes(ASCII_PUNCTUATION)) == 1


def test_supports_hundreds_of_regex_patterns(frame, values):
    patterns = [f"<{number}>" for number in range(600)]
    assert values(tokens.scrub_patterns, "line", ["a<0>b<599>c", None], patterns) == [
        "a b c",
        None,
    ]
    hits_df = count_skip_pattern_hits(
        frame([("a<0>b<599>c<599>",)], "line string"), patterns
    )
    assert_same_rows(
        hits_df.where("match_cnt > 0"), [("<0>", 1, 1, 1), ("<599>", 600, 2, 1)]
    )


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(OVERLAPPING_PATTERNS), max_size=7),
    st.lists(st.text("ab ,.-]^…🍂", max_size=12), min_size=5, max_size=15),
)
def test_grouped_passes_match_sequential_replacement(frame, patterns, texts):
    lines_df = frame([(text,) for text in texts], "line string")
    expected_hits = []
    for step, pattern in enumerate(patterns, 1):
        texts, match_counts = zip(*(re.subn(pattern, " ", text) for text in texts))
        expected_hits.append(
            (pattern, step, sum(match_counts), sum(map(bool, match_counts)))
        )
    assert rows(tokens.scrub_patterns(lines_df, patterns)) == [
        (text,) for text in texts
    ]
    assert rows(tokens.tokenize(lines_df, patterns)) == [
        (word,) for word in " ".join(texts).split()
    ]
    assert_same_rows(count_skip_pattern_hits(lines_df, patterns), expected_hits)


@pytest.mark.parametrize("max_inline", [100, 1], ids=["inline list", "joined list"])
def test_inline_and_joined_stop_lists_are_equivalent(frame, max_inline):
    entries_df = frame([(word,) for word in (*STOP_WORDS, "the", None)], "word string")
    stop_words = WordList.from_table(entries_df, max_inline)
    assert stop_words.is_inline == (max_inline == 100)
    rules = WordRules(ASCII_PUNCTUATION, stop_words)
    corpus = generate_edge_case_lines()
    lines_df = frame(corpus, LINES_SCHEMA)

    expected_positions = [
        (doc, line_no, pos, word)
        for doc, line_no, line in corpus
        for pos, word in enumerate(naive_extract_words(line), 1)
    ]
    assert_same_rows(tokens.words_with_positions(lines_df, rules), expected_positions)
    assert_same_rows(
        tokens.words(lines_df, rules),
        [(doc, line_no, word) for doc, line_no, _, word in expected_positions],
    )
    expected_with_gaps = [
        (
            doc,
            line_no,
            [
                token if naive_extract_words(token) else None
                for token in naive_tokenize(line)
            ],
        )
        for doc, line_no, line in corpus
        if naive_tokenize(line)
    ]
    word_arrays_df = tokens.line_words(lines_df, rules, keep_gaps=True)
    assert_same_rows(word_arrays_df.where("size(words) > 0"), expected_with_gaps)


def test_fingerprint_changes_with_every_option(frame):
    long_list = WordList.from_table(
        frame([("one",), ("two",)], "word string"), max_inline=1
    )
    variants = [
        RULES,
        replace(RULES, skip_patterns=()),
        replace(RULES, stop_words=WordList()),
        replace(RULES, stop_words=long_list),
        replace(RULES, case_sensitive=True),
        replace(RULES, min_bytes=4),
    ]
    assert len({rules.fingerprint() for rules in variants}) == len(variants)
    reordered = replace(RULES, stop_words=WordList.of(reversed(STOP_WORDS)))
    assert reordered.fingerprint() == RULES.fingerprint()
