"""Test the built-in queries on small collections against hand-computed results."""

from __future__ import annotations

from math import log, log2

import pytest

from lexitally.plans import (
    archives,
    contexts,
    keywords,
    learned,
    rule_effects,
    top_words,
    updates,
)
from tests.awkward import write_collection
from tests.support import assert_same_rows, make_timestamp

STOP_WORDS = list(enumerate(["the", "the", "of", "Unused", "", None, "1599"]))
TWO_DOCS = {
    "a": "King king king king king men men the",
    "b": "men art orb",
    "wordless": "of 12",
}


def make_numbered_words(count: int, prefix: str = "w") -> list[str]:
    return [f"{prefix}{i:03d}" for i in range(1, count + 1)]


def make_catalog_rows(*entries) -> list[tuple]:
    """Build catalog rows from ``(doc, author, genre, year)`` tuples."""
    return [(doc, i, None, *facets) for i, (doc, *facets) in enumerate(entries)]


@pytest.fixture
def check(spark, frame, tmp_path):
    """Return a helper that runs a query on a test collection and asserts the expected rows.

    The collection contains the given texts, ``STOP_WORDS`` and any additional tables.
    """

    def assert_query_result(query, texts, expected, **tables):
        lines = [
            (doc, *line)
            for doc in texts
            for line in enumerate(texts[doc].split("\n"), 1)
        ]
        tables = {"corpus_lines": lines, "stop_words": STOP_WORDS, **tables}
        assert_same_rows(
            query(spark, str(write_collection(frame, tmp_path, tables))), expected
        )

    return assert_query_result


def test_catalog_top_words_truncates_ties_at_rank_100_and_skips_null_facets(check):
    tied_words = make_numbered_words(101)
    texts = {
        "a": " ".join(tied_words),
        "b": "w101",
        "c": "w101",
        "uncatalogued": "w101",
    }
    catalog = make_catalog_rows(
        ("a", "Ash", None, None), ("b", None, "verse", 1809), ("c", None, None, 1800)
    )
    expected = [
        ("author", "Ash", rank, word, 1)
        for rank, word in enumerate(tied_words[:100], 1)
    ]
    expected += [("genre", "verse", 1, "w101", 1), ("decade", "1800", 1, "w101", 2)]
    check(keywords.catalog_top_words, texts, expected, work_catalog=catalog)


def test_trends_include_zero_counts_but_omit_empty_decades(check):
    catalog = make_catalog_rows(
        ("a", None, None, 1799), ("b", None, None, 1800), ("wordless", None, None, 1810)
    )
    watch_words = list(enumerate(["KING", "king", "the", "", None]))
    expected = [("king", 1790, 5, 5e6 / 7), ("king", 1800, 0, 0.0)]
    expected += [("the", 1790, 0, 0.0), ("the", 1800, 0, 0.0)]
    check(
        keywords.watch_word_trends,
        TWO_DOCS,
        expected,
        work_catalog=catalog,
        watch_words=watch_words,
    )


def test_doc_keywords_ignores_empty_documents_and_keeps_top_20(check):
    unique_words = make_numbered_words(21)
    texts = {
        "a": "men king king",
        "b": " ".join(["men", *unique_words]),
        "wordless": "the",
    }
    expected = [("a", 1, "king", 2, 1, 2 * log(2)), ("a", 2, "men", 1, 2, 0.0)]
    expected += [
        ("b", rank, word, 1, 1, log(2))
        for rank, word in enumerate(unique_words[:20], 1)
    ]
    check(keywords.doc_keywords, texts, expected)


def test_search_breaks_score_ties_by_document_name(check):
    texts = {
        "a": "king men",
        "B": "king men",
        "c": "king king orb art art art",
        "d": "men men",
    }
    king_idf = log(1 + 1.5 / 3.5)
    orb_idf = log(1 + 3.5 / 1.5)
    short_doc_score = king_idf * 2.2 / 1.9
    long_doc_score = king_idf * 4.4 / 4.1 + orb_idf * 2.2 / 3.1
    expected = [
        ("c", 1, 2, long_doc_score),
        ("B", 2, 1, short_doc_score),
        ("a", 3, 1, short_doc_score),
    ]
    watch_words = list(enumerate(["King", "king", "orb", "men ", "absent"]))
    check(keywords.search_docs, texts, expected, watch_words=watch_words)


def test_stop_word_candidates_include_words_in_exactly_half_of_documents(check):
    texts = {
        "a": "all half",
        "b": "all half",
        "c": "all one",
        "d": "all two",
        "wordless": "the",
    }
    check(
        rule_effects.stop_word_candidates,
        texts,
        [("all", 4, 4, 0.0), ("half", 2, 2, 0.5)],
    )


def test_stop_word_removal_counts_exclude_tokens_dropped_by_other_filters(check):
    expected = [
        ("the", 3, 2, 3),
        ("of", 1, 1, 0),
        ("1599", 1, 1, 0),
        ("Unused", 0, 0, 0),
    ]
    texts = {"a": "The the, of 1599 Unused", "b": "the"}
    check(rule_effects.stop_word_hits, texts, [*expected, ("", 0, 0, 0)])


def test_funnel_assigns_token_to_first_matching_category(check):
    expected = [("a", 7, 2, 2, 1, 2, 5), ("blank", 0, 0, 0, 0, 0, 0)]
    texts = {"a": "7 1599 of ox the éa king", "blank": ""}
    check(rule_effects.token_filter_funnel, texts, expected)


def test_phrases_break_at_filtered_tokens_and_line_ends_but_not_punctuation(check):
    texts = {"a": "old, king cole the old king\ncole 12 cole", "b": "hey hey hey"}
    bigrams = [(2, 1, "hey hey", 2), (2, 2, "old king", 2), (2, 3, "king cole", 1)]
    trigrams = [(3, 1, "hey hey hey", 1), (3, 2, "old king cole", 1)]
    check(contexts.top_phrases, texts, bigrams + trigrams)


def test_collocates_require_five_cooccurrences_within_four_words_after_filtering(check):
    in_window_lines = [f"king the aa{n} of bb{n} cc{n} men" for n in range(5)]
    out_of_window_lines = [f"sun dd{n} ee{n} ff{n} gg{n} moon" for n in range(5)]
    texts = {
        "a": "\n".join(
            [*in_window_lines, *out_of_window_lines, *["art orb"] * 4, "king"]
        )
    }
    score = log2(5 * 64 / (6 * 5))
    expected = [("king", 1, "men", 5, score), ("men", 1, "king", 5, score)]
    check(contexts.word_collocates, texts, expected)


def test_rank_shift_tracks_words_entering_and_leaving_top_100(check):
    tied_words = make_numbered_words(101)
    revisions = [
        (1, "b", "delete", make_timestamp(1), make_timestamp(1), None),
        (2, "new", "put", make_timestamp(2), make_timestamp(2), "loser"),
        (3, "new", "put", make_timestamp(2), make_timestamp(0), "art art orb"),
        (4, "a", "touch", make_timestamp(3), make_timestamp(3), ""),
    ]
    expected = [
        (word, rank + 1, rank + 2, 1, 1) for rank, word in enumerate(tied_words[:99], 1)
    ]
    expected += [
        ("gone", 1, None, 1, 0),
        ("art", None, 1, 0, 2),
        ("orb", None, 2, 0, 1),
    ]
    texts = {"a": " ".join(tied_words), "b": "gone"}
    check(updates.top_words_rank_shift, texts, expected, doc_revisions=revisions)


def test_cutoff_ties_require_equal_counts_at_ranks_100_and_101(check):
    hundred_words = " ".join(make_numbered_words(100))
    texts = {
        "tied": f"top top {hundred_words} zzz",
        "full": hundred_words,
        "clear": f"{hundred_words} {hundred_words} zzz",
    }
    check(top_words.top_words_cut_ties, texts, [("tied", 1, 101, 99, "w099", "w100")])


def test_refilter_merges_splits_and_rejects_saved_counts(check):
    max_int32 = 2**31 - 1
    saved_counts = [
        ("King", max_int32),
        ("King", max_int32),
        ("king's-men", 2),
        ("the", 9),
        ("orb", 0),
        ("", 3),
    ]
    shards = [
        *((1, "a", *entry) for entry in saved_counts),
        (2, None, "art", 1),
        (2, "a", "men", -5),
    ]
    expected = [("a", 1, "king", 2**32), ("a", 2, "men", 2)]
    check(archives.refilter_saved_counts, {}, expected, shard_counts=shards)


def test_attribution_skips_constant_features_and_breaks_ties_by_name(check):
    texts = {
        "x": "king art",
        "y": "men art",
        "near": "men men men king",
        "between": "king men",
    }
    catalog = make_catalog_rows(("x", "Ash", None, None), ("y", "Birch", None, None))
    expected = [("near", "Birch", 1.0), ("between", "Ash", 1.0)]
    check(learned.author_attribution, texts, expected, work_catalog=catalog)


def test_add_corpus_is_idempotent_across_equivalent_paths(spark, frame, tmp_path):
    write_collection(frame, tmp_path, {"corpus_lines": [("a", 1, "king")]})
    updates.add_corpus_to_totals(spark, str(tmp_path), tmp_path / "totals")
    rerun_df = updates.add_corpus_to_totals(spark, f"{tmp_path}/", tmp_path / "totals")
    assert_same_rows(rerun_df, [("king", 0, 1, 1)])
