"""Test TF-IDF keyword extraction's scan counts and its handling of edge-case rows."""

from __future__ import annotations

from math import log
from unittest.mock import patch

import pytest

from lexitally.analysis.keywords import extract_tf_idf_keywords
from lexitally.operators import lookups
from tests.support import DOC_COUNTS_SCHEMA, assert_same_rows, rows, count_rows_read


def test_counts_are_read_three_times(spark, frame, as_if_large):
    counts = [
        (f"doc{doc}", f"word{word}", 1) for doc in range(100) for word in range(50)
    ]
    rows_read = count_rows_read(
        spark, lambda: rows(extract_tf_idf_keywords(frame(counts, DOC_COUNTS_SCHEMA)))
    )
    assert len(counts) <= rows_read < 3.5 * len(counts)


def test_word_in_every_document_is_salted(frame, as_if_large):
    counts = [(f"doc{n}", word, 1) for n in range(100) for word in ("king", f"word{n}")]
    counts_df = frame(counts, DOC_COUNTS_SCHEMA)
    with patch.object(
        lookups, "with_one_salt", wraps=lookups.with_one_salt
    ) as salt_spy:
        extract_tf_idf_keywords(counts_df)
    hot_keys = rows(salt_spy.call_args.args[1])
    assert hot_keys == rows(lookups.find_hot_keys(counts_df, "word"))
    assert [word for word, _ in hot_keys] == ["king"]


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "salted"])
def test_handles_nulls_duplicates_and_empty_input(frame, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    counts = [("a", "king", 2), ("a", "king", 2), (None, "king", 1), (None, "queen", 3)]
    counts += [("b", None, 5), ("", "", None)]
    expected = [
        ("a", 1, "king", 2, 3, 2 * log(4 / 3)),
        ("a", 2, "king", 2, 3, 2 * log(4 / 3)),
        (None, 1, "queen", 3, 1, 3 * log(4)),
        (None, 2, "king", 1, 3, log(4 / 3)),
        ("", 1, "", None, 1, None),
    ]
    assert_same_rows(
        extract_tf_idf_keywords(frame(counts, DOC_COUNTS_SCHEMA)), expected
    )
    assert not rows(extract_tf_idf_keywords(frame([], DOC_COUNTS_SCHEMA)))
