"""Test that normal-sized per-document tables skip the extra scans that large tables require."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from lexitally.plans.exports import doc_frequency_tables
from lexitally.sources import small_files
from lexitally.sources.counts import scan_frequency_table
from tests.awkward import write_collection
from tests.support import (
    DOC_COUNTS_SCHEMA,
    assert_same_rows,
    get_physical_plan,
    naive_rank_words,
    rows,
    count_rows_read,
    written_plans,
)

WORDS = [f"word{n}" for n in range(300)]


@pytest.fixture
def publish(spark, frame, tmp_path):
    """Return a helper that writes a corpus, exports its per-document tables and reads them back."""

    def export_and_read(lines, **options):
        data_dir = write_collection(frame, tmp_path, {"corpus_lines": lines})
        return doc_frequency_tables(spark, str(data_dir), **options)

    return export_and_read


def test_exported_lines_are_read_once_and_not_materialized(spark, publish):
    lines = [(f"doc{n}", 1, " ".join(WORDS)) for n in range(20)]

    def export_and_verify():
        with written_plans() as plans:
            tables_df = publish(lines)
        plans.append(get_physical_plan(tables_df))
        assert max(plan.count("MapInArrow partial(_file") for plan in plans) == 1
        assert len(rows(tables_df)) == len(lines) * len(WORDS)

    assert count_rows_read(spark, export_and_verify) < 1.5 * len(lines) * len(WORDS)


@pytest.mark.parametrize("split_large", [False, True])
def test_ranks_edge_case_rows_near_split_threshold(
    publish, monkeypatch, as_if_large, split_large
):
    monkeypatch.setattr(
        small_files, "SPLIT_BYTES", len("2\tfull king\n2\tfull queen\n")
    )
    lines = [
        (doc, 1, "queen king") for doc in ("ok", "full", "fully", "a b+c 50%20 é") * 2
    ]
    lines += [
        ("long", 1, " ".join(WORDS)),
        ("long", 2, None),
        ("null", 1, None),
        ("none", 1, ""),
    ]
    rankings = {doc: [(1, "king", 2), (2, "queen", 2)] for doc, _, _ in lines[:4]}
    rankings["long"] = naive_rank_words(Counter(WORDS), None)
    expected = [
        (doc, rank, cnt, word) for doc in rankings for rank, word, cnt in rankings[doc]
    ]
    assert_same_rows(publish(lines, split_large=split_large), expected)


@pytest.mark.parametrize("doc", [None, ""])
def test_null_or_empty_document_name_raises(publish, doc):
    with pytest.raises(PySparkException, match="malformed frequency line"):
        publish([(doc, 1, "king"), ("a.txt", 1, "king")]).collect()


def test_ranks_by_document_when_rows_span_partition_directories(spark, tmp_path):
    for dir_name, text in {
        "doc=a": "3\ta king\n",
        "doc=b": "2\ta queen\n5\tb king\n",
    }.items():
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "part-0.txt").write_text(text)
    expected = [("a", 1, 3, "king"), ("a", 2, 2, "queen"), ("b", 1, 5, "king")]
    assert_same_rows(
        scan_frequency_table(spark, tmp_path, by_doc=True, with_rank=True), expected
    )
