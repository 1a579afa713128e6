"""Test the word index's scan counts and its handling of edge-case rows."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from lexitally.analysis import word_index
from lexitally.analysis.word_index import read_blocks, read_word_index, write_word_index
from lexitally.session import get_shuffle_partitions
from tests.support import (
    LINES_SCHEMA,
    RULES,
    assert_same_rows,
    rows,
    count_rows_read,
    written_plans,
)

TEXT = " ".join(f"word{n}" for n in range(100))
CORPUS = [(f"doc{n}", 1, TEXT) for n in range(98)] + [
    ("long", n, TEXT) for n in (1, 10_000)
]
NUM_POSTINGS = 100 * len(CORPUS)


def test_postings_are_read_five_times_and_entries_once(spark, frame, tmp_path):
    index_dir = tmp_path / "index"
    build_rows_read = count_rows_read(
        spark, lambda: write_word_index(frame(CORPUS, LINES_SCHEMA), RULES, index_dir)
    )
    query_rows_read = count_rows_read(
        spark, lambda: rows(read_word_index(spark, index_dir))
    )
    assert NUM_POSTINGS <= build_rows_read < 5.5 * NUM_POSTINGS
    assert NUM_POSTINGS <= query_rows_read < 1.5 * NUM_POSTINGS
    for path in index_dir.rglob("*.parquet"):
        words = pq.ParquetFile(path).read()["word"].to_pylist()
        assert words == sorted(words)


def test_hot_and_regular_words_use_same_partition_count(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(word_index, "_BYTES_PER_TASK", 500)
    lines = [(f"doc{n}", 1, f"king word{n}") for n in range(500)]
    with written_plans() as plans:
        write_word_index(frame(lines, LINES_SCHEMA), RULES, tmp_path / "index")
    *_, hot_partitions, regular_partitions = re.findall(
        r"rangepartitioning\(word.*, (\d+)\)", "\n".join(plans)
    )
    assert (
        int(hot_partitions) == int(regular_partitions) > get_shuffle_partitions(spark)
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "salted"])
def test_handles_null_duplicate_and_empty_rows(
    spark, frame, tmp_path, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    docs = {
        "long": [(1, "king"), (1, "king"), (25, "king queen"), (None, "king")],
        "padded": [
            (2, "queen queen"),
            (None, "queen"),
            (15, None),
            (25, ""),
            (35, "the 12"),
        ],
        None: [(3, "king king"), (13, "king")],
    }
    lines_df = frame([(doc, *line) for doc in docs for line in docs[doc]], LINES_SCHEMA)
    write_word_index(lines_df, RULES, tmp_path / "index", lines_per_block=10)
    expected = [
        ("king", "long", 1, 4, [1, 25]),
        ("king", None, 2, 2, [3]),
        ("king", None, 3, 1, [13]),
        ("queen", "padded", 1, 2, [2]),
        ("queen", "long", 2, 1, [25]),
        ("queen", "padded", 3, 1, []),
    ]
    assert_same_rows(read_word_index(spark, tmp_path / "index"), expected)
    assert_same_rows(
        read_blocks(spark, tmp_path / "index").select("doc"), [("long",)] * 4
    )


def test_reads_unpartitioned_index(spark, frame, tmp_path):
    entries = [("king", "long", 1, 2, None), ("king", "short", 2, 1, [4])]
    blocks = [("king", "long", 0, 1, [1]), ("king", "long", 1, 1, [9_000])]
    frame(entries, word_index._ENTRIES_SCHEMA).write.parquet(str(tmp_path / "entries"))
    frame(blocks, word_index._BLOCKS_SCHEMA).write.parquet(str(tmp_path / "blocks"))
    expected = [("king", "long", 1, 2, [1, 9_000]), ("king", "short", 2, 1, [4])]
    assert_same_rows(read_word_index(spark, tmp_path), expected)
