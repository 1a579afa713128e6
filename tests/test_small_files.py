"""Test that listing and reading files directly in tasks matches Spark's text source."""

from __future__ import annotations

import gzip
import io

import pytest
from pyspark.sql import DataFrameReader

from lexitally.sources.counts import scan_frequency_table
from lexitally.sources.small_files import _split_lines
from tests.support import assert_same_rows


@pytest.mark.parametrize("size", range(1, 12))
def test_each_line_belongs_to_exactly_one_split(size):
    text = b"\xef\xbb\xbfone\r\ntwo\n\nthree\rfour\na much longer line\nlast"
    offsets = range(0, len(text), size)
    actual = [
        line
        for start in offsets
        for line in _split_lines(io.BytesIO(text), start, start + size)
    ]
    assert actual == text[3:].splitlines()


def test_part_files_are_ranked_in_filename_order_with_either_reader(
    spark, tmp_path, monkeypatch
):
    (partition_dir := tmp_path / "doc=a").mkdir()
    (partition_dir / "part-1.txt").write_text("1\ta thou\n")
    (partition_dir / "part-0.txt").write_text("3\ta king\n2\ta queen\n")
    (partition_dir / "_notes.txt").write_text("hidden\n")
    expected = [("a", 1, 3, "king"), ("a", 2, 2, "queen"), ("a", 3, 1, "thou")]
    with monkeypatch.context() as patcher:
        patcher.delattr(DataFrameReader, "text")
        assert_same_rows(scan_frequency_table(spark, tmp_path, True, True), expected)
    (partition_dir / "part-2.txt.gz").write_bytes(gzip.compress(b"1\ta yonder\n"))
    expected.append(("a", 4, 1, "yonder"))
    assert_same_rows(scan_frequency_table(spark, tmp_path, True, True), expected)
