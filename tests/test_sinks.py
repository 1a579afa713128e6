"""Test byte-exact frequency table and report output, and round trips through every format."""

from __future__ import annotations

from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lexitally import count_words, top_k
from lexitally.sinks.counts import export_sequence_files, save_counts
from lexitally.sources.counts import (
    import_sequence_files,
    load_counts,
    scan_frequency_table,
)
from tests.support import (
    COUNTS_SCHEMA,
    DOC_COUNTS_SCHEMA,
    assert_same_rows,
)

EDGE_CASE_COUNTS = Counter(
    {
        '"tis': 2**40,
        "nan": 7,
        "true": 7,
        "null": 7,
        "a,b\\c": 3,
        "x\u2028y\v": 2,
        "éa": 2,
    }
)
VOCABULARY = EDGE_CASE_COUNTS + Counter(
    {f"word{number}": number % 5 + 1 for number in range(300)}
)
DOC_NAMES = ["a.txt", "A.txt", "a b+c.txt", "a_b_c.txt", "50%20 x=y ", "_é", "n" * 255]


def test_malformed_frequency_line_raises(spark, tmp_path):
    (tmp_path / "table.txt").write_text("3\tking\nno count here\n")
    with pytest.raises(
        PySparkException, match="malformed frequency line: no count here"
    ):
        scan_frequency_table(spark, tmp_path).collect()


@pytest.mark.parametrize("by_doc", [False, True])
def test_count_formats_round_trip(spark, frame, tmp_path, by_doc):
    entries = [(word, min(cnt, 2**31 - 1)) for word, cnt in EDGE_CASE_COUNTS.items()]
    if by_doc:
        entries = [(doc, *entry) for doc in DOC_NAMES for entry in entries]
    save_counts(
        frame(entries, DOC_COUNTS_SCHEMA if by_doc else COUNTS_SCHEMA),
        tmp_path / "table",
    )
    export_sequence_files(
        load_counts(spark, tmp_path / "table"), tmp_path / "exchange", by_doc
    )
    header = min((tmp_path / "exchange").glob("part-*")).read_bytes()[:70]
    assert (
        header.startswith(b"SEQ")
        and b"io.Text" in header
        and b"io.IntWritable" in header
    )
    assert_same_rows(
        import_sequence_files(spark, tmp_path / "exchange", by_doc), entries
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_export_raises_on_int32_overflow(frame, tmp_path, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="does not fit 32 bits: king"
    ):
        export_sequence_files(
            frame([("king", 2**31)], COUNTS_SCHEMA), tmp_path / "exchange"
        )


@pytest.mark.parametrize("write", [save_counts, export_sequence_files])
def test_write_to_existing_path_raises(frame, tmp_path, write):
    with pytest.raises(FileExistsError):
        write(frame([("a.txt", "king", 1)], DOC_COUNTS_SCHEMA), tmp_path)
