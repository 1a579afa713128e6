"""Pure-Python reference implementations of the word rules, and helpers for comparing results."""

from __future__ import annotations

import codecs
import gzip
import math
import re
import string
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from lexitally import ASCII_PUNCTUATION, WordList, WordRules
from lexitally.sources.tables import SCHEMAS

LINES_SCHEMA = SCHEMAS["corpus_lines"]
COUNTS_SCHEMA = "word string, cnt bigint"
DOC_COUNTS_SCHEMA = "doc string, word string, cnt bigint"

STOP_WORDS = ("and", "the", "yourselves")
RULES = WordRules(ASCII_PUNCTUATION, WordList.of(STOP_WORDS))

PLAY_LINES = [
    ("a.txt", 1, "The KING, the king's men!"),
    ("a.txt", 2, "Thou art 1599 -42 +7 boe00 yourselves"),
    ("a.txt", 3, ""),
    ("b.txt", 1, "King\tand queen; QUEEN ox éa nan"),
    ("b.txt", 2, "3.14 well-met thou"),
    ("c.txt", 1, "the 12 ox"),
]
PLAY_COUNTS = [("king", 3), ("queen", 2), ("thou", 2)] + [
    (word, 1) for word in "art boe00 men met nan well éa".split()
]

_TOKEN_PATTERN = re.compile(f"[^{re.escape(string.punctuation)} \t\n\r\f]+")


def make_timestamp(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def naive_tokenize(line: str | None) -> list[str]:
    """Split a line into lowercase tokens on ASCII punctuation and whitespace."""
    return _TOKEN_PATTERN.findall((line or "").lower())


def naive_extract_words(line: str | None, stop_words=STOP_WORDS) -> list[str]:
    """Tokenize with :func:`naive_tokenize`, dropping short tokens, numbers and stop words."""
    return [
        token
        for token in naive_tokenize(line)
        if len(token.encode()) >= 3
        and not token.encode().isdigit()
        and token not in stop_words
    ]


def naive_rank_words(
    counts: Counter, k: int | None = 100
) -> list[tuple[int, str, int]]:
    """Return ``(rank, word, count)`` for the top ``k`` words."""
    sorted_counts = sorted(
        counts.items(), key=lambda item: (-item[1], item[0].encode())
    )
    return [(rank, word, cnt) for rank, (word, cnt) in enumerate(sorted_counts[:k], 1)]


def naive_decode_lines(file_name: str, content: bytes) -> list[str]:
    """Decode a raw input file into lines. Hidden files yield no lines."""
    if file_name.startswith(("_", ".")):
        return []
    content = gzip.decompress(content) if file_name.endswith(".gz") else content
    lines = content.removeprefix(codecs.BOM_UTF8).splitlines()
    return [line.decode(errors="replace") for line in lines]


def read_table_rows(data_dir: Path, table_name: str) -> list[dict]:
    """Read all rows of a collection table as dicts."""
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def naive_count_doc_words(data_dir: Path) -> dict[str, Counter]:
    """Count words per document in a collection, omitting documents with no words."""
    stop_words = {row["word"] for row in read_table_rows(data_dir, "stop_words")}
    counts: dict[str, Counter] = {}
    for row in read_table_rows(data_dir, "corpus_lines"):
        if words := naive_extract_words(row["line"], stop_words):
            counts.setdefault(row["doc"], Counter()).update(words)
    return counts


def _arrow_to_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def rows(df) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order, with timestamps in UTC."""
    return _arrow_to_rows(df.toArrow())


def assert_same_rows(actual_df, expected) -> None:
    """Assert that a DataFrame has the expected rows, ignoring order and floating-point error."""

    def sort_key(row):
        return repr(
            [value for value in row if not isinstance(value, float | datetime)]
        ), [value for value in row if isinstance(value, datetime)]

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
        return left == right

    actual_rows = sorted(rows(actual_df), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(is_close, *pair))
    ]
    assert not mismatches[:3]
    assert len(actual_rows) == len(expected_rows)
    assert {len(row) for row in actual_rows} == {len(row) for row in expected_rows}


def assert_matches_sql(actual_df, query: str, data_dir: Path) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query over the same tables."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = conn.sql(query).to_arrow_table()
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, _arrow_to_rows(expected))


def read_part_files(folder: Path) -> str:
    """Return the contents of a directory's part files, concatenated in file name order."""
    return b"".join(
        part.read_bytes() for part in sorted(folder.glob("part-*"))
    ).decode()


def get_physical_plan(df) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write inside the ``with`` block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Return the number of rows that Spark tasks read from files while ``action`` runs."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Spark evicts skipped stages from the status store first. They read no rows, so ignore them.
    retained_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in retained_ids
    )
