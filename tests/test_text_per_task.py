"""Test that per-document counting bounds the text bytes per task for any file layout."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from lexitally.analysis.rule_effects import count_stop_word_hits
from lexitally.operators import tokens
from lexitally.operators.counts import count_words, invert_counts
from lexitally.storage import scratch
from lexitally.storage.paths import read_parquet
from tests.support import (
    RULES,
    assert_same_rows,
    naive_extract_words,
    rows,
    written_plans,
)

TASK_BYTES = 8_192
MAX_TEXT_BYTES = 8 * TASK_BYTES
SCHEMA = pa.schema({"doc": pa.string(), "line": pa.string()})


def generate_distinct_lines(start, stop):
    """Generate synthetic lines that compress poorly."""
    return [(f"doc{n // 9}", sha256(b"%d" % n).hexdigest()) for n in range(start, stop)]


@pytest.fixture
def copies(spark):
    """Return synthetic documents with the same long line, so they compress to tiny files."""
    line = "the " + " ".join(f"word{n}" for n in range(100))
    return [
        (f"doc{n}", line)
        for n in range(200 * max(spark.sparkContext.defaultParallelism, 8))
    ]


@pytest.fixture
def store(spark, tmp_path, monkeypatch):
    """Lower the text bytes per task and return a writer of one Parquet file per list of lines."""
    monkeypatch.setattr(scratch, "TEXT_BYTES_PER_TASK", TASK_BYTES)

    def write_files(*files, lines_per_group=None):
        for file_idx, lines in enumerate(files):
            table = pa.table(list(zip(*lines)), schema=SCHEMA)
            path = tmp_path / f"{file_idx}.parquet"
            pq.write_table(
                table, path, row_group_size=lines_per_group, write_statistics=False
            )
        return read_parquet(spark, tmp_path)

    return write_files


@pytest.fixture
def text_per_task(monkeypatch):
    """Provide a function that runs a step and returns its result and bytes tokenized per task."""
    tokenize = tokens.tokenize
    materialize = scratch.materialize
    captured_dfs, task_sizes = [], []

    def record_task_sizes():
        by_task = (
            captured_dfs.pop()
            .select(spark_partition_id().alias("task"), "line")
            .groupBy("task")
        )
        task_sizes.extend(
            size for _, size in rows(by_task.agg(F.sum(octet_length("line"))))
        )

    def spy_tokenize(lines, patterns):
        captured_dfs.append(lines)
        return tokenize(lines, patterns)

    def spy_materialize(df):
        record_task_sizes()
        return materialize(df)

    def run(step):
        monkeypatch.setattr(tokens, "tokenize", spy_tokenize)
        monkeypatch.setattr(scratch, "materialize", spy_materialize)
        result = step()
        if captured_dfs:
            record_task_sizes()
        return result, task_sizes

    return run


def build_inverted_counts(lines_df):
    return invert_counts(count_words(lines_df, RULES, ["doc"]), ["doc"])


def compute_expected_inverted_counts(lines_df):
    counts = Counter(
        (doc, word)
        for doc, line in rows(lines_df)
        for word in naive_extract_words(line)
    )
    return [(cnt, doc, word) for (doc, word), cnt in counts.items()]


@pytest.mark.parametrize(
    "lines_per_group, partitions, is_dealt_out",
    [(20, None, False), (None, None, True), (20, 4, True)],
)
def test_task_size_is_bounded_for_compressible_text(
    store, copies, text_per_task, lines_per_group, partitions, is_dealt_out
):
    edge_cases = [copies[0], (None, "king"), ("doc0", None)]
    lines_df = store(copies + edge_cases, lines_per_group=lines_per_group)
    if partitions:
        lines_df = lines_df.repartition(partitions, "doc")
    with written_plans() as plans:
        counts_df, task_sizes = text_per_task(lambda: build_inverted_counts(lines_df))
    assert max(task_sizes) <= MAX_TEXT_BYTES
    assert len(counts_df.inputFiles()) >= sum(task_sizes) / MAX_TEXT_BYTES
    assert ("REPARTITION_BY_NUM" in plans[0]) == is_dealt_out
    assert_same_rows(counts_df, compute_expected_inverted_counts(lines_df))


def test_task_size_is_bounded_for_large_row_group_among_small_files(
    store, text_per_task
):
    small_files = [
        generate_distinct_lines(start, start + 50) for start in range(0, 1_500, 50)
    ]
    lines_df = store(generate_distinct_lines(1_000, 4_000), *small_files)
    counts_df, task_sizes = text_per_task(lambda: build_inverted_counts(lines_df))
    assert max(task_sizes) <= MAX_TEXT_BYTES
    assert_same_rows(counts_df, compute_expected_inverted_counts(lines_df))


def test_stop_word_hits_bound_task_size_for_compressible_text(
    frame, store, copies, text_per_task
):
    stop_words_df = frame([("the",)], "word string")
    hits_df, task_sizes = text_per_task(
        lambda: count_stop_word_hits(store(copies), stop_words_df, RULES)
    )
    assert max(task_sizes) <= MAX_TEXT_BYTES
    assert_same_rows(
        hits_df.select("word", "hits", "doc_cnt"), [("the", len(copies), len(copies))]
    )


def test_large_table_of_null_lines_yields_no_counts(store):
    lines_df = store([(name, None) for _, name in generate_distinct_lines(0, 500)])
    assert not rows(build_inverted_counts(lines_df))
    assert not rows(build_inverted_counts(lines_df.where("doc = 'absent'")))
