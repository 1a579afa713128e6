"""Test that the task count scales with input size while task size stays bounded."""

from __future__ import annotations

import pytest

from lexitally import count_words
from lexitally.session import get_shuffle_partitions
from lexitally.sources import tables
from lexitally.storage import scratch
from tests.support import RULES, assert_same_rows

TASK_BYTES = 2_048


@pytest.fixture
def stored_lines(spark, tmp_path, monkeypatch):
    """Lower the text bytes per task and return a function that writes N one-line documents."""
    for module in (scratch, tables):
        monkeypatch.setattr(module, "TEXT_BYTES_PER_TASK", TASK_BYTES, raising=False)

    def write_docs(num_docs):
        lines_df = spark.range(num_docs, numPartitions=1)
        lines_df = lines_df.selectExpr(
            "md5(string(id)) AS doc", "'king queen king' AS line"
        )
        return scratch.write_table(lines_df, tmp_path / str(num_docs))

    return write_docs


@pytest.mark.parametrize("count", [count_words])
def test_rows_per_task_stay_bounded_as_input_grows(spark, stored_lines, count):
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = get_shuffle_partitions(spark)
    for num_docs in (100 * cores, 400 * cores):
        lines_df = stored_lines(num_docs)
        counts_df = count(lines_df, RULES, ["doc"])
        expected = [
            (doc, *x)
            for doc, _ in lines_df.collect()
            for x in (("king", 2), ("queen", 1))
        ]
        assert_same_rows(counts_df, expected)
        rows_per_task_df = (
            scratch.materialize(counts_df).groupBy("_metadata.file_name").count()
        )
        assert max(row["count"] for row in rows_per_task_df.collect()) < 200
    assert get_shuffle_partitions(spark) == shuffle_partitions


def test_single_file_is_repartitioned_by_size(spark, stored_lines):
    cores = spark.sparkContext.defaultParallelism
    assert (
        tables.spread(stored_lines(400 * cores), "doc").rdd.getNumPartitions()
        > 4 * cores
    )
