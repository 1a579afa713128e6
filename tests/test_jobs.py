"""Test batch job outputs and behaviour on reruns and failures."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from lexitally.jobs.archives import merge_shards, rebuild_reports, recover_counts
from lexitally.jobs.resumable import ResumableCorpusJob
from lexitally.sources.tables import SCHEMAS
from tests.support import (
    COUNTS_SCHEMA,
    LINES_SCHEMA,
    PLAY_LINES,
    RULES,
    assert_same_rows,
    make_timestamp,
    read_part_files,
    rows,
)

HYPHENS = "-" * 27


@pytest.fixture
def play(frame):
    return frame(PLAY_LINES, LINES_SCHEMA)


@pytest.fixture
def unreadable(play):
    """Return a DataFrame that raises an error when its ``line`` column is evaluated."""
    return play.withColumn("line", raise_error("the corpus was read").cast("string"))


class TestResumableJob:
    @pytest.fixture
    def job(self, spark, tmp_path):
        def make_job(corpus_id="plays", rules=RULES):
            return ResumableCorpusJob(spark, tmp_path / "state", corpus_id, rules)

        return make_job

    def test_partially_written_counts_are_not_reused(
        self, job, play, unreadable, tmp_path
    ):
        with pytest.raises(PySparkException):
            job().count(unreadable)
        with pytest.raises(FileNotFoundError):
            job().finish(tmp_path / "out")
        job().count(play)
        assert job().is_counted()

    def test_counts_are_not_reused_for_different_rules_or_corpus(self, job, play):
        job().count(play)
        assert not job(rules=replace(RULES, case_sensitive=True)).is_counted()
        assert not job(corpus_id="sonnets").is_counted()


def test_merge_shards_quarantines_invalid_rows_with_reason(spark, frame, tmp_path):
    invalid_rows = [
        (2, None, "king", 1, "missing doc"),
        (2, "a", None, 1, "missing word"),
        (2, "a", "", 1, "missing word"),
        (2, "a", "king", None, "missing count"),
        (2, "a", "king", -7, "count below 1"),
    ]
    shards = [(1, "a", "king", 2), (1, "a", "king", 2), (2, "a", "King", 1)]
    shards += [row[:-1] for row in invalid_rows]
    merged_df = merge_shards(frame(shards, SCHEMAS["shard_counts"]), tmp_path / "out")
    assert_same_rows(merged_df, [("a", "king", 4), ("a", "King", 1)])
    assert_same_rows(spark.read.parquet(str(tmp_path / "out/quarantine")), invalid_rows)


@pytest.fixture
def archived(frame):
    """Return archived frequency lines, including synthetic malformed ones."""
    lines = [
        (1, "corpus", 0, 1, "2\tnan"),
        (1, "corpus", 0, 2, None),
        (1, "corpus", 0, 3, "007\tbond"),
        (1, "doc", 10, 1, "1\tlater.txt nan"),
        (1, "doc", 2, 1, "1\tnameless"),
        (1, "doc", 2, 2, "1\ta b.txt nan"),
    ]
    return frame(lines, SCHEMAS["frequency_lines"])


def test_malformed_lines_are_quarantined_with_their_position(spark, archived, tmp_path):
    assert recover_counts(archived, tmp_path / "out").count() == 4
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")).drop("reason"),
        [(1, "corpus", 0, 2, None), (1, "doc", 2, 1, "1\tnameless")],
    )


def test_rebuilds_one_report_per_run_and_layout(archived, tmp_path):
    rebuild_reports(archived, tmp_path / "out")
    run_dir = tmp_path / "out/reports/run_id=1"
    assert read_part_files(run_dir / "layout=corpus") == "1: nan,2\n2: bond,007\n"
    expected_doc_report = (
        f"a b.txt\n1: nan,1\n{HYPHENS}\nlater.txt\n1: nan,1\n{HYPHENS}\n"
    )
    assert read_part_files(run_dir / "layout=doc") == expected_doc_report
