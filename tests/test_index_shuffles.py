"""Test the shuffles performed when building the word index."""

from __future__ import annotations

from lexitally.analysis.word_index import read_word_index, write_word_index
from tests.support import LINES_SCHEMA, RULES, assert_same_rows, written_plans


def test_postings_aggregate_without_shuffle_and_ranking_reuses_range_partitioning(
    spark, frame, tmp_path
):
    lines = [(f"doc{n:02}", 7, f"king word{n // 2}") for n in range(60)]
    with written_plans() as plans:
        write_word_index(frame(lines, LINES_SCHEMA), RULES, tmp_path / "index")
    (aggregation_plan,) = (plan for plan in plans if "collect_set" in plan)
    assert "Exchange" not in aggregation_plan.partition("Generate")[0]
    post_shuffle_plan, _, shuffle_plan = plans[-1].partition("Exchange ")
    assert "Window [row_number" in post_shuffle_plan and shuffle_plan.startswith(
        "rangepartitioning(word"
    )
    expected = [
        (word, f"doc{n:02}", rank, 1, [7])
        for n in range(60)
        for word, rank in (("king", n + 1), (f"word{n // 2}", n % 2 + 1))
    ]
    assert_same_rows(read_word_index(spark, tmp_path / "index"), expected)
