"""Test that large tables get more shuffle partitions than the session default, with equal results."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from lexitally.analysis.rule_effects import stop_word_candidates, count_stop_word_hits
from lexitally.analysis.sketches import rate_quantiles
from lexitally.analysis.vocabulary import compute_vocabulary_growth, heaps_fit, fit_zipf
from lexitally.learning.authorship import attribute_authors
from lexitally.operators import lookups
from lexitally.operators.counts import count_words, invert_counts
from lexitally.operators.ranking import rank_words, sort_by_frequency, top_k_with_ties
from lexitally.session import get_shuffle_partitions
from lexitally.storage import scratch
from lexitally.storage.paths import read_parquet
from tests.support import (
    DOC_COUNTS_SCHEMA,
    RULES,
    assert_same_rows,
    get_physical_plan,
    rows,
    written_plans,
)


@pytest.fixture(scope="module")
def doc_counts(spark):
    """Materialize skewed counts: 60 small documents and one large one with half of all rows."""
    counts_df = spark.range(6_000, numPartitions=4).selectExpr(
        "if(id < 3000, 'huge', concat('doc', id div 50)) AS doc",
        "concat('word', if(id < 3000, id, id % 50 + id div 200)) AS word",
        "1 + pmod(xxhash64(id), 9) AS cnt",
    )
    return scratch.materialize(counts_df)


@pytest.fixture
def widened_shuffles(spark, monkeypatch, as_if_large):
    """Return a helper that reports the keys of shuffles that scale up for large input.

    The helper runs a transform twice, the second time with a lower per-task size limit to
    simulate a large table, and asserts that both runs return the same rows.
    """

    def get_scaled_shuffle_keys(transform, df):
        expected = rows(transform(df))
        num_tasks = 3 * max(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        monkeypatch.setattr(
            scratch,
            "TEXT_BYTES_PER_TASK",
            scratch.estimate_source_bytes(df) // num_tasks,
        )
        with written_plans() as plans:
            result_df = transform(df)
        plan_text = "\n".join([*plans, get_physical_plan(result_df)])
        assert expected
        assert_same_rows(result_df, expected)
        shuffles = re.findall(r"Exchange \w+partitioning\((.*), (\d+)\)", plan_text)
        return {
            " ".join(re.findall(r"(\w+)#", key))
            for key, n in shuffles
            if int(n) >= num_tasks
        }

    return get_scaled_shuffle_keys


def test_heaps_fit_scales_word_shuffle(doc_counts, widened_shuffles):
    assert "word" in widened_shuffles(heaps_fit, doc_counts)


def test_vocabulary_growth_scales_word_shuffle(frame, doc_counts, widened_shuffles):
    years_df = frame([("doc70", 1700), ("huge", 1800)], "doc string, written_year int")
    assert "word" in widened_shuffles(
        lambda df: compute_vocabulary_growth(df, years_df), doc_counts
    )


def test_rate_quantiles_scales_word_and_doc_shuffles(doc_counts, widened_shuffles):
    assert {"word", "doc _salt"} <= widened_shuffles(rate_quantiles, doc_counts)


@pytest.mark.parametrize("hot", ["'huge'", "NULL"])
def test_join_salts_hot_and_null_keys_across_partitions(
    frame, doc_counts, widened_shuffles, hot
):
    skewed_df = doc_counts.withColumn("doc", expr(f"if(doc = 'huge', {hot}, doc)"))
    tags_df = frame(
        [("huge", 1), ("doc70", 2), ("doc70", 3), (None, 4)], "doc string, tag int"
    )

    def join_tags(df):
        return lookups.join_in_bounded_tasks(df, tags_df, "doc", how="left")

    assert "doc _salt" in widened_shuffles(join_tags, skewed_df)
    joined_rows = rows(join_tags(skewed_df).select("*", spark_partition_id()))
    assert_same_rows(
        skewed_df.join(tags_df, "doc", "left"), [row[:-1] for row in joined_rows]
    )
    partition_ids = [row[-1] for row in joined_rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(joined_rows) / 6


def test_author_attribution_scales_feature_shuffles(
    frame, doc_counts, widened_shuffles
):
    labels_df = frame(
        [(f"doc{n}", f"pen{n % 3}") for n in range(60, 90)], "doc string, author string"
    )
    shuffle_keys = widened_shuffles(
        lambda df: attribute_authors(df, labels_df), doc_counts
    )
    assert {"word", "doc"} <= shuffle_keys


def test_top_k_with_ties_scales_rank_and_join_shuffles(doc_counts, widened_shuffles):
    shuffle_keys = widened_shuffles(
        lambda df: top_k_with_ties(df, 10, ["doc"]), doc_counts
    )
    assert {"doc cnt", "doc cnt _salt"} <= shuffle_keys


def test_rank_words_scales_sort_and_numbering_shuffles(doc_counts, widened_shuffles):
    shuffle_keys = widened_shuffles(lambda df: rank_words(df, ["doc"]), doc_counts)
    assert {"doc cnt word", "_run _salt"} <= shuffle_keys


def test_sort_by_frequency_scales_shuffle_and_sorts_globally(
    doc_counts, widened_shuffles
):
    shuffle_keys = widened_shuffles(
        lambda df: sort_by_frequency(df, ["doc"]), doc_counts
    )
    assert "doc cnt word" in shuffle_keys
    expected = sorted(rows(doc_counts), key=lambda row: (row[0], -row[2], row[1]))
    assert rows(sort_by_frequency(doc_counts, ["doc"])) == expected


def test_stop_word_candidates_scales_word_and_doc_shuffles(
    doc_counts, widened_shuffles
):
    assert {"word", "word _salt", "doc _salt"} <= widened_shuffles(
        stop_word_candidates, doc_counts
    )


@pytest.fixture
def one_file(spark, tmp_path):
    """Return a helper that writes and reads back one Parquet file with a given row group size.

    The file has 4,000 lines, including nulls and duplicates.
    """

    def write_and_read(row_group_size):
        lines_df = spark.range(4_000).selectExpr(
            "if(id < 2000, 'huge', md5(string(id div 4))) AS doc",
            "if(id % 7 = 0, NULL, concat('the king ', md5(string(id div 2)))) AS line",
        )
        path = tmp_path / "100% of a+b [é].parquet"
        pq.write_table(lines_df.toArrow(), path, row_group_size=row_group_size)
        return read_parquet(spark, path)

    return write_and_read


@pytest.mark.parametrize("count", [count_words])
@pytest.mark.parametrize("lines_per_group, is_dealt_out", [(4_000, True), (20, False)])
def test_word_count_repartitions_only_large_row_groups(
    one_file, widened_shuffles, count, lines_per_group, is_dealt_out
):
    lines_df = one_file(lines_per_group)
    shuffle_keys = widened_shuffles(lambda df: count(df, RULES, ["doc"]), lines_df)
    assert ("doc line" in shuffle_keys) == is_dealt_out


def test_count_stop_word_hits_repartitions_large_row_group(
    frame, one_file, widened_shuffles
):
    stop_words_df = frame([("the",)], "word string")
    shuffle_keys = widened_shuffles(
        lambda df: count_stop_word_hits(df, stop_words_df, RULES), one_file(4_000)
    )
    assert "doc line" in shuffle_keys


def test_per_document_zipf_fit_scales_shuffles(doc_counts, widened_shuffles):
    shuffle_keys = widened_shuffles(lambda df: fit_zipf(df, ["doc"]), doc_counts)
    assert {"doc cnt", "doc start"} <= shuffle_keys


def test_invert_counts_adds_no_shuffle_after_word_count(one_file, widened_shuffles):
    def count_and_invert(df):
        return invert_counts(count_words(df, RULES, ["doc"]), ["doc"])

    lines_df = one_file(4_000)
    assert widened_shuffles(count_and_invert, lines_df) == {"doc line", "doc word"}
    assert not re.search(
        "Exchange|Sort|Aggregate\\(", get_physical_plan(count_and_invert(lines_df))
    )
