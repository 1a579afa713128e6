"""Test the physical plan properties that the main queries rely on to scale."""

from __future__ import annotations

import random
import string

import pytest

from lexitally import WordList, count_words, rank_words, top_k
from lexitally.analysis.cooccurrence import count_phrases
from lexitally.operators.lookups import join_lookup
from lexitally.operators.tokens import words_with_positions
from lexitally.plans.collection import Collection
from lexitally.session import get_broadcast_threshold
from lexitally.storage.scratch import materialize, stored_bytes
from tests.support import COUNTS_SCHEMA, DOC_COUNTS_SCHEMA, get_physical_plan


@pytest.fixture(scope="module")
def collection(spark, data_root):
    return Collection(spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def lines(collection):
    return collection.table("corpus_lines")


@pytest.fixture(scope="module")
def rules(collection):
    return collection.report_rules()


def test_corpus_ranking_uses_one_scan_one_regex_and_one_shuffle(lines, rules):
    plan = get_physical_plan(top_k(count_words(lines, rules)))
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("regexp_extract_all") == 1 and "regexp_replace" not in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "TakeOrderedAndProject(limit=100" in plan
    assert "Python" not in plan and "Join" not in plan


def test_filters_run_before_the_shuffle(lines, rules):
    after_shuffle, before_shuffle = get_physical_plan(count_words(lines, rules)).split(
        "Exchange"
    )
    assert "INSET" in before_shuffle and "Filter" not in after_shuffle


def test_top_k_by_doc_applies_partial_limit_before_shuffling_by_doc(lines, rules):
    plan = get_physical_plan(top_k(count_words(lines, rules, ["doc"]), by=["doc"]))
    _, between_shuffles, _ = plan.split("Exchange")
    assert "100, Partial" in between_shuffles


def test_positions_and_phrases_tokenize_once_without_extra_shuffles(lines, rules):
    positions_plan = get_physical_plan(words_with_positions(lines, rules))
    phrases_plan = get_physical_plan(count_phrases(lines, rules))
    assert "Exchange" not in positions_plan and phrases_plan.count("Exchange") == 1
    assert (
        positions_plan.count("regexp_extract_all")
        == phrases_plan.count("regexp_extract_all")
        == 1
    )


def test_lookup_is_broadcast_only_within_threshold(collection, lines, configure):
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(lines, collection.catalog(), "doc")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "100")
    plan = get_physical_plan(join_lookup(lines, collection.catalog(), "doc"))
    assert any(
        "SortMergeJoin" in line and "_salt" in line for line in plan.splitlines()
    )


def test_highly_compressed_large_table_is_not_broadcast(spark):
    compressible_df = spark.range(3_000_000).selectExpr(
        "id div 1000 AS doc", "id % 1000 AS cnt"
    )
    lookup_df = materialize(compressible_df)
    assert stored_bytes(lookup_df) < get_broadcast_threshold(spark)
    joined_df = join_lookup(lookup_df.limit(10), lookup_df, "doc", "cnt")
    assert "SortMergeJoin" in get_physical_plan(joined_df)


class TestAdaptiveSkewJoins:
    """These joins are not salted, so their plans must qualify for AQE skew join optimization."""

    @pytest.fixture
    def skewed(self, spark, configure, as_if_large):
        configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
        configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
        configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
        key_expr = "if(id % 10 = 0, string(id), 'hot')"
        ids_df = spark.range(20_000, numPartitions=8)
        return ids_df.selectExpr(
            f"{key_expr} AS doc", f"{key_expr} AS word", "id AS cnt"
        )

    def test_long_word_list_uses_skew_join(self, frame, skewed):
        long_list = WordList.from_table(
            frame([("hot",), ("10",)], "word string"), max_inline=1
        )
        flagged_df = long_list.flag(skewed, "listed")
        assert sum(row.listed for row in flagged_df.collect()) == 18_001
        assert "skew=true" in get_physical_plan(flagged_df)
