"""Approximate statistics from sketches whose size does not grow with the vocabulary."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from lexitally.operators.counts import count_words, doc_sizes, merge_counts
from lexitally.operators.lookups import join_in_bounded_tasks
from lexitally.operators.ranking import DEFAULT_TOP, top_k
from lexitally.rules import WordRules
from lexitally.storage.scratch import compute_in_bounded_tasks, materialize

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB.
_HLL_REGISTER_BITS = 14

# A count-min row overestimates by more than total/10,000 with probability under 0.16, so the
# minimum of three rows does so with probability under 0.4%.
COUNT_MIN_WIDTH = 65_536
COUNT_MIN_DEPTH = 3

# Partial sketches are first merged in this many groups, so no single task has to merge them all.
_NUM_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(_NUM_MERGE_GROUPS))


def build_vocabulary_sketches(tokens: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of each group's distinct words."""
    return tokens.groupBy(*by).agg(
        hll_sketch_agg("word", _HLL_REGISTER_BITS).alias("sketch")
    )


def estimate_vocabulary_sizes(doc_sketches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``scope``, ``name`` and ``estimate`` for each document, each author and the corpus."""

    def estimate_sizes(sketches: DataFrame, scope: str, name: Column) -> DataFrame:
        estimate = hll_sketch_estimate("sketch").alias("estimate")
        return sketches.select(lit(scope).alias("scope"), name.alias("name"), estimate)

    def merge_sketches(sketches: DataFrame, name: Column) -> DataFrame:
        union_agg = hll_union_agg("sketch").alias("sketch")
        salt = pmod(F.hash("doc"), lit(_NUM_MERGE_GROUPS))
        return (
            sketches.groupBy(name.alias("name"), salt)
            .agg(union_agg)
            .groupBy("name")
            .agg(union_agg)
        )

    with_author = doc_sketches.join(catalog.where(col("author").isNotNull()), "doc")
    return (
        estimate_sizes(doc_sketches, "doc", col("doc"))
        .unionByName(
            estimate_sizes(
                merge_sketches(with_author, col("author")), "author", col("name")
            )
        )
        .unionByName(
            estimate_sizes(merge_sketches(doc_sketches, lit("")), "corpus", col("name"))
        )
    )


def find_frequent_words(
    tokens: DataFrame, support: float = 1e-3, error: float = 1e-4
) -> DataFrame:
    """Return ``word``, ``estimate`` and ``total`` for words with a count above ``support * total``.

    Uses Spark's frequent-items (Misra-Gries) sketch. It never underestimates and overestimates by
    at most ``error * total``, so words within that margin of the threshold may be false positives.
    """
    # A sketch that tracks m items has an error of at most 2.625 / m of the total.
    max_tracked = math.ceil(3 / error)
    max_results = math.ceil(1 / (support - error))
    return (
        tokens.withColumn("part", _merge_group())
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
            count("*").alias("total"),
        )
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_results})")).alias(
                "word", "estimate"
            ),
            "total",
        )
        .where(col("estimate") > support * col("total"))
    )


def _explode_count_min_cells(df: DataFrame) -> DataFrame:
    # Seed the hash with the row index so the sketch rows are independent.
    buckets = [
        pmod(xxhash64(lit(row), "word"), lit(COUNT_MIN_WIDTH)) + row * COUNT_MIN_WIDTH
        for row in range(COUNT_MIN_DEPTH)
    ]
    return df.withColumn("cell", explode(array(*buckets)))


def build_count_min_sketch(tokens: DataFrame) -> DataFrame:
    """Build a count-min sketch as a table of ``cell`` and ``cnt``, mergeable by summing cells."""
    return _explode_count_min_cells(tokens).groupBy("cell").agg(count("*").alias("cnt"))


def query_count_min_sketch(sketch: DataFrame, query_words: DataFrame) -> DataFrame:
    """Return each ``word``, its upper-bound ``estimate`` and the exact ``total`` of all words."""
    first_row = sketch.where(col("cell") < COUNT_MIN_WIDTH)
    return (
        _explode_count_min_cells(query_words)
        .join(sketch, "cell", "left")
        .groupBy("word")
        .agg(F.min(zeroifnull("cnt")).alias("estimate"))
        .withColumn("total", first_row.agg(zeroifnull(F.sum("cnt"))).scalar())
    )


def rate_quantiles(
    doc_counts: DataFrame, k: int = DEFAULT_TOP, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of each top word's relative frequency per document.

    Only the ``doc_cnt`` documents containing the word are included. Each ``rate`` is an observed
    value with a rank error of at most 0.1% of those documents.
    """
    doc_counts = materialize(doc_counts)
    top_words = broadcast(top_k(compute_in_bounded_tasks(merge_counts(doc_counts)), k))
    top_word_counts = doc_counts.join(top_words, "word", "left_semi")
    rate = col("cnt") / col("occurrences")
    quantiles = percentile_approx(rate, [percent / 100 for percent in percents], 1_000)
    exploded_quantiles = inline(arrays_zip(lit(list(percents)), "rates"))
    return (
        join_in_bounded_tasks(top_word_counts, doc_sizes(doc_counts), "doc")
        .groupBy("word")
        .agg(quantiles.alias("rates"), count("*").alias("doc_cnt"))
        .select("word", exploded_quantiles.alias("quantile_percent", "rate"), "doc_cnt")
    )


def estimate_top_words(
    lines: DataFrame,
    rules: WordRules,
    sampling_factor: int = 10,
    k: int = DEFAULT_TOP,
    seed: int = 0,
) -> DataFrame:
    """Return the top words in a ``1 / sampling_factor`` sample of the lines.

    Counts are scaled up as ``estimate``. Lines are sampled by hashing their document and line
    number, so the sample does not depend on partitioning, row order or task retries.
    """
    uniform_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc", "line_no"), 11
    ) / float(2**53)
    top_words = top_k(
        count_words(lines.where(uniform_hash < 1 / sampling_factor), rules), k
    )
    return top_words.select(
        "rank", "word", (col("cnt") * sampling_factor).alias("estimate")
    )
