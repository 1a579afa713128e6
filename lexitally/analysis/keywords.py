"""Keyword extraction for documents and groups, using TF-IDF and log-likelihood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ln, when

from lexitally.operators.counts import (
    doc_frequencies,
    merge_counts,
    count_docs,
    total_count,
)
from lexitally.operators.lookups import join_lookup
from lexitally.operators.ordering import top_k_rows
from lexitally.operators.ranking import DEFAULT_TOP
from lexitally.storage.scratch import materialize


def extract_tf_idf_keywords(doc_counts: DataFrame, k: int = 20) -> DataFrame:
    """Return each document's top ``k`` words by TF-IDF, ``cnt * ln(documents / doc_cnt)``.

    Scores are rounded to 8 decimals for ranking, so floating-point error does not break ties.
    """
    doc_counts = materialize(doc_counts)
    score = col("cnt") * ln(count_docs(doc_counts) / col("doc_cnt"))
    # doc_cnt is already the row count per word, so the join can reuse it to detect hot keys.
    joined = join_lookup(
        doc_counts, doc_frequencies(doc_counts), "word", sizes="doc_cnt"
    )
    scored = joined.withColumn("score", score)
    ranked = top_k_rows(scored, [F.round("score", 8).desc(), "word"], k, ["doc"])
    return ranked.select("doc", "rank", "word", "cnt", "doc_cnt", "score")


def extract_log_likelihood_keywords(
    counts: DataFrame, group_col: str, k: int = DEFAULT_TOP
) -> DataFrame:
    """Return each group's ``k`` most overrepresented words relative to all other groups combined.

    The score is Rayson and Garside's log-likelihood statistic, rounded to 6 decimals for ranking.
    """
    counts = materialize(counts)
    total = total_count(counts)
    word_totals = merge_counts(counts).withColumnRenamed("cnt", "word_total")
    group_sizes = counts.groupBy(group_col).agg(F.sum("cnt").alias("size"))

    group_cnt = col("cnt")
    other_cnt = col("other_cnt")
    group_size = col("size")
    other_size = total - col("size")
    corpus_rate = col("word_total") / total
    group_term = group_cnt * ln(group_cnt / (group_size * corpus_rate))
    other_term = when(
        other_cnt > 0, other_cnt * ln(other_cnt / (other_size * corpus_rate))
    ).otherwise(0.0)
    # Cast to decimal because the product of two counts overflows 64 bits in a large corpus.
    is_overrepresented = (
        group_cnt.cast("decimal(19)") * other_size
        > other_cnt.cast("decimal(19)") * group_size
    )
    scored = (
        join_lookup(join_lookup(counts, word_totals, "word"), group_sizes, group_col)
        .withColumn("other_cnt", col("word_total") - group_cnt)
        .where(is_overrepresented)
        .withColumn("score", 2 * (group_term + other_term))
    )
    ranked = top_k_rows(scored, [F.round("score", 6).desc(), "word"], k, [group_col])
    return ranked.select(group_col, "rank", "word", "cnt", "other_cnt", "score")
