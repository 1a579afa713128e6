"""Ranking words by frequency. Ties are broken by UTF-8 byte order, so results are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, when

from lexitally.operators.counts import count_spectrum
from lexitally.operators.lookups import join_in_bounded_tasks
from lexitally.operators.ordering import top_k_rows, number_rows
from lexitally.storage.scratch import materialize, sort_in_bounded_tasks

DEFAULT_TOP = 100


def frequency_order() -> list[Column]:
    """Return the sort order: most frequent first, with ties broken by word."""
    return [desc("cnt"), asc("word")]


def sort_by_frequency(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort by group, then by frequency. A large group spans several ordered partitions."""
    return sort_in_bounded_tasks(counts, *by, *frequency_order())


def rank_words(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank the whole vocabulary of each group from 1, without gaps or duplicate ranks."""
    return number_rows(counts, frequency_order(), by).select(*by, "rank", "word", "cnt")


def top_k(counts: DataFrame, k: int = DEFAULT_TOP, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``k`` most frequent words, ranked. Ties at the cutoff are truncated."""
    return top_k_rows(counts, frequency_order(), k, by).select(
        *by, "rank", "word", "cnt"
    )


def ranked_spectrum(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count spectrum with ``words_ahead``, the group's number of more frequent words."""
    frequency_window = Window.partitionBy(*by).orderBy(desc("cnt"))
    words_ahead = F.sum("word_cnt").over(frequency_window) - col("word_cnt")
    return count_spectrum(counts, by).withColumn("words_ahead", words_ahead)


def top_k_with_ties(
    counts: DataFrame, k: int = DEFAULT_TOP, by: Sequence[str] = ()
) -> DataFrame:
    """Return the words with rank up to ``k``, including ties. Equal counts share a rank.

    A tie can span the whole vocabulary, so ranks are computed on the spectrum and joined back.
    """
    counts = materialize(counts)
    ranks = (
        ranked_spectrum(counts, by)
        .select(*by, "cnt", (col("words_ahead") + 1).alias("rank"))
        .where(col("rank") <= k)
    )
    return join_in_bounded_tasks(counts, ranks, *by, "cnt").select(
        *by, "rank", "word", "cnt"
    )


def find_cutoff_ties(
    counts: DataFrame, by: Sequence[str], k: int = DEFAULT_TOP
) -> DataFrame:
    """Find the groups whose words at ranks ``k`` (``last_kept``) and ``k + 1`` (``first_cut``) tie.

    ``cut_cnt`` is the tied count, ``tied_words`` is the number of the group's words with that
    count, and ``tied_kept`` is how many of those are in the top ``k``. Reports that use a different
    tie-breaker differ in exactly these groups.
    """
    counts = materialize(counts)

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("rank") == rank, col(column)))

    cutoff_words = top_k(counts, k + 1, by).groupBy(*by)
    cutoff_words = cutoff_words.agg(
        value_at_rank(k, "word").alias("last_kept"),
        value_at_rank(k + 1, "word").alias("first_cut"),
    )
    ties = (
        ranked_spectrum(counts, by)
        .withColumn("tied_kept", k - col("words_ahead"))
        .where(col("tied_kept").between(1, col("word_cnt") - 1))
        .selectExpr(*by, "cnt AS cut_cnt", "word_cnt AS tied_words", "tied_kept")
    )
    return ties.join(cutoff_words, list(by))
