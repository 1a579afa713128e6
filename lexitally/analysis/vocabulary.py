"""Vocabulary statistics: frequency spectrum, coverage, growth, and Heaps' and Zipf's law fits.

Most metrics are computed from the count spectrum instead of a sorted vocabulary. The window
functions in this module run over that spectrum, which for N occurrences has fewer than sqrt(2N) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    when,
)

from lexitally.operators.counts import count_spectrum, doc_sizes
from lexitally.operators.lookups import join_lookup
from lexitally.operators.ordering import running_totals
from lexitally.operators.ranking import DEFAULT_TOP, ranked_spectrum
from lexitally.session import get_shuffle_partitions
from lexitally.storage.scratch import (
    bounded_partitions,
    compute_in_bounded_tasks,
    materialize,
)

COVERAGE_PERCENTS = (50, 80, 90, 95, 99)

_RANKS_PER_CHUNK = 65_536


def compute_frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Return ``word_cnt`` and the cumulative share of occurrences, ``share_up_to``, per ``cnt``."""
    occurrences = F.sum(col("cnt") * col("word_cnt"))
    share = occurrences.over(Window.orderBy("cnt")) / occurrences.over(
        Window.partitionBy()
    )
    return count_spectrum(counts).withColumn("share_up_to", share)


def compute_coverage(
    counts: DataFrame, percents: Sequence[int] = COVERAGE_PERCENTS
) -> DataFrame:
    """Return the number of top words (``words_needed``) that cover each percentage of the text.

    ``covered`` is their total count and ``last_cnt`` is the count of the lowest-ranked one.
    """
    occurrences = col("cnt") * col("word_cnt")
    running_total = F.sum(occurrences).over(Window.orderBy(desc("cnt")))
    return (
        ranked_spectrum(counts)
        .withColumn("covered_ahead", running_total - occurrences)
        .withColumn("total", F.sum(occurrences).over(Window.partitionBy()))
        .withColumn("target_percent", explode(lit(list(percents))))
        .withColumn(
            "missing", expr("(total * target_percent + 99) div 100 - covered_ahead")
        )
        .where(col("missing").between(1, occurrences))
        .withColumn("taken", expr("(missing + cnt - 1) div cnt"))
        .select(
            "target_percent",
            (col("words_ahead") + col("taken")).alias("words_needed"),
            (col("covered_ahead") + col("taken") * col("cnt")).alias("covered"),
            col("cnt").alias("last_cnt"),
        )
    )


def _count_new_words(doc_words: DataFrame, first_doc: Column) -> DataFrame:
    """Count the ``new_words`` that first appear in each ``doc``, as determined by ``first_doc``."""
    # min() over strings uses a sort-based aggregate, which sorts all of a task's rows.
    first_docs = compute_in_bounded_tasks(
        doc_words.groupBy("word").agg(first_doc.alias("doc")).select("doc")
    )
    return first_docs.groupBy("doc").agg(count("*").alias("new_words"))


def compute_vocabulary_growth(doc_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the new words in each document, ordered by ``written_year`` (nulls last), then name."""
    doc_counts = materialize(doc_counts)
    years = materialize(catalog.select("doc", "written_year"))
    sort_key = struct(
        col("written_year").isNull().alias("undated"), "written_year", "doc"
    )
    words_with_year = join_lookup(
        doc_counts.select("doc", "word"), years, "doc", how="left"
    )
    new_words = _count_new_words(words_with_year, F.min(sort_key)["doc"])
    docs = (
        doc_sizes(doc_counts)
        .join(new_words, "doc", "left")
        .fillna(0)
        .join(years, "doc", "left")
    )
    totals = {
        "pos": lit(1),
        "vocabulary_so_far": col("new_words"),
        "occurrences_so_far": col("occurrences"),
    }
    return running_totals(docs, [asc_nulls_last("written_year"), "doc"], totals).select(
        "doc", "pos", "new_words", "vocabulary_so_far", "occurrences_so_far"
    )


def heaps_fit(doc_counts: DataFrame, growth_factor: int = 10) -> DataFrame:
    """Fit Heaps' law, ``ln(vocabulary) = intercept + exponent * ln(occurrences)``, by least squares.

    Each document, ordered by name, contributes its running totals as one data point. Returns one
    row with the fit, the document count, the final totals, ``r2``, and the ``projected_vocabulary``
    of a corpus ``growth_factor`` times as large. The result is empty if the vocabulary never grows.
    """
    doc_counts = materialize(doc_counts)
    new_words = _count_new_words(doc_counts, F.min("doc"))
    docs = doc_sizes(doc_counts).join(new_words, "doc", "left").fillna(0)
    totals = {"read": col("occurrences"), "known": col("new_words")}
    points = running_totals(docs, ["doc"], totals)
    y, x = ln("known"), ln("read")
    log_projection = col("intercept") + col("exponent") * ln(
        growth_factor * col("occurrences")
    )
    return (
        points.agg(
            count("*").alias("doc_cnt"),
            F.max("read").alias("occurrences"),
            F.max("known").alias("vocabulary"),
            regr_slope(y, x).alias("exponent"),
            regr_intercept(y, x).alias("intercept"),
            regr_r2(y, x).alias("r2"),
            (F.min("known") < F.max("known")).alias("grows"),
        )
        .where("grows")
        .drop("grows")
        .withColumn("projected_vocabulary", exp(log_projection))
    )


def build_doc_profiles(
    doc_counts: DataFrame, docs: DataFrame, k: int = DEFAULT_TOP
) -> DataFrame:
    """Compute vocabulary size, richness and concentration for each document in ``docs``.

    ``once_words`` counts words that occur once in the document, and ``exclusive_words`` counts
    words that occur in no other document. ``top_share`` is the fraction of occurrences that belong
    to its ``k`` most frequent words (null if it has no words).
    """
    doc_counts = materialize(doc_counts)
    cnt, word_cnt = col("cnt"), col("word_cnt")
    top_word_cnt = least(word_cnt, greatest(k - col("words_ahead"), lit(0)))
    doc_stats = (
        ranked_spectrum(doc_counts, ["doc"])
        .groupBy("doc")
        .agg(
            F.sum(cnt * word_cnt).alias("occurrences"),
            F.sum(word_cnt).alias("vocabulary"),
            F.sum(when(cnt == 1, word_cnt)).alias("once_words"),
            (F.sum(cnt * top_word_cnt) / F.sum(cnt * word_cnt)).alias("top_share"),
        )
    )
    single_doc_words = (
        doc_counts.groupBy("word").count().where(col("count") == 1).select("word")
    )
    exclusive_counts = (
        join_lookup(doc_counts.select("doc", "word"), single_doc_words, "word")
        .groupBy("doc")
        .agg(count("*").alias("exclusive_words"))
    )
    count_cols = ["occurrences", "vocabulary", "once_words", "exclusive_words"]
    return (
        docs.join(doc_stats, "doc", "left")
        .join(exclusive_counts, "doc", "left")
        .fillna(0, count_cols)
        .select("doc", *count_cols, "top_share")
    )


def fit_zipf(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit Zipf's law, ``ln(cnt) = intercept - exponent * ln(rank)``, per group by least squares.

    Groups whose words all have the same count are excluded. Words with equal counts get
    consecutive ranks, which are generated from the spectrum in chunks of bounded size.
    """
    last_rank = col("words_ahead") + col("word_cnt")
    chunk_starts = sequence(col("words_ahead") + 1, last_rank, lit(_RANKS_PER_CHUNK))
    chunk_end = least(col("start") + (_RANKS_PER_CHUNK - 1), last_rank)
    num_partitions = bounded_partitions(counts) or get_shuffle_partitions(
        counts.sparkSession
    )
    points = (
        ranked_spectrum(counts, by)
        .withColumn("start", explode(chunk_starts))
        .repartition(num_partitions, *by, "start")
        .withColumn("rank", explode(sequence("start", chunk_end)))
        .select(*by, "cnt", ln("cnt").alias("y"), ln("rank").alias("x"))
    )
    return (
        points.groupBy(*by)
        .agg(
            count("*").alias("vocabulary"),
            (-regr_slope("y", "x")).alias("exponent"),
            regr_intercept("y", "x").alias("intercept"),
            regr_r2("y", "x").alias("r2"),
            (F.min("cnt") < F.max("cnt")).alias("varies"),
        )
        .where("varies")
        .drop("varies")
    )
