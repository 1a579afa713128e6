"""Counting and merging. Every aggregation here is partially aggregated before its shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lexitally.operators import tokens as token_ops
from lexitally.rules import WordRules
from lexitally.storage.scratch import aggregate_lines, compute_in_bounded_tasks


def emit_occurrences(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Emit a count of 1 per token, as unaggregated input for :func:`merge_counts`."""
    return tokens.select(*by, "word", lit(1).cast("bigint").alias("cnt"))


def word_counts(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each word."""
    return tokens.groupBy(*by, "word").agg(count("*").alias("cnt"))


def count_words(
    lines: DataFrame, rules: WordRules, by: Sequence[str] = ()
) -> DataFrame:
    """Count the countable words in ``lines`` with a single shuffle.

    Grouped counts grow with the input, so for a large input they are computed eagerly, in tasks of
    bounded size, and materialized. To size the tasks, lines from Parquet are scanned once up front
    and repartitioned if a task would receive too much text.
    """

    def tokenize_and_count(df: DataFrame) -> DataFrame:
        # Spark pushes the cheap filters below the aggregation. A long stop word list is joined
        # after it, when a frequent word is a single row and can no longer cause skew.
        return token_ops.filter_countable(
            word_counts(token_ops.tokenize_lines(df, rules), by), rules
        )

    return (
        aggregate_lines(lines, by, tokenize_and_count)
        if by
        else tokenize_and_count(lines)
    )


def merge_counts(*counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum count tables as 64-bit integers, aggregating over any grouping columns not in ``by``."""
    unioned = reduce(
        DataFrame.unionByName, (df.select(*by, "word", "cnt") for df in counts)
    )
    return unioned.groupBy(*by, "word").agg(F.sum("cnt").alias("cnt"))


def recount(counts: DataFrame, rules: WordRules, by: Sequence[str] = ()) -> DataFrame:
    """Apply new rules to existing counts, treating each word as a line that occurs ``cnt`` times."""
    lines = counts.select(*by, col("word").alias("line"), "cnt")
    return merge_counts(token_ops.words(lines, rules), by=by)


def invert_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reorder the columns to put the count first, as in a frequency table."""
    return counts.select("cnt", *by, "word")


def input_word_count(tokens: DataFrame) -> DataFrame:
    """Count non-numeric tokens, including short and stop words, as one ``input_words`` row."""
    return token_ops.drop_numeric(tokens).agg(count("*").alias("input_words"))


def distinct_docs(lines: DataFrame) -> DataFrame:
    """Return each ``doc`` that has a non-null line, with ``line_cnt``, the number of such lines."""
    non_null_lines = lines.where(col("line").isNotNull())
    return non_null_lines.groupBy("doc").agg(count("*").alias("line_cnt"))


def doc_sizes(doc_counts: DataFrame) -> DataFrame:
    """Return each ``doc`` with ``occurrences``, the sum of its counts."""
    return doc_counts.groupBy("doc").agg(F.sum("cnt").alias("occurrences"))


def doc_frequencies(doc_counts: DataFrame) -> DataFrame:
    """Return each ``word`` with ``doc_cnt``, the number of documents that contain it."""
    return doc_counts.groupBy("word").agg(count("*").alias("doc_cnt"))


def count_docs(doc_counts: DataFrame) -> int:
    """Count the documents that contain at least one word."""
    return doc_counts.select("doc").distinct().count()


def total_count(counts: DataFrame) -> int:
    """Return the sum of all counts."""
    return counts.agg(F.sum("cnt")).first()[0] or 0


def with_corpus_scope(doc_counts: DataFrame) -> DataFrame:
    """Union the counts (``scope`` 'doc') with their totals (``scope`` 'corpus', empty ``doc``)."""
    corpus_counts = merge_counts(doc_counts).withColumns(
        {"scope": lit("corpus"), "doc": lit("")}
    )
    return doc_counts.withColumn("scope", lit("doc")).unionByName(corpus_counts)


def count_spectrum(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the frequency spectrum: ``word_cnt``, the number of words, for each distinct ``cnt``.

    N occurrences yield fewer than sqrt(2N) distinct counts, so a group's spectrum fits in one task
    even when its vocabulary does not. The combined spectra of all groups grow with the table, so
    for a large table they are computed eagerly, in tasks of bounded size.
    """
    spectrum = counts.groupBy(*by, "cnt").agg(count("*").alias("word_cnt"))
    return compute_in_bounded_tasks(spectrum) if by else spectrum
