"""Data quality checks for archived frequency tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    last,
    max_by,
    min_by,
    when,
)

from lexitally.functions import text
from lexitally.operators.ordering import LINES_PER_BLOCK, line_block
from lexitally.sources.counts import ARCHIVED_FILE_KEY, parse_archived_lines


def _last_non_null(value_col: str, order_col: str, *partition_cols: str) -> Column:
    """Return the last non-null ``value_col`` among the preceding rows of the same file."""
    window = Window.partitionBy(*ARCHIVED_FILE_KEY, *partition_cols).orderBy(order_col)
    return last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _audit_lines(parsed: DataFrame, min_bytes: int, lines_per_block: int) -> DataFrame:
    """Count line-level violations per file, checking sort order within and then across blocks."""
    word = col("word")
    valid_line_no = when(word.isNotNull(), col("line_no"))
    block_stats = (
        parsed.withColumn("block", line_block(lines_per_block))
        .withColumn("rises", col("cnt") > _last_non_null("cnt", "line_no", "block"))
        .groupBy(*ARCHIVED_FILE_KEY, "block")
        .agg(
            count("*").alias("line_cnt"),
            count_if(word.isNull()).alias("malformed"),
            count_if("rises").alias("out_of_order"),
            count_if(text.is_short(word, min_bytes) | text.is_numeric(word)).alias(
                "bad_words"
            ),
            min_by("cnt", valid_line_no).alias("first_cnt"),
            max_by("cnt", valid_line_no).alias("last_cnt"),
        )
    )
    return (
        block_stats.withColumn(
            "rises", col("first_cnt") > _last_non_null("last_cnt", "block")
        )
        .groupBy(*ARCHIVED_FILE_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_cnt", "malformed", "bad_words")
            ),
            (F.sum("out_of_order") + count_if("rises")).alias("out_of_order"),
        )
    )


def _audit_entries(parsed: DataFrame) -> DataFrame:
    """Count duplicate (doc, word) entries (``repeats``) and distinct documents per file."""
    return (
        parsed.where(col("word").isNotNull())
        .groupBy(*ARCHIVED_FILE_KEY, "doc")
        .agg((count("*") - count_distinct("word")).alias("repeats"))
        .groupBy(*ARCHIVED_FILE_KEY)
        .agg(F.sum("repeats").alias("repeats"), count("doc").alias("doc_cnt"))
    )


def audit_frequency_tables(
    frequency_lines: DataFrame,
    min_bytes: int = 3,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Return one row per file with its violation counts and an ``ok`` flag.

    A valid file has only well-formed lines, non-increasing counts, no duplicate entries, no short
    or numeric words, and at most one document.
    """
    parsed = parse_archived_lines(frequency_lines)
    violation_cols = ["malformed", "out_of_order", "repeats", "bad_words"]
    is_valid = (greatest(*violation_cols) == 0) & (col("doc_cnt") <= 1)
    return (
        _audit_lines(parsed, min_bytes, lines_per_block)
        .join(_audit_entries(parsed), list(ARCHIVED_FILE_KEY), "left")
        .fillna(0, ["repeats", "doc_cnt"])
        .select(
            *ARCHIVED_FILE_KEY,
            "line_cnt",
            *violation_cols,
            "doc_cnt",
            is_valid.alias("ok"),
        )
    )


def reconcile_frequency_tables(frequency_lines: DataFrame) -> DataFrame:
    """Return the words in each run whose per-document counts do not sum to their corpus count.

    Totals are exact decimals, since corrupt counts can overflow a 64-bit sum.
    """

    def sum_counts(layout: str) -> Column:
        cnt = when(col("layout") == layout, col("cnt")).otherwise(0)
        return F.sum(cnt.cast("decimal(28)"))

    return (
        parse_archived_lines(frequency_lines)
        .where(col("word").isNotNull())
        .groupBy("run_id", "word")
        .agg(
            sum_counts("corpus").alias("corpus_cnt"),
            sum_counts("doc").alias("docs_cnt"),
        )
        .withColumn("difference", col("corpus_cnt") - col("docs_cnt"))
        .where(col("difference") != 0)
    )
