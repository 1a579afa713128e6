"""Loaders for skip patterns, stop words and watch words, from tables or line-delimited files."""

from __future__ import annotations

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, regexp_count

from lexitally.functions.patterns import InvalidPatternError, build_scrub_passes
from lexitally.operators.ordering import number_rows
from lexitally.rules import WordList
from lexitally.sources.text_folder import number_lines, scan_lines
from lexitally.storage.paths import HIDDEN_PREFIXES, Location, SharedPath


def skip_patterns_from_table(entries: DataFrame) -> tuple[str, ...]:
    """Validate and return the distinct non-empty ``entries.pattern`` values in UTF-8 byte order.

    Sorting makes overlapping patterns deterministic regardless of file listing order. Patterns
    are collected to the driver because they are inlined in the query plan.
    """
    patterns_df = (
        entries.select("pattern").where(col("pattern") != "").coalesce(1).distinct()
    )
    patterns = tuple(
        sorted((row.pattern for row in patterns_df.collect()), key=str.encode)
    )
    build_scrub_passes(patterns)
    return patterns


def stopwords_from_table(entries: DataFrame, drop_last: bool = False) -> WordList:
    """Build a stop-word list from ``entries.word``, without trimming or lowercasing.

    ``drop_last`` ignores the entry with the highest ``line_no``. This reproduces legacy results,
    which were computed without the last line of the stop-word file.
    """
    if drop_last:
        entries = _with_legacy_flag(entries).where("in_legacy_list")
    return WordList.from_table(entries)


def _with_legacy_flag(entries: DataFrame) -> DataFrame:
    words_df = entries.groupBy("word").agg(F.min("line_no").alias("first_line"))
    is_before_last_line = col("first_line") < entries.agg(F.max("line_no")).scalar()
    return words_df.select("word", is_before_last_line.alias("in_legacy_list"))


def watched_words(entries: DataFrame) -> DataFrame:
    """Return the distinct non-empty ``entries.word`` values, lowercased to match counted words."""
    return (
        entries.select(lower("word").alias("word")).where(col("word") != "").distinct()
    )


def _read_list_files(
    spark: SparkSession, *paths: Location, placed: bool = False
) -> DataFrame:
    for path in paths:
        file = str(SharedPath(spark, path).require_existing())
        if file.rpartition("/")[2].startswith(HIDDEN_PREFIXES):
            raise ValueError(
                f"Spark skips files whose name starts with _ or a dot: {file}"
            )
    return scan_lines(spark, *paths, placed=placed)


def load_skip_patterns(spark: SparkSession, *paths: Location) -> tuple[str, ...]:
    """Load distinct patterns from the skip files. Raise on a missing file or invalid pattern."""
    if not paths:
        return ()
    return skip_patterns_from_table(
        _read_list_files(spark, *paths).withColumnRenamed("line", "pattern")
    )


def read_skip_pattern_steps(spark: SparkSession, *paths: Location) -> DataFrame:
    """Return each ``pattern`` in the skip files with its 1-based ``step`` in application order.

    Patterns are validated and numbered on executors. Raise on a missing file or invalid pattern.
    """
    if not paths:
        return spark.createDataFrame([], "pattern string, step bigint")
    lines = _read_list_files(spark, *paths).select(col("line").alias("pattern"))
    # Always true for a pattern that compiles; an invalid pattern fails the task.
    is_valid_regex = regexp_count(lit(""), col("pattern")) >= 0
    patterns_df = lines.where(col("pattern") != "").distinct().where(is_valid_regex)
    try:
        return number_rows(patterns_df, ["pattern"], name="step")
    except SparkRuntimeException as error:
        if error.getCondition() != "INVALID_PARAMETER_VALUE.PATTERN":
            raise
        pattern = error.getMessageParameters()["value"]
        raise InvalidPatternError(f"invalid skip pattern {pattern}") from error


def read_stop_word_entries(spark: SparkSession, path: Location) -> DataFrame:
    """Return each distinct line of a stop-word file as ``word``, including the empty line.

    ``in_legacy_list`` is false for a word that appears only on the last line, which legacy runs
    never loaded.
    """
    lines = number_lines(_read_list_files(spark, path, placed=True), [], "line_no")
    return _with_legacy_flag(lines.withColumnRenamed("line", "word"))


def load_stopwords(
    spark: SparkSession, path: Location, drop_last: bool = False
) -> WordList:
    """Load a stop-word file. Raise if it is missing; return an empty list if it is empty."""
    if drop_last:
        return WordList.from_table(
            read_stop_word_entries(spark, path).where("in_legacy_list")
        )
    return WordList.from_table(
        _read_list_files(spark, path).withColumnRenamed("line", "word")
    )
