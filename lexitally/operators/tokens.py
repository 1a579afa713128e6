"""Tokenization and word filters. Columns other than ``line`` and ``word`` pass through unchanged."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    explode,
    posexplode,
    posexplode_outer,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lexitally.functions import text
from lexitally.rules import WordList, WordRules


def split_lines(texts: DataFrame, column: str = "text") -> DataFrame:
    """Explode a text column into one ``line`` per row. A null text produces no rows."""
    return texts.withColumn("line", explode(split(column, text.LINE_END_PATTERN))).drop(
        column
    )


def fold_case(lines: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Lowercase each line, unless ``case_sensitive``."""
    return lines.withColumn("line", text.folded(col("line"), case_sensitive))


def scrub_patterns(lines: DataFrame, patterns: Iterable[str] = ()) -> DataFrame:
    """Replace every match of each Java regular expression, in the given order, with a space."""
    return lines.withColumn("line", text.scrub_line(col("line"), patterns))


def tokenize(lines: DataFrame, patterns: Iterable[str] = ()) -> DataFrame:
    """Return one row per whitespace-separated token, after scrubbing any ``patterns``."""
    tokens = text.tokenize_line(col("line"), patterns)
    return lines.withColumn("word", explode(tokens)).drop("line")


def drop_numeric(tokens: DataFrame) -> DataFrame:
    """Drop tokens that are signed or unsigned integers."""
    return tokens.where(~text.is_numeric(col("word")))


def drop_short(tokens: DataFrame, min_bytes: int = 3) -> DataFrame:
    """Drop tokens shorter than ``min_bytes`` UTF-8 bytes."""
    return tokens.where(~text.is_short(col("word"), min_bytes))


def remove_stopwords(tokens: DataFrame, stop_words: WordList) -> DataFrame:
    """Drop rows whose ``word`` is a stop word and keep all other rows, including duplicates."""
    if stop_words.is_inline:
        return tokens.where(~stop_words.contains(col("word")))
    return tokens.join(stop_words.table, "word", "left_anti").select(*tokens.columns)


def tokenize_lines(lines: DataFrame, rules: WordRules) -> DataFrame:
    """Case-fold, scrub and tokenize the lines without filtering any tokens."""
    return tokenize(fold_case(lines, rules.case_sensitive), rules.skip_patterns)


def filter_countable(tokens: DataFrame, rules: WordRules) -> DataFrame:
    """Drop short, numeric and stop words. Only ``word`` is read, so this also works on counts."""
    return remove_stopwords(
        drop_numeric(drop_short(tokens, rules.min_bytes)), rules.stop_words
    )


def words(lines: DataFrame, rules: WordRules) -> DataFrame:
    """Return one row per occurrence of a countable word."""
    return filter_countable(tokenize_lines(lines, rules), rules)


def line_tokens(rules: WordRules) -> Column:
    """Return an array of all tokens in the ``line`` column."""
    return text.tokenize_line(
        text.folded(col("line"), rules.case_sensitive), rules.skip_patterns
    )


def line_words(
    lines: DataFrame, rules: WordRules, keep_gaps: bool = False
) -> DataFrame:
    """Return ``doc``, ``line_no`` and ``words``, the line's countable words in reading order.

    With ``keep_gaps``, each dropped token is replaced by a null. Lines without words may be
    omitted. No shuffle is needed unless the stop word list is too long to inline.
    """

    def is_dropped(token: Column, is_stop_word: Column) -> Column:
        return (
            text.is_short(token, rules.min_bytes)
            | is_stop_word
            | text.is_numeric(token)
        )

    if rules.stop_words.is_inline:

        def is_countable(token: Column) -> Column:
            return ~is_dropped(token, rules.stop_words.contains(token))

        tokens = line_tokens(rules)
        if keep_gaps:
            countable_words = transform(
                tokens, lambda token: when(is_countable(token), token)
            )
        else:
            countable_words = F.filter(tokens, is_countable)
        return lines.select("doc", "line_no", countable_words.alias("words"))

    exploded = lines.select(
        "doc", "line_no", posexplode(line_tokens(rules)).alias("pos", "word")
    )
    word = when(~is_dropped(col("word"), col("stopped")), col("word")).alias("word")
    ordered_words = sort_array(collect_list(struct("pos", word)))["word"]
    return (
        rules.stop_words.flag(exploded, "stopped")
        .groupBy("doc", "line_no")
        .agg(
            (ordered_words if keep_gaps else array_compact(ordered_words)).alias(
                "words"
            )
        )
    )


def words_with_positions(lines: DataFrame, rules: WordRules) -> DataFrame:
    """Return ``doc``, ``line_no``, ``word`` and its 1-based ``pos`` among the line's countable words."""
    # posexplode_outer stops the optimizer from tokenizing a second time to check for empty arrays.
    exploded = line_words(lines, rules).select(
        "doc", "line_no", posexplode_outer("words").alias("pos", "word")
    )
    pos = (col("pos") + 1).cast("bigint")
    return exploded.where(col("word").isNotNull()).withColumn("pos", pos)
