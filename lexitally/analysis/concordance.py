"""Keyword in context (KWIC): every occurrence of selected words, with the surrounding tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    size,
    when,
)

from lexitally.operators.ordering import LINES_PER_BLOCK, line_block
from lexitally.operators.tokens import line_tokens
from lexitally.rules import WordList, WordRules
from lexitally.storage.scratch import materialize


def _first_tokens(tokens: Column, width: int) -> Column:
    return F.slice(tokens, 1, width)


def _last_tokens(tokens: Column, width: int) -> Column:
    return F.slice(tokens, greatest(size(tokens) - width + 1, lit(1)), width)


def _add_adjacent_context(
    segments: DataFrame, window: WindowSpec, width: int
) -> DataFrame:
    """Add ``before`` and ``after`` context from the ``tail`` and ``head`` of adjacent segments.

    Segments must be non-empty, so that ``width`` adjacent segments always supply enough tokens.
    """
    empty_array = array().cast("array<string>")
    offsets = range(1, width + 1)
    tails = [
        coalesce(lag("tail", offset).over(window), empty_array)
        for offset in reversed(offsets)
    ]
    heads = [
        coalesce(lead("head", offset).over(window), empty_array) for offset in offsets
    ]
    return segments.withColumns(
        {
            "before": _last_tokens(concat(*tails), width),
            "after": _first_tokens(concat(*heads), width),
        }
    ).drop("head", "tail")


def _explode_tokens_with_context(
    lines: DataFrame, rules: WordRules, width: int, block: Column
) -> DataFrame:
    """Return one row per token, with ``left`` and ``right`` context limited to its own block."""
    tokens = col("tokens")
    # Exploding a one-element array keeps the filter from tokenizing each line a second time.
    tokenized = explode(array(line_tokens(rules))).alias("tokens")
    segments = (
        lines.withColumn("block", block)
        # Shuffle before tokenizing, since lines are a third the size of their token arrays.
        .repartition("doc", "block")
        .select("doc", "line_no", "block", tokenized)
        .where(size(tokens) > 0)
        .withColumns(
            {"head": _first_tokens(tokens, width), "tail": _last_tokens(tokens, width)}
        )
    )
    block_window = Window.partitionBy("doc", "block").orderBy("line_no")
    token_offset = size("before") + col("place")
    left_size = least(token_offset, lit(width))
    return (
        _add_adjacent_context(segments, block_window, width)
        .withColumn("text", concat("before", tokens, "after"))
        .select("*", posexplode(tokens).alias("place", "word"))
        .select(
            "doc",
            "block",
            "line_no",
            (col("place") + 1).cast("bigint").alias("pos"),
            "word",
            F.slice("text", token_offset - left_size + 1, left_size).alias("left"),
            F.slice("text", token_offset + 2, width).alias("right"),
            (token_offset == 0).alias("opens_block"),
            (token_offset + 1 == size("text")).alias("closes_block"),
        )
    )


def build_concordance(
    lines: DataFrame,
    watchlist: WordList,
    rules: WordRules,
    width: int = 5,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Return ``watchlist`` matches with up to ``width`` tokens of ``left_text`` and ``right_text``.

    No tokens are filtered out. Context spans lines but not documents. Each document is processed
    in blocks of lines, and only the tokens at block boundaries are shared between blocks.
    """
    tokens = _explode_tokens_with_context(
        lines, rules, width, line_block(lines_per_block)
    )
    flagged = watchlist.flag(tokens, "is_hit")
    hits_and_boundaries = materialize(
        flagged.where("is_hit OR opens_block OR closes_block")
    )

    head = when(
        col("opens_block"), _first_tokens(concat(array("word"), "right"), width)
    )
    tail = when(col("closes_block"), _last_tokens(concat("left", array("word")), width))
    boundaries = (
        hits_and_boundaries.where("opens_block OR closes_block")
        .groupBy("doc", "block")
        .agg(F.max(head).alias("head"), F.max(tail).alias("tail"))
    )
    block_context = _add_adjacent_context(
        boundaries, Window.partitionBy("doc").orderBy("block"), width
    )
    return (
        hits_and_boundaries.where("is_hit")
        .join(block_context, ["doc", "block"])
        .select(
            "doc",
            "line_no",
            "pos",
            "word",
            array_join(_last_tokens(concat("before", "left"), width), " ").alias(
                "left_text"
            ),
            array_join(_first_tokens(concat("right", "after"), width), " ").alias(
                "right_text"
            ),
        )
    )
