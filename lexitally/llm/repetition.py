"""Quality rules that reject highly repetitive documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lexitally.llm.arrays import (
    to_list_array,
    get_string_buffers,
    count_per_row,
    merge_spans,
    lengths_to_offsets,
)
from lexitally.llm.batches import Columns, annotate
from lexitally.llm.suffix_array import find_maximal_repeats
from lexitally.llm.words import Words

# Byte lookup table for symbol characters, and the minimum length of a repeated phrase.
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_PHRASE_WORDS = 3

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_covered_words bigint, longest_repeat bigint, "
    "repeat_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds that a document must meet to be kept.

    A document needs at least ``min_words`` words, with at most ``max_phrase_percent`` of them in
    repeated three-word phrases. Repeats of ``min_repeat_words`` or more may cover at most
    ``max_covered_fraction`` of it, and no repeat may be longer than ``max_repeat_words``.
    """

    min_words: int = 50
    max_phrase_percent: int = 50
    min_repeat_words: int = 8
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def _find_maximal_repeats(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, batch-wide word offset and length of each text's maximal repeats."""
    text_indices = np.arange(len(words.counts))
    # Append a unique terminator to each text so that one suffix array covers the whole batch.
    starts, lengths = find_maximal_repeats(
        np.insert(words.local_symbols(), words.offsets[1:], ~text_indices)
    )
    repeat_text_indices = np.searchsorted(words.offsets[1:] + text_indices, starts)
    return repeat_text_indices, starts - repeat_text_indices, lengths


def _compute_repetition_metrics(texts: pa.Array, min_repeat_words: int) -> Columns:
    words = Words.of(texts)
    lines = Words.lines_of(texts)
    text_indices, starts, lengths = _find_maximal_repeats(words)

    def merge_repeats(min_length: int) -> tuple[np.ndarray, pa.ListArray]:
        is_long_enough = lengths >= min_length
        span_starts, span_ends = merge_spans(
            starts[is_long_enough], (starts + lengths)[is_long_enough]
        )
        offsets = np.searchsorted(span_starts, words.offsets)
        text_starts = np.repeat(words.offsets[:-1], np.diff(offsets))
        spans = pa.StructArray.from_arrays(
            [span_starts - text_starts, span_ends - text_starts], ["start", "end"]
        )
        return np.diff(
            lengths_to_offsets(span_ends - span_starts)[offsets]
        ), to_list_array(spans, offsets)

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, lengths)
    covered_counts, spans = merge_repeats(min_repeat_words)
    utf8_bytes, word_offsets = get_string_buffers(words.values)
    text_byte_offsets = word_offsets[words.offsets]
    continuation_bytes = count_per_row(utf8_bytes >> 6 == 0b10, text_byte_offsets)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(text_byte_offsets) - continuation_bytes,
        "n_symbols": count_per_row(_IS_SYMBOL[utf8_bytes], text_byte_offsets),
        "n_dup_lines": lines.counts - lines.distinct_counts(),
        "n_repeat_words": merge_repeats(_PHRASE_WORDS)[0],
        "n_covered_words": covered_counts,
        "longest_repeat": longest_repeat,
        "repeat_spans": spans,
    }


def judge_repetition(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_column: str = "text",
) -> DataFrame:
    """Add repetition metrics to each document and flag whether to keep it.

    A word-level suffix array finds every maximal repeat, including overlapping repeats and first
    occurrences. No shuffle is required. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in repeats of three words or more
    - ``repeat_spans``, ``n_covered_words``: the union of repeats of at least
      ``limits.min_repeat_words`` words, as half-open word offsets, and its size
    - ``longest_repeat``, in words
    - ``base_failed``: too few words, or too many in repeated phrases
    - ``kept``: all ``limits`` are met; limits are inclusive

    A null or empty text has all-zero metrics and is not kept. Long texts are never truncated.
    Rows are evaluated independently, so duplicate rows get identical results and empty input gives
    empty output. Other columns of any type pass through, except that those with the same name as
    an added column are replaced.
    """
    compute_metrics = partial(
        _compute_repetition_metrics, min_repeat_words=limits.min_repeat_words
    )
    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_phrase_percent * n_words
    )
    within_repeat_limits = (
        col("n_covered_words") <= limits.max_covered_fraction * n_words
    ) & (col("longest_repeat") <= limits.max_repeat_words)
    flag_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & within_repeat_limits,
    }
    return annotate(docs, compute_metrics, _METRICS_SCHEMA, text_column).withColumns(
        flag_columns
    )
