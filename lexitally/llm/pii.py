"""PII detection and masking using regex patterns and a conditional random field (CRF) tagger."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from lexitally.llm.batches import Columns, annotate, make_temp_column_name
from lexitally.llm.pii_examples import SPANS_TYPE
from lexitally.llm.pii_patterns import (
    PREFILTER_PATTERNS,
    KINDS,
    Span,
    is_plausible,
    find_pattern_spans,
)
from lexitally.llm.shape_tagger import ShapeTagger

SpansByText = dict[int, list[Span]]


def _span_sort_key(span: Span) -> tuple:
    return (KINDS.index(span.kind) if span.kind in KINDS else len(KINDS), *span)


def _find_spans_by_pattern(texts: pa.Array) -> SpansByText:
    spans_by_text: SpansByText = defaultdict(list)
    for kind in KINDS:
        is_candidate = pc.match_substring_regex(
            texts, PREFILTER_PATTERNS[kind]
        ).to_numpy(zero_copy_only=False)
        for text_idx in np.flatnonzero(is_candidate):
            spans_by_text[text_idx] += find_pattern_spans(texts[text_idx].as_py(), kind)
    return spans_by_text


def _add_tagger_spans(
    texts: pa.Array, pattern_spans: SpansByText, tagger: ShapeTagger
) -> SpansByText:
    """Merge ``pattern_spans`` with the plausible tagger spans that they do not fully cover."""
    merged_spans = dict(pattern_spans)
    for text_idx, tagger_spans in tagger.tag(texts):
        text, spans = texts[text_idx].as_py(), pattern_spans.get(text_idx, [])
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.start : span.end] = True
        new_spans = [
            x
            for x in tagger_spans
            if not covered[x.start : x.end].all() and is_plausible(x, text)
        ]
        merged_spans[text_idx] = sorted(spans + new_spans, key=_span_sort_key)
    return merged_spans


def _detect_spans(texts: pa.Array, tagger: ShapeTagger) -> Columns:
    pattern_spans = _find_spans_by_pattern(texts)
    columns = {
        "pattern_spans": pattern_spans,
        "spans": _add_tagger_spans(texts, pattern_spans, tagger),
    }
    return {
        name: [spans.get(i, []) for i in range(len(texts))]
        for name, spans in columns.items()
    }


def find_personal_data(
    docs: DataFrame, tagger: ShapeTagger, text_column: str = "text"
) -> DataFrame:
    """Add PII span columns: ``pattern_spans`` (regex matches) and ``spans`` (regex plus tagger).

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. Spans
    are sorted by kind (email, ip, card, phone, then others alphabetically) and then by start. Spans
    of different kinds may overlap. No shuffle is required.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, so duplicates get identical results and empty input returns no rows. Other
    columns pass through unchanged, except that those named like an output column are overwritten.
    """
    schema = f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    return annotate(docs, partial(_detect_spans, tagger=tagger), schema, text_column)


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans merge into the first one's placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _mask_texts(texts: pa.Array, tagger: ShapeTagger, column: str) -> Columns:
    """Return the masked texts, with null for unchanged ones to avoid sending them back to the JVM."""
    masked_texts: list[str | None] = [None] * len(texts)
    for text_idx, spans in _add_tagger_spans(
        texts, _find_spans_by_pattern(texts), tagger
    ).items():
        masked_texts[text_idx] = (
            mask_spans(texts[text_idx].as_py(), spans) if spans else None
        )
    return {column: masked_texts}


def mask_personal_data(
    docs: DataFrame, tagger: ShapeTagger, text_column: str = "text"
) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    All rows and other columns are preserved. Null texts and texts without spans are unchanged.
    """
    masked_col = make_temp_column_name()
    mask_fn = partial(_mask_texts, tagger=tagger, column=masked_col)
    annotated = annotate(docs, mask_fn, f"{masked_col} string", text_column)
    return annotated.withColumn(text_column, coalesce(masked_col, text_column)).drop(
        masked_col
    )
