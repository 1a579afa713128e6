"""A sequence tagger that uses only the word-shape features of each word and its neighbours."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexitally.llm.arrays import to_binary_array, get_string_buffers
from lexitally.llm.batches import text_or_empty
from lexitally.llm.crf import LinearChainCrf, decode
from lexitally.llm.pii_patterns import Span
from lexitally.llm.sampling import sample_by_hash
from lexitally.llm.words import Words

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Shapes map lowercase letters and non-ASCII bytes to "a", uppercase to "A" and digits to "9".
_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint8)
_BYTE_TO_SHAPE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_TO_SHAPE[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_TO_SHAPE[list(string.digits.encode())] = ord("9")

# Punctuation stripped from the start of a span. Excludes "+" and "(", which can begin a number.
_LEADING_PUNCTUATION = string.punctuation.replace("+", "").replace("(", "")

# The context window covers the current, previous and next word.
_CONTEXT_POSITIONS = ("own", "previous", "next")
_EXACT_SHAPE_LENGTH = 20


@lru_cache(maxsize=1 << 14)
def shape_features(shape: str) -> tuple[str, ...]:
    """Return the features of a word shape. The empty shape represents a text boundary."""
    left_stripped = shape.lstrip(_LEADING_PUNCTUATION)
    stripped = left_stripped.rstrip(string.punctuation) or shape
    char_classes = "".join(sorted(set(stripped)))
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    is_numeric = (
        "9" in char_classes
        and len(stripped) <= _EXACT_SHAPE_LENGTH
        and not {"a", "A"} & set(char_classes)
    )
    length_bucket = str(len(short_shape).bit_length())
    return (
        f"outline {short_shape if len(short_shape) <= 12 else char_classes + length_bucket}",
        f"digits {stripped if is_numeric else ''}",
        f"classes {char_classes}",
        f"size {char_classes} {min(len(stripped), 24) // 4 if len(stripped) < 32 else 'long'}",
        f"marks {re.sub('[aA9]+', '', stripped)[:8]}",
        f"opening {shape[: len(shape) - len(left_stripped)][-1:]}",
    )


def _extract_shapes(words: Words) -> tuple[list[str], list[np.ndarray]]:
    """Return the distinct shapes and, for each context position, every word's shape id."""
    utf8_bytes, offsets = get_string_buffers(words.values)
    encoded = (
        to_binary_array(_BYTE_TO_SHAPE[utf8_bytes], offsets)
        .view(pa.string())
        .dictionary_encode()
    )
    current_ids = encoded.indices.to_numpy()
    boundary_id = len(encoded.dictionary)
    previous_ids = np.roll(current_ids, 1)
    next_ids = np.roll(current_ids, -1)
    previous_ids[words.offsets[:-1][words.counts > 0]] = boundary_id
    next_ids[words.offsets[1:][words.counts > 0] - 1] = boundary_id
    return [*encoded.dictionary.to_pylist(), ""], [current_ids, previous_ids, next_ids]


def _encode_bio_labels(text: str, spans: list[dict], kinds: list[str]) -> list[int]:
    """Return a BIO label per word: 0 for O and, for the n-th kind, 2n + 1 for B, 2n + 2 for I."""
    word_bounds = [match.span() for match in _WORD_PATTERN.finditer(text)]
    labels = [0] * len(word_bounds)
    for span in spans:
        word_indices = [
            i
            for i, (start, end) in enumerate(word_bounds)
            if start < span["end"] and span["start"] < end
        ]
        for word_index in word_indices:
            labels[word_index] = (
                2 * kinds.index(span["kind"]) + 1 + (word_index > word_indices[0])
            )
    return labels


@dataclass(frozen=True)
class ShapeTagger:
    """A conditional random field over word shapes, with its entity ``kinds`` and ``features``."""

    kinds: list[str]
    features: dict[tuple[str, str], int]
    crf: LinearChainCrf

    @classmethod
    def train(cls, examples: DataFrame, max_examples: int = 20_000) -> ShapeTagger:
        """Train on short texts: ``text``, and ``spans`` of ``kind``, ``start`` and ``end``.

        At most ``max_examples`` rows are used, sampled by content hash. Null texts are treated as
        empty, and null or incomplete spans are ignored. A tagger trained without spans finds none.
        """
        training_df = examples.select(text_or_empty("text").alias("text"), "spans")
        sample = sample_by_hash(training_df, max_examples).toArrow()
        texts = sample["text"].to_pylist()
        valid_spans = [
            [span for span in spans or () if span and None not in span.values()]
            for spans in sample["spans"].to_pylist()
        ]
        kinds = sorted({span["kind"] for spans in valid_spans for span in spans})
        labels = [
            x
            for pair in zip(texts, valid_spans, strict=True)
            for x in _encode_bio_labels(*pair, kinds)
        ]

        words = Words.of(pa.array(texts, pa.string()))
        shapes, context_shape_ids = _extract_shapes(words)
        features: dict[tuple[str, str], int] = {}
        feature_blocks = []
        for position, shape_ids in zip(
            _CONTEXT_POSITIONS, context_shape_ids, strict=True
        ):
            feature_ids = np.zeros((len(shapes), len(shape_features(""))), np.int64)
            for shape_id in np.unique(shape_ids):
                feature_names = shape_features(shapes[shape_id])
                feature_ids[shape_id] = [
                    features.setdefault((position, x), len(features) + 1)
                    for x in feature_names
                ]
            feature_blocks.append(feature_ids[shape_ids])
        crf = LinearChainCrf.fit(
            np.hstack(feature_blocks), np.array(labels, np.int64), words.counts
        )
        return cls(kinds, features, crf)

    def _scores(self, words: Words) -> np.ndarray:
        shapes, context_shape_ids = _extract_shapes(words)
        scores = np.zeros((self.crf.weights.shape[1], len(words.values)), np.float32)
        for position, shape_ids in zip(
            _CONTEXT_POSITIONS, context_shape_ids, strict=True
        ):
            # Features not seen in training map to id 0, which has zero weight.
            feature_ids = [
                [self.features.get((position, x), 0) for x in shape_features(s)]
                for s in shapes
            ]
            shape_scores = self.crf.weights[feature_ids].sum(axis=1).astype(np.float32)
            scores += shape_scores.T.take(shape_ids, axis=1)
        return scores.T

    def _spans(self, text: str, labels: np.ndarray) -> Iterator[Span]:
        words = list(_WORD_PATTERN.finditer(text))
        kind_ids = (labels - 1) // 2
        is_continuation = np.append(
            (labels % 2 == 0) & (kind_ids == np.append(-1, kind_ids[:-1])), False
        )
        first_indices = np.flatnonzero((labels > 0) & ~is_continuation[:-1])
        last_indices = np.flatnonzero((labels > 0) & ~is_continuation[1:])
        for first, last in zip(first_indices, last_indices, strict=True):
            end = words[last].end()
            left_stripped = text[words[first].start() : end].lstrip(
                _LEADING_PUNCTUATION
            )
            if length := len(left_stripped.rstrip(string.punctuation)):
                yield Span(
                    self.kinds[kind_ids[first]],
                    end - len(left_stripped),
                    end - len(left_stripped) + length,
                )

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, list[Span]]]:
        """Yield the index and spans of each tagged text, with surrounding punctuation stripped."""
        words = Words.of(texts)
        labels = decode(self._scores(words), self.crf.transitions, words.counts)
        for text_index in np.unique(words.owners[labels > 0]):
            text_labels = labels[
                words.offsets[text_index] : words.offsets[text_index + 1]
            ]
            yield text_index, list(self._spans(texts[text_index].as_py(), text_labels))
