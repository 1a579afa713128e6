"""Document quality classifier using gradient-boosted trees over text statistics."""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from lexitally.llm.arrays import to_list_array, byte_counts, entropy, safe_divide
from lexitally.llm.batches import Columns, annotate
from lexitally.llm.boosting import BoostedTrees, BoostingOptions
from lexitally.llm.sampling import sample_by_hash
from lexitally.llm.words import Words
from lexitally.storage.scratch import materialize

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "small_letters": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "stops": b".?",
    "exclamations": b"!",
    "commas": b",;:",
    "symbols": b"#*$%&|<>",
    "other_marks": b"\"'()+-/=@[\\]^_`{}~",
    "beyond_ascii": bytes(range(128, 256)),
}


def _count_repeated_bigrams(words: Words) -> np.ndarray:
    """Count the word bigrams in each text that duplicate an earlier bigram."""
    unique_symbols, codes = np.unique(words.local_symbols(), return_inverse=True)
    is_same_text = words.owners[1:] == words.owners[:-1]
    bigrams = np.sort((codes[:-1] * len(unique_symbols) + codes[1:])[is_same_text])
    repeated = unique_symbols[
        bigrams[1:][bigrams[1:] == bigrams[:-1]] // max(len(unique_symbols), 1)
    ]
    return np.bincount(
        repeated // max(len(words.coded[1]), 1), minlength=len(words.counts)
    )


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute size, vocabulary, repetition, layout and character features (0 where undefined)."""
    words = Words.of(texts)
    lines = Words.lines_of(texts)
    byte_freqs = byte_counts(texts)
    n_bytes = byte_freqs.sum(axis=1)
    word_lengths = pc.utf8_length(words.values).to_numpy().astype(np.float64)
    text_indices, term_freqs = words.frequencies()
    max_term_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freq, text_indices, term_freqs)

    def divide_by_word_count(totals: np.ndarray) -> np.ndarray:
        return safe_divide(totals, words.counts)

    def normalize_term_weights(weights: np.ndarray | None) -> np.ndarray:
        return divide_by_word_count(np.bincount(text_indices, weights, len(texts)))

    mean_length = divide_by_word_count(words.sum_per_text(word_lengths))
    # Quantize to multiples of 2**-16 so sums are exact and independent of the rest of the batch.
    surprisal = (
        np.round(np.log2(words.counts[text_indices] / term_freqs) * 2**16) / 2**16
    )
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines.values), -1)
    has_terminal_punct = pc.is_in(last_chars, pa.array(list('.?!"'))).to_numpy(
        zero_copy_only=False
    )
    return {
        "words": words.counts,
        "word_length": mean_length,
        "word_length_variance": divide_by_word_count(
            words.sum_per_text(word_lengths**2)
        )
        - mean_length**2,
        "short_words": divide_by_word_count(words.sum_per_text(word_lengths <= 3)),
        "distinct_words": normalize_term_weights(None),
        "words_used_once": normalize_term_weights(term_freqs == 1),
        "word_entropy": normalize_term_weights(term_freqs * surprisal),
        "top_word": divide_by_word_count(max_term_freq),
        "repeated_pairs": divide_by_word_count(_count_repeated_bigrams(words)),
        "words_per_line": safe_divide(words.counts, lines.counts),
        "repeated_lines": safe_divide(
            lines.counts - lines.distinct_counts(), lines.counts
        ),
        "finished_lines": safe_divide(
            lines.sum_per_text(has_terminal_punct), lines.counts
        ),
        "byte_entropy": entropy(byte_freqs),
        **{
            name: safe_divide(byte_freqs[:, list(x)].sum(axis=1), n_bytes)
            for name, x in _BYTE_CLASSES.items()
        },
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values()))


def _build_feature_column(texts: pa.Array) -> Columns:
    features = _build_feature_matrix(texts)
    return {
        "features": to_list_array(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )
    }


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    options: BoostingOptions = BoostingOptions(),
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> BoostedTrees:
    """Train boosted trees on a hash-based sample of at most ``options.max_rows`` labelled rows.

    ``labels`` maps document ids to a label of 0 or 1. It is sampled first and then broadcast, so
    document text is never shuffled. Features are computed from the text only.

    Null ids, labels other than 0 or 1, and ids with no matching document are ignored. Duplicate
    labels are deduplicated, conflicting labels are both kept, and each distinct text that shares an
    id is a separate example. With no training examples, every score is 0.5.
    """
    id_labels = labels.select(
        col(id_column).alias("id"), col(label_column).alias("label")
    )
    valid_labels = id_labels.where(col("id").isNotNull() & col("label").isin(0, 1))
    sampled_labels = sample_by_hash(valid_labels, options.max_rows)
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    examples = texts.join(broadcast(sampled_labels), "id")
    featurized = annotate(
        examples, _build_feature_column, "features array<double>", "text"
    ).drop("text")
    # Sample again because duplicate document ids can fan the join out beyond max_rows.
    sample = sample_by_hash(materialize(featurized), options.max_rows).toArrow()
    n_features = _build_feature_matrix(pa.array([""])).shape[1]
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, n_features)
    return BoostedTrees.fit(
        features, sample["label"].to_numpy().astype(np.int64), options
    )


def _predict_scores(texts: pa.Array, model: BoostedTrees) -> Columns:
    return {"score": model.predict(_build_feature_matrix(texts))}


def score_quality(
    docs: DataFrame, model: BoostedTrees, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the predicted probability that the document has label 1.

    No shuffle is required. A null text is scored as an empty string, whose features are all 0, and
    long texts are not truncated. Identical texts get identical scores, and empty input returns no
    rows. Other columns pass through unchanged, but an existing ``score`` column is overwritten.
    """
    return annotate(
        docs, partial(_predict_scores, model=model), "score double", text_column
    )
