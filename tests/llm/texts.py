"""Synthetic test data and pure-Python helpers shared by the LLM tests."""

from __future__ import annotations

import random
import re
from collections import Counter

DOCS_SCHEMA = "doc_id bigint, text string"

# Covers null, empty and blank texts, all six ASCII whitespace delimiters, Unicode whitespace that
# is not a delimiter, and several scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words",
    "a\tb\nc\x0bd\x0ce\rf g",
    "no\xa0break\u2028here \x1cor\x85here\u3000 either\x00 ",
    "ÉCOLE École école İ ΣΊΣΥΦΟΣ 中文 字 😀 😀😀 e\u0301 \u0301x",
    "it's <|endoftext|> don't  'll\n\n 12 345 ",
    "x" * 3_500,
]


def split_words(text: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def generate_text(seed: int, length: int, vocabulary: int = 5_000) -> str:
    """Generate seeded random pseudo-words. Long repeats are unlikely with the default vocabulary."""
    rng = random.Random(seed)
    syllables = "ba ko mi ru te sha no li ve dor".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(length))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def make_doc_rows(texts) -> list[tuple]:
    """Return ``(doc_id, text)`` rows with sequential IDs."""
    return list(enumerate(texts))


def get_ngrams(words: list, size: int) -> list[tuple]:
    """Return all n-grams of ``size`` words."""
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_duplicate_positions(
    words: list, size: int, counts: Counter | None = None
) -> set[int]:
    """Return the word positions covered by an n-gram that occurs more than once in ``counts``.

    ``counts`` defaults to the n-gram counts of ``words``.
    """
    ngrams = get_ngrams(words, size)
    counts = Counter(ngrams) if counts is None else counts
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


def collect_row_counts(df, *columns: str) -> Counter:
    """Collect a DataFrame's rows into a ``Counter`` for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*columns or ["*"]).collect())
