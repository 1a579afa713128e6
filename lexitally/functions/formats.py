"""The line formats of frequency tables and reports. Fields are never quoted or escaped.

=====================  ===========================
corpus table           ``count<TAB>word``
per-document table     ``count<TAB>doc word``
report                 ``rank: word,count``
=====================  ===========================

Words contain no spaces or tabs, so a document name ends at the last space in its line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    substring_index,
    when,
)

# The line that ends each document's section of a report.
SECTION_SEPARATOR = "-" * 27

# Counts are limited to 18 digits, which always fit in a 64-bit integer.
_CORPUS_LINE_PATTERN = r"^[0-9]{1,18}\t[^ \t]+\z"
_DOC_LINE_PATTERN = r"^[0-9]{1,18}\t[^\t]+ [^ \t]+\z"


def doc_word_key(doc: Column, word: Column) -> Column:
    """Build a space-separated composite key from a document name and a word."""
    return concat(doc, lit(" "), word)


def extract_word(key: Column) -> Column:
    """Return the word after the last space of a :func:`doc_word_key`, or a plain word unchanged."""
    return substring_index(key, " ", -1)


def extract_doc(key: Column) -> Column:
    """Return the document name before the last space of a :func:`doc_word_key`."""
    return left(key, length(key) - length(extract_word(key)) - 1)


def format_frequency_line(cnt: Column, key: Column) -> Column:
    """Format a frequency table line; ``key`` is a word or a :func:`doc_word_key`."""
    return concat(cnt.cast("string"), lit("\t"), key)


def is_frequency_line(line: Column, by_doc: Column) -> Column:
    """Return whether the line is well formed for its layout, or false if either argument is null."""
    matches = when(by_doc, line.rlike(_DOC_LINE_PATTERN)).when(
        ~by_doc, line.rlike(_CORPUS_LINE_PATTERN)
    )
    return coalesce(matches, lit(False))


def extract_count_text(line: Column) -> Column:
    """The count of a well-formed frequency line, as it is written there."""
    return substring_index(line, "\t", 1)


def extract_key(line: Column) -> Column:
    """The word, or document and word, of a well-formed frequency line."""
    return substring_index(line, "\t", -1)


def format_report_line(rank: Column, word: Column, cnt: Column) -> Column:
    """Format a report line as ``rank: word,count``."""
    return concat(rank.cast("string"), lit(": "), word, lit(","), cnt.cast("string"))
