"""Word-frequency analytics for large text collections, on Apache Spark."""

from lexitally.operators.counts import count_words, merge_counts
from lexitally.operators.ranking import rank_words, top_k
from lexitally.rules import ASCII_PUNCTUATION, WordList, WordRules
from lexitally.session import build_session
from lexitally.sources.text_folder import scan_text_lines, scan_with_filename

__all__ = [
    "ASCII_PUNCTUATION",
    "WordList",
    "WordRules",
    "build_session",
    "count_words",
    "merge_counts",
    "rank_words",
    "scan_text_lines",
    "scan_with_filename",
    "top_k",
]
