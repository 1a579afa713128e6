"""Tokenization and filtering rules for word counting."""

from __future__ import annotations

import hashlib
import json
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import xor

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, conv, count, left, lit, sha2

from lexitally.storage.scratch import materialize

# Lists up to this length are inlined as plan literals; longer ones are joined as DataFrames.
MAX_INLINE_WORDS = 1_000

# Skip patterns for the 32 ASCII punctuation marks, one per mark.
ASCII_PUNCTUATION = tuple("\\" + mark for mark in string.punctuation)


@dataclass(frozen=True)
class WordList:
    """An exact-match word set, such as stop words, stored inline if small or as a DataFrame."""

    words: tuple[str, ...] = ()
    table: DataFrame | None = None

    @classmethod
    def of(cls, words: Iterable[str]) -> WordList:
        """Create an inline list from the deduplicated, sorted ``words``."""
        return cls(words=tuple(sorted(set(words))))

    @classmethod
    def from_table(
        cls, entries: DataFrame, max_inline: int = MAX_INLINE_WORDS
    ) -> WordList:
        """Create a list from non-null ``entries.word``. Large lists are never fully collected."""
        words_df = entries.select("word").where(col("word").isNotNull())
        # Most lists fit inline even with duplicates, so try without distinct() to avoid a shuffle.
        for candidate_df in (words_df, words_df.distinct()):
            head = candidate_df.take(max_inline + 1)
            if len(head) <= max_inline:
                return cls.of(row.word for row in head)
        # Spark broadcasts a materialized table if it is small enough, or else uses a skew join.
        return cls(table=materialize(words_df.distinct()))

    @property
    def is_inline(self) -> bool:
        """Whether membership can be tested with :meth:`contains`, without a join."""
        return self.table is None

    def contains(self, word: Column) -> Column:
        """Return a membership predicate for ``word``. Only inline lists are supported."""
        if not self.is_inline:
            raise ValueError("a long word list must be joined; use flag() instead")
        return word.isin(*self.words) if self.words else lit(False)

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add the boolean column ``flag_col``, indicating whether ``word`` is in the list."""
        if self.is_inline:
            return df.withColumn(flag_col, self.contains(col("word")))
        lookup_df = self.table.withColumn(flag_col, lit(True))
        joined_df = df.join(lookup_df, "word", "left")
        return joined_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))

    def fingerprint(self) -> str:
        """Return a hash of the word set that is identical for inline and DataFrame storage."""
        if self.is_inline:
            hashes = (
                int(hashlib.sha256(x.encode()).hexdigest()[:15], 16) for x in self.words
            )
            return stable_hash([len(self.words), reduce(xor, hashes, 0)])
        word_hash = conv(left(sha2("word", 256), lit(15)), 16, 10).cast("bigint")
        return stable_hash(self.table.agg(count("*"), bit_xor(word_hash)).first())


@dataclass(frozen=True)
class WordRules:
    """Rules for tokenizing a line of text and filtering its tokens.

    The line is lowercased unless ``case_sensitive``. Matches of each of ``skip_patterns`` (Java
    regular expressions) are then replaced with a space, in the order given. The result is split
    on whitespace, and integers, tokens under ``min_bytes`` UTF-8 bytes and ``stop_words`` are
    dropped. Patterns and stop words are used exactly as given: they are never lowercased.
    """

    skip_patterns: tuple[str, ...] = ()
    stop_words: WordList = WordList()
    case_sensitive: bool = False
    min_bytes: int = 3

    def fingerprint(self) -> str:
        """Return a hash of the rules, used to detect counts computed under different rules."""
        stopword_hash = self.stop_words.fingerprint()
        return stable_hash(
            [self.skip_patterns, stopword_hash, self.case_sensitive, self.min_bytes]
        )


def stable_hash(values: Iterable[object]) -> str:
    """Return a deterministic hex digest of JSON-serializable values."""
    return hashlib.sha256(json.dumps(list(values)).encode()).hexdigest()[:32]
