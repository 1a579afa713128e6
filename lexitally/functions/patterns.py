"""Validate skip patterns and group them to minimize the number of scans per line.

Patterns are applied sequentially, and in general cannot be combined into one regular expression.
However, consecutive patterns that each match one literal character cannot affect each other,
so they are merged into one pass. A punctuation file then costs one scan instead of 32.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

_METACHARACTERS = frozenset(r"\^$.|?*+()[]{}")


class InvalidPatternError(ValueError):
    """A skip pattern is not a valid Java regular expression."""


@dataclass(frozen=True)
class ScrubPass:
    """A single regex pass over a line: a set of literal ``characters`` or one general pattern."""

    regex: str
    characters: str = ""


def literal_character(pattern: str) -> str | None:
    """Return the single literal character ``pattern`` matches, or None for any other expression."""
    # Exclude the space, because it also matches the replacements made by other patterns.
    if len(pattern) == 1 and pattern != " " and pattern not in _METACHARACTERS:
        return pattern
    if len(pattern) == 2 and pattern[0] == "\\" and pattern[1] in string.punctuation:
        return pattern[1]
    return None


def build_character_class(characters: str, negate: bool = False) -> str:
    """Build a Java character class without ranges, which Java matches several times slower."""
    members = "".join(
        f"\\x{{{ord(character):x}}}" for character in sorted(set(characters))
    )
    return f"[{'^' if negate else ''}{members}]"


def validate_pattern(pattern: str) -> None:
    """Fail fast with :class:`InvalidPatternError` on the driver, rather than later in a task."""
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        reason = str(error).splitlines()[0]
        raise InvalidPatternError(
            f"invalid skip pattern {pattern!r}: {reason}"
        ) from None


def build_scrub_passes(patterns: Iterable[str]) -> list[ScrubPass]:
    """Validate ``patterns`` and group them into equivalent passes. Empty patterns are ignored."""
    passes = []
    for is_literal, group in groupby(
        filter(None, patterns), lambda p: bool(literal_character(p))
    ):
        if is_literal:
            characters = "".join(map(literal_character, group))
            passes.append(ScrubPass(build_character_class(characters), characters))
        else:
            for pattern in group:
                validate_pattern(pattern)
                passes.append(ScrubPass(pattern))
    return passes
