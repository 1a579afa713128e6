"""Column expressions for tokenizing lines and classifying tokens."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
)

from lexitally.functions.patterns import (
    ScrubPass,
    build_character_class,
    build_scrub_passes,
)

# The only token delimiters. Vertical tab and no-break space are not included.
WHITESPACE = " \t\n\r\f"
LINE_END_PATTERN = r"\r\n|\r|\n"
# An optional sign and any number of ASCII digits, so a lone sign is numeric too.
NUMERIC_PATTERN = r"^[-+]?[0-9]*\z"

# Nesting more replacements would overflow the stack, so longer lists run as a (slower) loop.
MAX_NESTED_PASSES = 64


def folded(line: Column, case_sensitive: bool = False) -> Column:
    """Lowercase the line, or return it unchanged if ``case_sensitive``."""
    return line if case_sensitive else lower(line)


def scrub_line(line: Column, patterns: Iterable[str]) -> Column:
    """Apply each pattern in order, replacing every match with one space."""
    return apply_scrub_passes(line, build_scrub_passes(patterns))


def apply_scrub_passes(line: Column, passes: Sequence[ScrubPass]) -> Column:
    """Apply the scrub passes to the line in order."""
    if len(passes) > MAX_NESTED_PASSES:
        regexes = lit([scrub_pass.regex for scrub_pass in passes])
        return aggregate(
            regexes, line, lambda text, regex: regexp_replace(text, regex, " ")
        )
    for scrub_pass in passes:
        line = regexp_replace(line, scrub_pass.regex, " ")
    return line


def tokenize_line(line: Column, patterns: Iterable[str] = ()) -> Column:
    """Scrub the line with ``patterns`` and return its non-empty tokens in order."""
    passes = build_scrub_passes(patterns)
    separators = WHITESPACE
    if passes and passes[-1].characters:
        # Replacing characters with spaces just before splitting is the same as splitting on them.
        separators += passes.pop().characters
    token_pattern = build_character_class(separators, negate=True) + "++"
    return regexp_extract_all(apply_scrub_passes(line, passes), lit(token_pattern), 0)


def is_numeric(token: Column) -> Column:
    """Return whether the token is an integer such as ``-42``. ``3.14`` and ``1st`` are not."""
    # Signs and digits sort before the colon, so ordinary words short-circuit before the regex.
    return (token < ":") & token.rlike(NUMERIC_PATTERN)


def is_short(token: Column, min_bytes: int) -> Column:
    """Return whether the token has fewer than ``min_bytes`` bytes (not characters) in UTF-8."""
    return octet_length(token) < min_bytes
