"""Regex patterns and validators for fixed-format PII."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span of a given ``kind``. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def passes_luhn(text: str) -> bool:
    """Return whether the digits in ``text`` pass the Luhn checksum."""
    digits = _extract_digits(text)
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


def _is_dotted_quad(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ip_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return True


# (regex, validator) for each kind. A match counts only if its capture group matched. Where that
# group is optional, the regex consumes a failed candidate instead of retrying from each position
# inside it, which would take quadratic time.
_PII_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: True,
    ),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_dotted_quad),
    "card": (
        re.compile(r"[0-9]([ -]?[0-9])+"),
        lambda text: 16 <= len(_extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+([0-9])"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}

# Prefilters cheap enough to run on every text. The full regex can match only if its prefilter does.
PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "[0-9][ -]?[0-9]",
    "phone": r"\+[0-9]",
}

KINDS = tuple(_PII_PATTERNS)

# Word-shape features ignore actual values, so tagger spans must also pass these validators.
_VALUE_VALIDATORS = {
    "ip": _is_ip_address,
    "card": lambda text: 13 <= len(_extract_digits(text)) <= 19 and passes_luhn(text),
    "phone": lambda text: 7 <= len(_extract_digits(text)) <= 15,
}


def find_pattern_spans(text: str, kind: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches for ``kind``, skipping invalid ones."""
    pattern, validator = _PII_PATTERNS[kind]
    for match in pattern.finditer(text):
        if match[1] and validator(match[0]):
            yield Span(kind, *match.span())


def is_plausible(span: Span, text: str) -> bool:
    """Return whether the span's text passes the validator for its kind, if there is one."""
    validator = _VALUE_VALIDATORS.get(span.kind)
    return not validator or validator(text[span.start : span.end])
