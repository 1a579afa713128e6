"""File name rules: skip hidden files, decompress ``.gz`` and read everything else as plain text.

Spark's text source differs: it decompresses many more suffixes, case-insensitively, and skips names
that look like in-progress uploads. Such *misread* files are excluded from it and read directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from lexitally.storage.paths import HIDDEN_PREFIXES

GZIP_SUFFIX = ".gz"

# Suffixes that Spark recognizes as compression codecs or as an in-progress upload.
_CODEC_SUFFIXES = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".lzo",
    ".snappy",
    ".zst",
    ".zstd",
)
_UPLOAD_SUFFIX = "._COPYING_"


def _case_insensitive_glob(text: str) -> str:
    return "".join(f"[{char}{char.upper()}]" for char in text)


def _globs_excluding_suffixes(suffixes: Iterable[str], tail: str = "") -> Iterator[str]:
    """Yield globs that together match names ending in ``tail`` but not in any ``suffix + tail``."""
    if "" in suffixes:
        return
    last_chars = "".join(sorted({suffix[-1] for suffix in suffixes}))
    yield _case_insensitive_glob(tail)
    yield f"*[!{last_chars}{last_chars.upper()}]{_case_insensitive_glob(tail)}"
    for char in last_chars:
        yield from _globs_excluding_suffixes(
            [x[:-1] for x in suffixes if x[-1] == char], char + tail
        )


HIDDEN_GLOB = "[_.]*"
GZIP_GLOB = f"[!_.]*{GZIP_SUFFIX}"
PLAIN_GLOB = "[!_.]{" + ",".join(_globs_excluding_suffixes(_CODEC_SUFFIXES)) + "}"
SPARK_READABLE_GLOB = f"{{{PLAIN_GLOB},{GZIP_GLOB}}}"

_OTHER_CODEC_GLOBS = [
    _case_insensitive_glob(suffix)
    for suffix in _CODEC_SUFFIXES
    if suffix != GZIP_SUFFIX
]
MISREAD_GLOB = (
    "[!_.]*{"
    + ",".join([*_OTHER_CODEC_GLOBS, ".GZ", ".Gz", ".gZ", _UPLOAD_SUFFIX])
    + "}"
)


def is_misread(relative_path: str) -> bool:
    """Return whether this is a non-hidden input file that Spark would wrongly decompress or skip."""
    parts = relative_path.split("/")
    if any(part.startswith(HIDDEN_PREFIXES) for part in parts):
        return False
    has_other_codec = parts[-1].lower().endswith(_CODEC_SUFFIXES) and not parts[
        -1
    ].endswith(GZIP_SUFFIX)
    return has_other_codec or any(part.endswith(_UPLOAD_SUFFIX) for part in parts)
