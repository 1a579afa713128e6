"""Reaching files from Python workers, which cannot use the session's own file systems."""

from __future__ import annotations

import re

from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """PyArrow's file system and path for a qualified location, or an error that names it."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    # The path is not percent-encoded, so only the part before it may be read as a URI.
    root, path = re.fullmatch(r"(?s)([^:]*:(?://[^/]*)?)(.*)", location).groups()
    try:
        files, prefix = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", root))
    except (OSError, ValueError) as error:
        raise OSError(f"PyArrow cannot reach {location}: {error}") from error
    return files, prefix.rstrip("/") + path


def is_reachable(location: str) -> bool:
    """Whether PyArrow has a file system for a qualified location."""
    try:
        resolve_filesystem(location)
    except OSError:
        return False
    return True
