"""DuckDB SQL fragments shared by the ``*_SQL`` statements defined alongside the queries.

Each relation is parenthesized so that it can follow ``FROM`` or ``AS``.
"""

from __future__ import annotations

STOP_WORDS = "(SELECT word FROM stop_words WHERE word IS NOT NULL)"
WATCHED_WORDS = (
    "(SELECT DISTINCT lower(word) AS word FROM watch_words WHERE word <> '')"
)
IS_NUMERIC = "regexp_full_match(word, '[-+]?[0-9]*')"
DECADE = "CAST(floor(written_year / 10) * 10 AS INTEGER)"

_NO_PUNCTUATION_OR_SPACE = r"'[^[:punct:] \t\n\r\f]+'"
SPELLING_LIST = f"regexp_extract_all(line, {_NO_PUNCTUATION_OR_SPACE})"
ANALYSIS_TOKEN_LIST = f"regexp_extract_all(lower(line), {_NO_PUNCTUATION_OR_SPACE})"


def scrubbed(
    line_expr: str = "lower(line)", files: str = "file_name = 'punctuation.txt'"
) -> str:
    """Build an expression that replaces matches of the selected skip patterns with spaces.

    Patterns are applied in byte order.
    """
    patterns = f"""(
        SELECT coalesce(list(DISTINCT pattern ORDER BY pattern), [])
        FROM skip_patterns WHERE pattern <> '' AND {files})"""
    return f"list_reduce({patterns}, lambda done, p: regexp_replace(done, p, ' ', 'g'), {line_expr})"


def token_list(line_expr: str) -> str:
    """Build an expression that splits a line into a list of whitespace-separated tokens."""
    return rf"regexp_extract_all({line_expr}, '[^ \t\n\r\f]+')"


REPORT_TOKEN_LIST = token_list(scrubbed())


def is_countable(stop_words: str = STOP_WORDS) -> str:
    """Build a predicate that checks ``word`` against the numeric, length and stop word filters."""
    return f"(NOT {IS_NUMERIC} AND strlen(word) >= 3 AND word NOT IN {stop_words})"


def tokens(lines: str = "corpus_lines", split: str = ANALYSIS_TOKEN_LIST) -> str:
    """Build a subquery with one row per token, replacing ``line`` with ``word`` and ``place``."""
    return f"""(
        SELECT * EXCLUDE (line, parts), unnest(parts) AS word,
               generate_subscripts(parts, 1) AS place
        FROM (SELECT *, {split} AS parts FROM {lines}))"""


def words(
    lines: str = "corpus_lines",
    split: str = ANALYSIS_TOKEN_LIST,
    stop_words: str = STOP_WORDS,
) -> str:
    """Build a subquery that filters :func:`tokens` by :func:`is_countable`."""
    return f"(SELECT * FROM {tokens(lines, split)} WHERE {is_countable(stop_words)})"


def counts(words_sql: str, *by: str) -> str:
    """Build a word count subquery with the ``by`` columns, ``word`` and ``cnt``."""
    return f"(SELECT {', '.join([*by, 'word'])}, count(*) AS cnt FROM {words_sql} GROUP BY ALL)"


def ranking(counts_sql: str, *by: str, k: int | None = 100) -> str:
    """Build a subquery for the top ``k`` words per group, or all words if ``k`` is None.

    The result has the ``by`` columns, ``rank``, ``word`` and ``cnt``.
    """
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    rank_expr = (
        f"row_number() OVER ({partition_clause} ORDER BY cnt DESC, word) AS rank"
    )
    qualify_clause = "" if k is None else f"QUALIFY rank <= {k}"
    return f"(SELECT {', '.join([*by, rank_expr])}, word, cnt FROM {counts_sql} {qualify_clause})"


def report(ranking_sql: str) -> str:
    """Build a subquery that formats a ranking as report rows with ``pos`` and ``line``."""
    return f"(SELECT rank AS pos, rank || ': ' || word || ',' || cnt AS line FROM {ranking_sql})"


def doc_report(ranking_sql: str) -> str:
    """Build a subquery that formats top-100 rankings as one report section per document.

    The result has the columns ``doc``, ``pos`` and ``line``.
    """
    return f"""(
        WITH ranked AS {ranking_sql}
        SELECT doc, rank AS pos, rank || ': ' || word || ',' || cnt AS line FROM ranked
        UNION ALL SELECT DISTINCT doc, 0, doc FROM ranked
        UNION ALL SELECT DISTINCT doc, 101, repeat('-', 27) FROM ranked)"""


REPORT_TOKENS = tokens(split=REPORT_TOKEN_LIST)
REPORT_WORDS = words(split=REPORT_TOKEN_LIST)
REPORT_COUNTS = counts(REPORT_WORDS)
REPORT_DOC_COUNTS = counts(REPORT_WORDS, "doc")

WORDS = words()
COUNTS = counts(WORDS)
DOC_COUNTS = counts(WORDS, "doc")

USABLE_SHARD_COUNTS = (
    "(FROM shard_counts WHERE doc IS NOT NULL AND word <> '' AND cnt >= 1)"
)

REVISED_LINES = """(
    WITH latest AS (
        SELECT * FROM doc_revisions
        WHERE changed_at IS NOT NULL AND change_kind IN ('put', 'delete')
        QUALIFY row_number() OVER (PARTITION BY doc ORDER BY changed_at DESC, revision_id DESC) = 1)
    SELECT doc, line FROM corpus_lines WHERE doc NOT IN (SELECT doc FROM latest)
    UNION ALL
    SELECT doc, body FROM latest WHERE change_kind = 'put')"""
