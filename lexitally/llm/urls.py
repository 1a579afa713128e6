"""Classify URLs with allow and block rules, falling back to boosted trees on lexical features."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    split,
    translate,
    when,
)

from lexitally.llm.arrays import byte_counts, entropy, safe_divide
from lexitally.llm.batches import Columns, annotate, text_or_empty
from lexitally.llm.boosting import BoostedTrees, BoostingOptions
from lexitally.llm.sampling import sample_by_hash

ALLOW, BLOCK = "allow", "block"

# Captures host, path and query, using regex syntax that Spark and Arrow interpret the same way.
_URL_PATTERN = r"://(?<host>[^/?#]*)(?<path>[^?#]*)\??(?<query>[^#]*)"

# (URL part, pattern) for each suffix that is frequency- and target-encoded from the labelled URLs.
_SUFFIX_PATTERNS = (
    ("host", r"(?P<suffix>[^.]*)$"),
    ("host", r"(?P<suffix>[^.]*\.[^.]*)$"),
    ("host", r"(?P<suffix>[^.]*\.[^.]*\.[^.]*)$"),
    ("path", r"(?P<suffix>\.[^./]*|/)$"),
)
_DIGITS = list(string.digits.encode())
_VOWELS = list(b"aeiou")
_SEPARATORS = list(b"./-_%&=")

# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_SMOOTHING_WEIGHT = 5
_NUM_FOLDS = 5


def _extract_url_part(url_column: str, group: int) -> Column:
    return regexp_extract(text_or_empty(url_column), _URL_PATTERN, group)


def apply_rules(
    pages: DataFrame, rules: Mapping[str, str], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``.

    ``rules`` maps a host and path such as ``example.com/en/`` to ``allow`` or ``block``. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. Ties in length
    are broken by byte order. If no rule matches, ``rule`` and ``verdict`` are null.

    The host follows the first ``://`` and has A-Z lower-cased. If the URL is null or has no
    ``://``, host and path are empty.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host = translate(
        _extract_url_part(url_column, 1), string.ascii_uppercase, string.ascii_lowercase
    )
    rule = verdict = when(lit(False), lit(None).cast("string"))
    for pattern in sorted(rules, key=lambda pattern: (-len(pattern), pattern)):
        domain, slash, prefix = pattern.partition("/")
        in_domain = concat(lit("."), "host").endswith(f".{domain.lower()}")
        is_match = in_domain & col("path").startswith(slash + prefix)
        rule = rule.when(is_match, pattern)
        verdict = verdict.when(is_match, rules[pattern])
    parsed = pages.withColumns({"host": host, "path": _extract_url_part(url_column, 2)})
    return parsed.withColumns({"rule": rule, "verdict": verdict})


def label_by_terms(
    pages: DataFrame, terms: Iterable[str], url_column: str = "url"
) -> DataFrame:
    """Add ``verdict``: ``block`` if a run of letters in the URL is one of the lower-case ``terms``.

    These are weak labels for training when no hand-labelled URLs are available. The classifier
    never sees the terms; it learns from the features of the matching URLs.
    """
    words = split(lower(text_or_empty(url_column)), "[^a-z]+")
    has_blocked_term = arrays_overlap(words, lit(list(terms)).cast("array<string>"))
    return pages.withColumn("verdict", when(has_blocked_term, BLOCK).otherwise(ALLOW))


def _extract_group(strings: pa.Array, pattern: str, group: str) -> pa.Array:
    return pc.struct_field(pc.extract_regex(strings, pattern), group).fill_null("")


def _parse_urls(urls: pa.Array) -> dict[str, pa.Array]:
    pattern = _URL_PATTERN.replace("(?<", "(?P<")
    host, path, query = (
        _extract_group(urls, pattern, name) for name in ("host", "path", "query")
    )
    return {"url": urls, "host": pc.ascii_lower(host), "path": path, "query": query}


def _lexical_features(parts: dict[str, pa.Array]) -> np.ndarray:
    """Compute the lexical feature matrix for parsed URLs.

    The features are path depth, query parameter count and, for each URL part, its length, digit and
    vowel ratios, entropy and separator counts.
    """
    columns = [
        pc.count_substring_regex(parts["path"], "[^/]+").to_numpy(),
        pc.count_substring_regex(parts["query"], "[^&]+").to_numpy(),
    ]
    for counts in map(byte_counts, parts.values()):
        length = counts.sum(axis=1)
        ratios = [
            safe_divide(counts[:, char_class].sum(axis=1), length)
            for char_class in (_DIGITS, _VOWELS)
        ]
        columns += [length, *ratios, entropy(counts), counts[:, _SEPARATORS]]
    return np.column_stack(columns)


def _extract_suffixes(parts: dict[str, pa.Array]) -> list[pa.Array]:
    return [
        _extract_group(parts[part], pattern, "suffix")
        for part, pattern in _SUFFIX_PATTERNS
    ]


@dataclass(frozen=True)
class SuffixStats:
    """Total and blocked counts of labelled URLs for each value of a suffix."""

    seen: Counter
    blocked: Counter

    @classmethod
    def of(cls, suffixes: pa.Array, is_blocked: np.ndarray) -> SuffixStats:
        """Count the total and blocked occurrences of each suffix."""
        return cls(
            Counter(suffixes.to_pylist()),
            Counter(suffixes.filter(is_blocked).to_pylist()),
        )

    def features(self, suffixes: pa.Array) -> np.ndarray:
        """Return each suffix's relative frequency in the labelled URLs and smoothed block rate."""
        dict_encoded = suffixes.dictionary_encode()
        total = max(self.seen.total(), 1)
        values = dict_encoded.dictionary.to_pylist()
        n_seen, n_blocked = (
            np.array([x[value] for value in values]) for x in (self.seen, self.blocked)
        )
        block_rate = (n_blocked + _SMOOTHING_WEIGHT * self.blocked.total() / total) / (
            n_seen + _SMOOTHING_WEIGHT
        )
        return np.column_stack([n_seen / total, block_rate])[
            dict_encoded.indices.to_numpy()
        ]


def _out_of_fold_features(suffixes: pa.Array, is_blocked: np.ndarray) -> np.ndarray:
    """Compute out-of-fold suffix features for the training URLs to avoid target leakage."""
    features = np.zeros((len(is_blocked), 2))
    for fold in range(_NUM_FOLDS):
        in_fold = np.arange(len(is_blocked)) % _NUM_FOLDS == fold
        stats = SuffixStats.of(suffixes.filter(~in_fold), is_blocked[~in_fold])
        features[in_fold] = stats.features(suffixes.filter(in_fold))
    return features


@dataclass(frozen=True)
class UrlClassifier:
    """A boosted tree model and the statistics used to compute its suffix features."""

    trees: BoostedTrees
    records: list[SuffixStats]

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        options: BoostingOptions = BoostingOptions(),
        url_column: str = "url",
        label_column: str = "verdict",
    ) -> UrlClassifier:
        """Train on at most ``options.max_rows`` URLs labelled ``allow`` or ``block``.

        Rows are sampled by hash. Other labels are ignored, null URLs are treated as empty, and
        duplicate rows count once. With no training data, every predicted probability is 0.5.
        """
        examples = labelled.where(col(label_column).isin(ALLOW, BLOCK)).select(
            text_or_empty(url_column).alias("url"),
            (col(label_column) == BLOCK).alias("blocked"),
        )
        sample = sample_by_hash(examples, options.max_rows).toArrow()
        is_blocked = sample["blocked"].to_numpy().astype(bool)
        parts = _parse_urls(sample["url"].cast(pa.string()).combine_chunks())
        suffixes = _extract_suffixes(parts)
        suffix_features = [
            _out_of_fold_features(values, is_blocked) for values in suffixes
        ]
        trees = BoostedTrees.fit(
            np.hstack([_lexical_features(parts), *suffix_features]), is_blocked, options
        )
        return cls(trees, [SuffixStats.of(values, is_blocked) for values in suffixes])

    def block_probabilities(self, urls: pa.Array) -> np.ndarray:
        """Predict the probability that each URL should be blocked."""
        parts = _parse_urls(urls)
        suffix_features = map(
            SuffixStats.features, self.records, _extract_suffixes(parts)
        )
        return self.trees.predict(
            np.hstack([_lexical_features(parts), *suffix_features])
        )


def _score_urls(urls: pa.Array, classifier: UrlClassifier) -> Columns:
    return {"block_score": classifier.block_probabilities(urls)}


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    classifier: UrlClassifier,
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add the columns of :func:`apply_rules` and the classifier's ``block_score``.

    If no rule matches, ``verdict`` is ``block`` when the score exceeds ``threshold`` and ``allow``
    otherwise. No shuffle is required. Null, empty, malformed and very long URLs all get a verdict,
    and identical URLs get the same one. Empty input produces empty output. Other columns are passed
    through, unless an output column of the same name overwrites them.
    """
    score_fn = partial(_score_urls, classifier=classifier)
    scored = annotate(pages, score_fn, "block_score double", url_column)
    predicted_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    with_rules = apply_rules(scored, rules, url_column)
    return with_rules.withColumn("verdict", coalesce("verdict", predicted_verdict))
