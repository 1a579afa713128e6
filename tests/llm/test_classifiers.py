"""Tests for gradient-boosted trees and the quality and URL classifiers, using held-out accuracy."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from lexitally.llm.boosting import BoostedTrees, BoostingOptions
from lexitally.llm.quality import (
    compute_document_statistics,
    score_quality,
    train_quality_classifier,
)
from lexitally.llm.queries import URL_RULES
from lexitally.llm.sampling import sample_by_hash
from lexitally.llm.urls import UrlClassifier, apply_rules, classify_urls, label_by_terms
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_doc_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
LABELLED_URLS_SCHEMA = "url string, verdict string"


def test_trees_learn_feature_interaction_and_match_manual_traversal():
    samples = np.random.default_rng(0).normal(size=(12_000, 5))
    labels = (samples[:, 1] > 0.4) != (samples[:, 3] ** 2 + samples[:, 4] > 1)
    model = BoostedTrees.fit(samples[:3_000], labels[:3_000])
    assert np.mean((model.predict(samples[3_000:]) > 0.5) == labels[3_000:]) > 0.95

    for sample, predicted in zip(
        samples[-20:], model.predict(samples)[-20:], strict=True
    ):
        log_odds = model.bias
        for tree, features in enumerate(model.features):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > model.thresholds[tree, node] else 1
                )
            log_odds += model.leaves[tree, node - len(features)]
        assert predicted == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_trees_without_signal_predict_the_base_rate():
    samples = np.ones((100, 2))
    assert BoostedTrees.fit(samples, np.arange(100) < 30).predict(
        samples
    ) == pytest.approx(0.3, abs=0.01)
    assert BoostedTrees.fit(samples, np.ones(100)).predict(samples).min() > 0.99
    assert BoostedTrees.fit(samples[:0], np.ones(0)).predict(samples) == pytest.approx(
        0.5
    )


@pytest.mark.parametrize("size", [1, 300, 30_000])
def test_sample_by_hash_returns_distinct_rows_with_smallest_hashes(spark, size):
    df = spark.range(40_000).selectExpr("greatest(id - 20000, 0) AS id")
    expected_df = df.distinct().selectExpr(
        "id", "shiftrightunsigned(xxhash64(id), 1) AS draw"
    )
    assert sample_by_hash(df, size).collect() == expected_df.orderBy("draw").select(
        "id"
    ).take(size)


def test_document_statistics_match_hand_computed_values():
    statistics = compute_document_statistics(
        pa.array(["a b", "Go go.\nGo go.\n\n#42 x", "", "x a"])
    )
    expected = {
        "words": 6,
        "word_length": 14 / 6,
        "distinct_words": 4 / 6,
        "words_used_once": 2 / 6,
        "top_word": 2 / 6,
        "repeated_pairs": 1 / 6,
        "words_per_line": 2,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
        "capitals": 2 / 20,
        "symbols": 1 / 20,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert all(values[2] == 0 for values in statistics.values())


def made_up_document(number: int) -> str:
    """Generate a synthetic document, corrupting every third one in one of three ways."""
    words = generate_text(number, 40 + number % 90).split()
    corrupted_texts = [
        " ".join(words[:4] * 20),
        "$$ ".join(words),
        " ".join(words).upper(),
    ]
    return " ".join(words) if number % 3 else corrupted_texts[number // 3 % 3]


def test_quality_classifier_trains_on_bounded_sample_with_dirty_labels(frame):
    texts = [
        *map(made_up_document, range(600)),
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000),
    ]
    docs = frame(make_doc_rows(texts), DOCS_SCHEMA)
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(400)]
    labels = frame(
        [*labels, *labels[:9], (None, 1), (1, None), (2, 7), (10**9, 0)], LABELS_SCHEMA
    )
    options = BoostingOptions(max_rows=200)
    model = train_quality_classifier(docs, labels, options)
    scores = dict(
        collect_row_counts(score_quality(docs, model), "doc_id", "score").keys()
    )
    assert all((scores[doc_id] > 0.5) == (doc_id % 3 > 0) for doc_id in range(400, 600))
    assert all(0 <= scores[doc_id] <= 1 for doc_id in range(len(texts)))
    retrained_model = train_quality_classifier(
        docs.repartition(3), labels.repartition(5), options
    )
    assert (retrained_model.leaves == model.leaves).all()


def test_longest_matching_rule_takes_precedence(frame):
    expected = {
        "http://a.example.com/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://WWW.Example.COM/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "://com/": ("com", "/", "com/", "allow"),
        "x://net/es/a\nb://c.com/": ("net", "/es/a\nb://c.com/", "net/es/", "block"),
        "http://example.com?p=/en/": ("example.com", "", None, None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "http://É.planet/es/": ("É.planet", "/es/", None, None),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    urls_df = frame([(url,) for url in expected], "url string")
    assert {
        row[0]: row[1:] for row in apply_rules(urls_df, URL_RULES).collect()
    } == expected
    assert collect_row_counts(apply_rules(urls_df, {}), "rule", "verdict") == {
        (None, None): len(expected)
    }

    untrained_classifier = UrlClassifier.train(frame([], LABELLED_URLS_SCHEMA))
    verdicts = collect_row_counts(
        classify_urls(urls_df, URL_RULES, untrained_classifier), "url", "verdict"
    )
    assert set(verdicts) == {
        (url, result[3] or "allow") for url, result in expected.items()
    }


def made_up_url(number: int) -> tuple[str, str]:
    """Generate a synthetic URL and its label.

    Blocked URLs have digits in the host, many query parameters, or the suffix ``.tset``.
    """
    name, page = generate_text(number, 2).split()
    noise = random.Random(number).randrange(10**5, 10**8)
    return [
        (f"https://{name}.test/{page}", "allow"),
        (f"https://www.{name}.test/{page}/{noise}.html?page=2", "allow"),
        (f"https://{name}{noise}.test/{page}", "block"),
        (f"https://{name}.test/{page}?a=1&b=2&c={noise}&d", "block"),
        (f"https://{name}.tset/{page}", "block"),
    ][number % 5]


def test_url_classifier_predicts_held_out_urls_and_is_overridden_by_rules(frame):
    labelled_rows = [
        *map(made_up_url, range(800)),
        (None, "block"),
        ("http://a.test/", None),
    ]
    classifier = UrlClassifier.train(frame(labelled_rows, LABELLED_URLS_SCHEMA))
    held_out_df = frame(
        list(map(made_up_url, range(800, 1_100))), "url string, truth string"
    )
    assert (
        classify_urls(held_out_df, {}, classifier).where("verdict = truth").count()
        >= 295
    )
    overridden_df = classify_urls(held_out_df, {"tset/": "allow"}, classifier).where(
        "rule = 'tset/'"
    )
    assert collect_row_counts(overridden_df, "truth", "verdict") == {
        ("block", "allow"): 60
    }
    assert (
        classifier.block_probabilities(pa.array([f"https://a.tset/{'x' * 3_000_000}"]))
        > 0.5
    )


def test_label_by_terms_matches_whole_alphabetic_tokens(frame):
    labelled_rows = [
        ("http://My-Ads2.test/", "block"),
        ("http://roads.test/", "allow"),
        (None, "allow"),
    ]
    assert set(
        collect_row_counts(
            label_by_terms(frame(labelled_rows, LABELLED_URLS_SCHEMA), ["ads"])
        )
    ) == set(labelled_rows)
