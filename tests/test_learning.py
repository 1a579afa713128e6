"""Test ML models against dense reference implementations, synthetic themes and held-out data."""

from __future__ import annotations

import json
import logging
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lexitally import count_words
from lexitally.analysis.cooccurrence import count_word_pairs
from lexitally.learning.clusters import cluster_docs
from lexitally.learning.embeddings import find_nearest_words, train_word_embeddings
from lexitally.learning.genres import classify_genres, predict_genres
from lexitally.learning.neighbours import find_nearest_neighbours
from lexitally.learning.topics import train_topic_model
from lexitally.plans import learned
from tests.awkward import (
    generate_edge_case_lines,
    generate_edge_case_tables,
    write_collection,
)
from tests.support import (
    DOC_COUNTS_SCHEMA,
    LINES_SCHEMA,
    RULES,
    naive_count_doc_words,
    rows,
)

THEMES = ("sea", "war", "law")


@pytest.fixture(scope="module", params=["sample", "odd rows"])
def data_dir(request, frame, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.01"
    return write_collection(
        frame, tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


def _compute_tfidf_vectors(
    data_dir, one_doc_in=None
) -> tuple[dict[str, int], np.ndarray]:
    """Return each document's row index and the dense matrix of L2-normalized TF-IDF vectors."""
    docs = naive_count_doc_words(data_dir)
    doc_cnt = Counter(word for counts in docs.values() for word in counts)
    vocab = [
        word
        for word in doc_cnt
        if not one_doc_in or one_doc_in * doc_cnt[word] >= len(docs)
    ]
    idf = np.log1p(len(docs) / np.array([doc_cnt[word] for word in vocab]))
    matrix = (
        np.array([[counts.get(word, 0) for word in vocab] for counts in docs.values()])
        * idf
    )
    doc_index = {doc: idx for idx, doc in enumerate(docs)}
    return doc_index, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def themed_lines(frame):
    """Return lines for 60 documents, each sampled from one theme, plus a few edge cases."""
    rng = random.Random(7)

    def generate_line(theme):
        return "common " + " ".join(f"{theme}{rng.randrange(15)}" for _ in range(8))

    lines = [
        (f"{theme}{number}", line_no, generate_line(theme))
        for theme in THEMES
        for number in range(20)
        for line_no in range(1, 9)
    ]
    edge_cases = [("null", 1, None), ("wordless", 1, "the 12"), ("plain", 1, "common")]
    return frame(lines + edge_cases, LINES_SCHEMA)


@pytest.fixture(scope="module")
def themed_counts(themed_lines):
    return count_words(themed_lines, RULES, ["doc"])


def test_approx_related_docs_are_near_optimal_with_exact_scores(spark, data_dir):
    doc_index, vectors = _compute_tfidf_vectors(data_dir)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    actual = rows(learned.approx_related_docs(spark, str(data_dir)))
    assert len({row[:2] for row in actual}) == len(actual)
    assert max(Counter(doc for doc, _, _ in actual).values()) == 5
    for doc, other_doc, similarity in actual:
        assert similarity > 0
        assert similarity == pytest.approx(
            cosines[doc_index[doc], doc_index[other_doc]], rel=1e-9
        )
    assert sum(row[2] for row in actual) >= 0.95 * np.sort(cosines)[:, -5:].sum()


def test_neighbour_search_expands_until_quality_target_is_met(
    frame, caplog, as_if_large
):
    matrix = np.random.default_rng(8).random((40, 12)) ** 3
    weights = [
        (f"item{i}", f"feature{j}", float(x)) for (i, j), x in np.ndenumerate(matrix)
    ]
    with caplog.at_level(logging.INFO, "lexitally"):
        neighbours_df = find_nearest_neighbours(
            frame(weights, "item string, feature string, weight double"),
            3,
            0.97,
            breadth=2,
        )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    optimal_total = np.sort(normalized @ normalized.T)[:, -4:-1].sum()
    assert len(caplog.records) > 1
    assert sum(row[3] for row in rows(neighbours_df)) >= 0.97 * optimal_total


def test_embedding_neighbours_share_a_theme(themed_lines):
    actual = rows(
        find_nearest_words(
            train_word_embeddings(count_word_pairs(themed_lines, RULES, distance=2))
        )
    )
    themed_pairs = [
        (word, neighbour) for word, _, neighbour, _ in actual if word != "common"
    ]
    assert len(themed_pairs) == len(THEMES) * 15 * 5
    assert all(
        word[:3] == neighbour[:3] and word != neighbour
        for word, neighbour in themed_pairs
    )


def test_embeddings_match_dense_svd(frame, as_if_large):
    pairs_df = count_word_pairs(
        frame(generate_edge_case_lines(), LINES_SCHEMA), RULES, distance=4
    )
    counts = (
        pairs_df.toPandas()
        .pivot(index="word", columns="partner", values="pair_cnt")
        .fillna(0)
    )
    totals = counts.sum(axis=1)
    ratios = counts / np.outer(totals, totals) * totals.sum()
    ppmi = np.log(ratios.clip(lower=1))
    normalized = ppmi.to_numpy() / np.linalg.norm(ppmi, axis=1, keepdims=True)
    left_vectors, singular_values, _ = np.linalg.svd(
        normalized - normalized.mean(axis=0)
    )
    expected = left_vectors[:, :6] * singular_values[:6]
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)

    words, vectors = zip(*sorted(rows(train_word_embeddings(pairs_df, dimensions=6))))
    assert list(words) == list(ppmi.index)
    assert np.inner(vectors, vectors) == pytest.approx(expected @ expected.T, abs=1e-9)


def test_nearest_words_have_high_recall_with_small_blocks(frame):
    vectors = np.random.default_rng(9).standard_normal((2_000, 8))
    vectors[:700] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings = [(str(idx), list(vector)) for idx, vector in enumerate(vectors)]
    embeddings_df = frame(embeddings, "word string, vector array<double>")
    actual = rows(find_nearest_words(embeddings_df, block_size=64))
    fifth_best = np.sort(vectors @ vectors.T)[:, -6]
    assert len(actual) == 5 * len(vectors)
    assert (
        np.mean([cosine > fifth_best[int(word)] - 1e-9 for word, *_, cosine in actual])
        >= 0.95
    )


def test_cluster_distances_use_exact_centroids(spark, data_dir):
    doc_index, vectors = _compute_tfidf_vectors(data_dir, one_doc_in=25)
    actual = sorted(
        rows(learned.doc_clusters(spark, str(data_dir))),
        key=lambda row: doc_index[row[0]],
    )
    assert [row[0] for row in actual] == list(doc_index)
    cluster_ids, labels = np.unique([row[1] for row in actual], return_inverse=True)
    assert set(cluster_ids) <= set(range(12))
    centroids = [
        vectors[labels == label].mean(axis=0) for label in range(len(cluster_ids))
    ]
    distances = np.stack(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [row[2] for row in actual] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (
        assigned_distances.sum() < 0.95 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_clusters_recover_synthetic_themes(themed_counts):
    actual = rows(cluster_docs(themed_counts.where("doc <> 'plain'"), clusters=3))
    assert len({(doc[:3], cluster) for doc, cluster, _ in actual}) == 3
    assert len({cluster for _, cluster, _ in actual}) == 3


def test_topics_recover_synthetic_themes(themed_counts):
    model = train_topic_model(themed_counts, topics=3)
    mixtures = defaultdict(list)
    for doc, _, share, top_words in rows(model.labelled_mixes()):
        mixtures[doc].append((share, top_words.split()))
    assert len(mixtures) == 61
    assert all(
        sum(share for share, _ in mixture) == pytest.approx(1)
        for mixture in mixtures.values()
    )
    for doc in mixtures.keys() - {"plain"}:
        share, words = max(mixtures[doc])
        assert (
            share > 0.9
            and len(words) == 10
            and {word[:3] for word in words} == {doc[:3]}
        )


def test_genre_accuracy_on_held_out_works(spark, data_root, tmp_path):
    predictions = rows(
        learned.genre_classifier(spark, str(data_root / "sf0.01"), tmp_path / "out")
    )
    is_correct = [
        genre == predicted for _, genre, predicted in predictions if genre is not None
    ]
    metrics = json.loads((tmp_path / "out/metrics.json").read_text())
    assert metrics == {
        "held_out_docs": len(is_correct),
        "accuracy": pytest.approx(np.mean(is_correct)),
    }
    assert metrics["accuracy"] >= 0.7


def test_held_out_labels_do_not_leak_into_training(frame, themed_counts, tmp_path):
    works = [
        (f"{theme}{number}", 100 * theme_idx + number, theme if number % 5 else "wrong")
        for theme_idx, theme in enumerate(THEMES)
        for number in range(18)
    ]
    catalog_df = frame(works, "doc string, work_id bigint, genre string")
    actual = rows(classify_genres(themed_counts, catalog_df, tmp_path / "out"))
    expected = [
        (f"{theme}{number}", "wrong" if number < 18 else None, theme)
        for theme in THEMES
        for number in (0, 5, 10, 15, 18, 19)
    ]
    assert sorted(row for row in actual if row[0] != "plain") == sorted(expected)
    assert len(actual) == len(expected) + 1

    unseen_df = frame(
        [("new", "war3", 4), ("foreign", "unheard", 1)], DOC_COUNTS_SCHEMA
    )
    predicted = dict(rows(predict_genres(unseen_df, tmp_path / "out/model")))
    assert predicted["new"] == "war" and predicted["foreign"] in THEMES


def test_every_cooccurring_word_gets_neighbours_regardless_of_partitioning(
    frame, configure
):
    rng = random.Random(3)
    lines = [
        " ".join(f"word{int(rng.paretovariate(0.4))}" for _ in range(6))
        for _ in range(400)
    ]
    lines = frame(
        [("a.txt", *line) for line in enumerate([*lines, "only once"])], LINES_SCHEMA
    )
    results = []
    for num_partitions in ("2", "7"):
        configure("spark.sql.shuffle.partitions", num_partitions)
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
        pairs_df = count_word_pairs(lines, RULES, distance=4)
        embeddings_df = train_word_embeddings(
            pairs_df, dimensions=8, contexts=20, pools=20
        )
        results.append(
            sorted(
                row[:3]
                for row in rows(find_nearest_words(embeddings_df, block_size=32))
            )
        )
    assert (
        {row[0] for row in results[0]}
        == {row[0] for row in rows(pairs_df)}
        > {"only", "once"}
    )
    assert results[0] == results[1]


@pytest.fixture(scope="module")
def deeply_themed_counts(frame):
    """Return counts for 90 documents whose theme words are outside the top 800 by doc frequency."""
    rng, counts = random.Random(5), []
    for doc in (f"{theme}{number}" for theme in THEMES for number in range(30)):
        counts += [(doc, f"filler{n}", 1) for n in range(800) if rng.random() < 0.8]
        counts += [(doc, f"{doc[:3]}{n}", 6) for n in rng.sample(range(60), 30)]
    return frame(counts, DOC_COUNTS_SCHEMA)


def test_topic_model_uses_words_with_low_doc_frequency(deeply_themed_counts):
    mixtures = rows(train_topic_model(deeply_themed_counts, topics=3).labelled_mixes())
    dominant_topics = {
        doc: words for doc, _, _, words in sorted(mixtures, key=lambda row: row[2])
    }
    assert len(dominant_topics) == 90
    assert all(
        {word[:3] for word in words.split()} == {doc[:3]}
        for doc, words in dominant_topics.items()
    )


def test_genre_classifier_uses_words_with_low_doc_frequency(
    frame, deeply_themed_counts, tmp_path
):
    works = [
        (f"{theme}{number}", number, theme) for theme in THEMES for number in range(30)
    ]
    catalog_df = frame(works, "doc string, work_id bigint, genre string")
    predictions = rows(
        classify_genres(deeply_themed_counts, catalog_df, tmp_path / "out")
    )
    assert len(predictions) == 18 and all(
        genre == predicted for _, genre, predicted in predictions
    )
