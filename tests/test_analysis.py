"""Compare analyses with brute-force results, using tiny blocks and chunks to test boundaries."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from lexitally import WordList
from lexitally.analysis import vocabulary
from lexitally.analysis.audits import audit_frequency_tables, reconcile_frequency_tables
from lexitally.analysis.centrality import compute_centrality
from lexitally.analysis.concordance import build_concordance
from lexitally.analysis.cooccurrence import count_word_pairs
from lexitally.analysis.keywords import extract_log_likelihood_keywords
from lexitally.analysis.word_index import read_blocks, read_word_index, write_word_index
from lexitally.sources.tables import SCHEMAS
from tests.awkward import generate_edge_case_lines
from tests.support import (
    COUNTS_SCHEMA,
    LINES_SCHEMA,
    RULES,
    assert_same_rows,
    get_physical_plan,
    naive_tokenize,
    naive_extract_words,
    rows,
)


@pytest.mark.parametrize("lines_per_block", [1, 150, 10**9])
def test_concordance_context_spans_lines_and_blocks_but_not_documents(
    frame, lines_per_block
):
    corpus = generate_edge_case_lines() + [
        ("sparse.txt", 200 * i, "ox") for i in range(1, 15)
    ]
    watch_words = ["harbour", "the", "ox", "solitary"]
    expected = []
    for doc, lines in groupby(
        sorted(corpus, key=lambda row: row[:2]), lambda row: row[0]
    ):
        occurrences = [
            (line_no, pos, token)
            for _, line_no, line in lines
            for pos, token in enumerate(naive_tokenize(line), 1)
        ]
        tokens = [token for *_, token in occurrences]
        expected += [
            (
                doc,
                *occurrence,
                " ".join(tokens[max(i - 5, 0) : i]),
                " ".join(tokens[i + 1 : i + 6]),
            )
            for i, occurrence in enumerate(occurrences)
            if occurrence[2] in watch_words
        ]
    actual_df = build_concordance(
        frame(corpus, LINES_SCHEMA), WordList.of(watch_words), RULES, 5, lines_per_block
    )
    assert_same_rows(actual_df, expected)


def test_index_is_complete_when_stored_in_bounded_blocks(spark, frame, tmp_path):
    corpus = generate_edge_case_lines() + [
        ("short.txt", 9, "harbour harbour"),
        ("short.txt", 2, "harbour"),
    ]
    write_word_index(
        frame(corpus, LINES_SCHEMA), RULES, tmp_path / "index", lines_per_block=100
    )
    postings = defaultdict(lambda: defaultdict(list))
    for doc, line_no, line in corpus:
        for word in naive_extract_words(line):
            postings[word][doc].append(line_no)
    expected = [
        (word, doc, rank, len(docs[doc]), sorted(set(docs[doc])))
        for word, docs in postings.items()
        for rank, doc in enumerate(
            sorted(sorted(docs), key=lambda doc: -len(docs[doc])), 1
        )
    ]
    index_df = read_word_index(spark, tmp_path / "index")
    assert_same_rows(index_df, expected)
    blocks_df = read_blocks(spark, tmp_path / "index")
    assert blocks_df.where("array_max(line_nos) - array_min(line_nos) >= 100").isEmpty()
    lookup_plan = get_physical_plan(index_df.where("word = 'harbour'"))
    assert (
        lookup_plan.count("EqualTo(word,harbour)") == lookup_plan.count("FileScan") == 3
    )


@pytest.mark.parametrize("lines_per_block", [1, 3, 1_000])
def test_audit_detects_malformed_lines_and_order_violations_across_blocks(
    frame, lines_per_block
):
    rng = random.Random(5)
    counts = [rng.choice([None, None, *range(4)]) for _ in range(200)]
    # Lines without a count are synthetic malformed input.
    lines = [
        (1, "corpus", 0, line_no, f"{cnt}\tword{line_no}")
        for line_no, cnt in enumerate(counts, 1)
    ]
    valid_counts = [cnt for cnt in counts if cnt is not None]
    order_violations = sum(curr > prev for prev, curr in pairwise(valid_counts))
    audit_df = audit_frequency_tables(
        frame(lines, SCHEMAS["frequency_lines"]), 3, lines_per_block
    )
    assert rows(audit_df) == [
        (1, "corpus", 0, 200, 200 - len(valid_counts), order_violations, 0, 0, 0, False)
    ]


def test_reconciliation_handles_sums_exceeding_64_bits(frame):
    lines = [(1, "doc", 0, line_no, "9" * 18 + "\ta.txt king") for line_no in range(12)]
    diff_df = reconcile_frequency_tables(frame(lines, SCHEMAS["frequency_lines"]))
    total = 12 * (10**18 - 1)
    assert rows(diff_df) == [(1, "king", 0, total, -total)]


def test_keywords_handle_count_products_exceeding_64_bits(frame):
    large_cnt = 10**13
    counts = [
        ("x", "king", large_cnt + 1),
        ("x", "men", large_cnt),
        ("y", "king", large_cnt),
        ("y", "men", large_cnt),
    ]
    keywords_df = extract_log_likelihood_keywords(
        frame(counts, f"author string, {COUNTS_SCHEMA}"), "author"
    )
    assert_same_rows(
        keywords_df.select("author", "word"), [("x", "king"), ("y", "men")]
    )


def test_zipf_fit_handles_ties_spanning_chunks(frame, monkeypatch):
    monkeypatch.setattr(vocabulary, "_RANKS_PER_CHUNK", 7)
    counts = [max(1, 300 // rank) for rank in range(1, 401)]
    x, y = np.log(np.arange(1, 401)), np.log(counts)
    slope, intercept = np.polyfit(x, y, 1)
    fit_df = vocabulary.fit_zipf(
        frame([(f"w{rank}", cnt) for rank, cnt in enumerate(counts)], COUNTS_SCHEMA)
    )
    assert_same_rows(fit_df, [(400, -slope, intercept, np.corrcoef(x, y)[0, 1] ** 2)])


@pytest.mark.parametrize(
    "corpus",
    [
        generate_edge_case_lines()
        + [("pair", 1, "lonely couple"), ("star", 1, "ray1 sun ray2 sun ray3")],
        [("chain.txt", 1, " ".join(f"link{i}" for i in range(150)))],
    ],
    ids=["hubs and islands", "long chain"],
)
def test_centrality_matches_exact_pagerank(frame, corpus):
    edges = Counter()
    for *_, line in corpus:
        for src, dst in pairwise(naive_extract_words(line)):
            if src != dst:
                edges.update([(src, dst), (dst, src)])
    words = sorted({word for word, _ in edges})
    weights = np.array(
        [[edges[src, dst] for dst in words] for src in words], dtype=float
    )
    coefficients = np.eye(len(words)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(words), 0.15 / len(words))
    )

    actual = sorted(
        rows(
            compute_centrality(
                count_word_pairs(frame(corpus, LINES_SCHEMA), RULES, distance=1)
            )
        )
    )
    assert [row[:2] for row in actual] == list(zip(words, (weights > 0).sum(axis=0)))
    assert [row[2] for row in actual] == pytest.approx(expected_scores, rel=2e-8)


def _is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
