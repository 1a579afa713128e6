"""Tests for SimHash fingerprints, anchors and grouping, checked against all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lexitally.llm.components import find_connected_components
from lexitally.llm.covering import (
    Anchors,
    find_close_fingerprint_pairs,
    find_nearest_anchors,
    compute_syndromes,
)
from lexitally.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    add_fingerprints,
)
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_row_counts,
    make_doc_rows,
    generate_text,
    get_ngrams,
    split_words,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text) -> int:
    words = split_words(ascii_lower(text))
    shingles = Counter(get_ngrams(words, 3) or [tuple(words)] * bool(words))
    hash_counts = {
        xxh64_intdigest(" ".join(shingle).encode(), 42): n
        for shingle, n in shingles.items()
    }
    votes = [
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * votes[bit] > shingles.total())
    )


def compute_expected_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for left, right in edges:
        merged_roots = roots[left], roots[right]
        roots = {
            node: min(merged_roots) if root in merged_roots else root
            for node, root in roots.items()
        }
    return roots


def test_fingerprints_match_reference_implementation(frame):
    texts = [
        *EDGE_CASE_TEXTS,
        "tie of four words",
        generate_text(1, 300),
        generate_text(2, 900_000, vocabulary=6),
    ]
    docs = frame(make_doc_rows(texts), DOCS_SCHEMA).coalesce(1)
    actual = collect_row_counts(add_fingerprints(docs), "doc_id", "fingerprint")
    assert set(actual) == set(make_doc_rows(map(plain_fingerprint, texts)))


def test_fingerprint_maps_to_exactly_the_anchors_within_radius_plus_threshold():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 3, np.uint64)
    fingerprints = np.append(fingerprints, find_nearest_anchors(fingerprints[:1]))
    assert not compute_syndromes(find_nearest_anchors(fingerprints)).any()
    assert (
        np.bitwise_count(fingerprints ^ find_nearest_anchors(fingerprints)).max() == 1
    )

    anchors = Anchors(reach=3, cell_bits=10)
    actual = Counter()
    for index, cell in zip(*anchors.cells(fingerprints), strict=True):
        actual.update(
            (index, anchor)
            for anchor in anchors.in_cell(fingerprints[[index]], cell)[1]
        )
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    hamming_balls = fingerprints[:, None] ^ np.array(flip_masks, np.uint64)
    expected = [
        (n, anchor)
        for n, ball in enumerate(hamming_balls)
        for anchor in ball[compute_syndromes(ball) == 0]
    ]
    assert actual == Counter(expected)


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_close_pairs_match_brute_force(frame, configure, limit):
    # With this many partitions, the cells around each cluster centre are treated as hot keys.
    configure("spark.sql.shuffle.partitions", "100")
    rng, fingerprints = random.Random(limit), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]:
        bit_positions = [0, 63, *rng.sample(range(1, 63), 8)]
        for _ in range(25):
            flipped_bits = rng.sample(bit_positions, rng.randint(0, 3))
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    fingerprints_df = frame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    ).repartition(2)
    pairs_df = find_close_fingerprint_pairs(fingerprints_df, limit)
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= limit
    ]
    assert sorted(tuple(sorted(row)) for row in pairs_df.collect()) == expected


def test_connected_components_of_chains_stars_and_cycles(frame, as_if_large):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(-30, 30), 60)),
        *((500, leaf) for leaf in range(100, 300)),
        *((rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(70)),
        *[(800, 801), (801, 800), (900, 900)],
    ]
    roots = compute_expected_roots({node for edge in edges for node in edge}, edges)
    expected = Counter((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_row_counts(
            find_connected_components(frame(edges, "left bigint, right bigint"))
        )
        == expected
    )


def test_groups_match_brute_force_on_skewed_data(frame, as_if_large):
    source_words = generate_text(1, 1_500).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 80) for n in range(20)),
        *[generate_text(99, 80)] * 60,
    ]
    texts += [
        " ".join(source_words[start : start + 1_000]) for start in range(0, 120, 2)
    ]
    random.Random(0).shuffle(texts)
    fingerprints = [plain_fingerprint(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = compute_expected_roots(range(len(texts)), edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[root]) > 2
        for doc_id, root in roots.items()
    )

    docs = frame(make_doc_rows(texts), DOCS_SCHEMA)
    expected = Counter(
        (doc_id, fingerprints[doc_id], root) for doc_id, root in roots.items()
    )
    assert collect_row_counts(near_duplicate_groups(docs)) == expected
    assert collect_row_counts(drop_near_duplicates(docs)) == Counter(
        {(root, texts[root]) for root in roots.values()}
    )


def test_handles_null_and_duplicate_ids(frame):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    docs = frame(
        [(None, a), (7, a), (None, b), (None, b), (1, c), (1, c), (1, d), (0, d)],
        DOCS_SCHEMA,
    )
    expected_groups = {
        (None, 7): 1,
        (7, 7): 1,
        (None, None): 2,
        (1, 1): 2,
        (1, 0): 1,
        (0, 0): 1,
    }
    assert (
        collect_row_counts(near_duplicate_groups(docs), "doc_id", "component_id")
        == expected_groups
    )
    assert collect_row_counts(drop_near_duplicates(docs)) == Counter(
        [(7, a), (None, b), (1, c), (0, d)]
    )
