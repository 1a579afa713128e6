"""Test the query plan that builds the word graph's transition probabilities."""

from __future__ import annotations

from lexitally.analysis.centrality import _transitions
from lexitally.storage.scratch import materialize
from tests.support import rows, written_plans


def test_edges_are_scanned_once_when_hub_nodes_are_split(frame, as_if_large):
    leaf_nodes = [(f"word{n}", 1, 2, n) for n in range(1, 5)]
    nodes = [("hub", 4, 8, 0), *leaf_nodes]
    nodes = frame(nodes, "word string, neighbours long, strength long, node long")
    edges = [
        (*pair, 2) for word, *_ in leaf_nodes for pair in ((word, "hub"), ("hub", word))
    ]
    edges = frame(edges, "word string, partner string, pair_cnt long")
    nodes = materialize(nodes)
    with written_plans() as plans:
        actual = rows(_transitions(edges, nodes))
    assert sum(plan.count("LocalTableScan") for plan in plans) == 1
    expected = [
        transition for n in range(1, 5) for transition in ((0, n, 0.25), (n, 0, 1.0))
    ]
    assert sorted(row for row in actual if row[2]) == sorted(expected)
