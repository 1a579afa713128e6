"""Distributed exchange clustering of a full vocabulary, with pair counts and classes in DataFrames.

Each word is identified by a key. The few frequent words are numbered from 0 (the end token). Every
other word is keyed by a negative hash, which assigns it to a shard. A shard holds the aggregated
pair counts of its words, and after each reassignment sends their classes to the shards that have
them as neighbours.

A frequent word would skew its shard, so its pairs are stored only in the other word's shard, and
are aggregated by class before they are used to reassign it.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lexitally.llm.arrays import lengths_to_offsets, concat_ranges
from lexitally.llm.batches import Batches, Columns, map_batches
from lexitally.llm.exchange import (
    best_classes,
    count_class_pairs,
    refine_classes,
    compute_log_likelihood,
)
from lexitally.storage.scratch import materialize

# These limits bound per-task memory and do not affect the result.
_TOKENS_PER_SHARD = 1 << 20
_MAX_BUFFERED_TOKENS = 1 << 20
_WORDS_PER_STEP = 1 << 12

_MESSAGE_SCHEMA = "shard int, kind string, label int, content binary"

# The concatenated token keys of some texts, delimited by end tokens, and each token's initial class.
Chain = tuple[np.ndarray, np.ndarray]


class _Message(NamedTuple):
    """Arrays sent to a shard. ``label``, usually the sender, orders messages of the same ``kind``."""

    shard: int
    kind: str
    label: int
    content: Any


class _Adjacency(NamedTuple):
    """Flattened adjacency lists. ``degrees`` holds each word's right and left neighbour counts."""

    words: np.ndarray
    degrees: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _compress_array(values: np.ndarray) -> tuple:
    """Compress an array that is shuffled in every sweep, grouping its mostly zero high bytes."""
    byte_planes = values.reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T
    return (
        values.dtype,
        values.shape,
        pa.compress(byte_planes.flatten(), "zstd", asbytes=True),
    )


def _decompress_array(kind: np.dtype, shape: tuple, content: bytes) -> np.ndarray:
    byte_planes = pa.decompress(content, kind.itemsize * math.prod(shape), "zstd")
    values = np.stack(
        np.frombuffer(byte_planes, np.uint8).reshape(kind.itemsize, -1), axis=1
    )
    return values.reshape(-1).view(kind).reshape(shape)


def _packed(parcels: Iterable[_Message]) -> Columns:
    rows = [
        message._replace(content=pickle.dumps(message.content)) for message in parcels
    ]
    return {name: [row[i] for row in rows] for i, name in enumerate(_Message._fields)}


def _deserialize_messages(batches: Batches) -> Iterator[_Message]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _Message(**row)._replace(content=pickle.loads(row["content"]))


def _get_payloads(parcels: list[_Message], kind: str) -> list:
    return [message.content for message in parcels if message.kind == kind]


def _get_adjacency_and_loops(parcels: list[_Message]) -> tuple[_Adjacency, np.ndarray]:
    (compressed,) = _get_payloads(parcels, "pairs")
    *adjacency, self_loops = (_decompress_array(*array) for array in compressed)
    return _Adjacency(*adjacency), self_loops


def _filter_by_kind(parcels: DataFrame, *kinds: str) -> DataFrame:
    return parcels.where(col("kind").isin(*kinds))


def _map_shards(func: Callable, shards: int, *dfs: DataFrame) -> DataFrame:
    """Apply ``func`` to each shard's ID and messages, one task per shard, to produce new messages."""

    def process_shard(batches: Batches) -> Iterator[Columns]:
        if messages := sorted(
            _deserialize_messages(batches), key=lambda message: message.label
        ):
            yield _packed(func(messages[0].shard, messages))

    partitioned = reduce(DataFrame.unionByName, dfs).repartitionById(shards, "shard")
    return map_batches(partitioned, process_shard, _MESSAGE_SCHEMA)


def _factorize_keys(
    keys: np.ndarray, n_frequent: int, shards: int
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return each key's index in the distinct keys, those keys, and each shard's slice of them.

    All frequent words come first, so their indices equal their keys.
    """
    encoded = pa.array(np.append(np.arange(n_frequent), keys)).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    shard_ids = np.where(distinct < 0, distinct % shards, -1)
    order = np.argsort(shard_ids, kind="stable")
    indices = np.empty_like(order)
    indices[order] = np.arange(len(order))
    bounds = np.searchsorted(shard_ids[order], np.arange(shards + 1))
    slices = {
        i: slice(*bounds[i : i + 2]) for i in np.flatnonzero(np.diff(bounds)).tolist()
    }
    return indices[encoded.indices.to_numpy()[n_frequent:]], distinct[order], slices


def _count_neighbours(
    batches: Batches,
    chains_in: Callable[[Batches], Iterable[Chain]],
    n_frequent: int,
    shards: int,
) -> Iterator[Columns]:
    """Emit pair counts by shard, pre-aggregated within the task using a bounded buffer."""
    buffer: list[Chain] = []

    def flush_buffer() -> Iterator[_Message]:
        keys, classes = map(np.concatenate, zip(*buffer, strict=True))
        buffer.clear()
        codes, words, slices = _factorize_keys(keys, n_frequent, shards)
        initial_classes = np.zeros(len(words), classes.dtype)
        initial_classes[codes] = classes
        rare_idx = np.flatnonzero(keys < 0)
        pair_keys = [
            2 * codes[rare_idx] << 32 | codes[rare_idx + 1],
            2 * codes[rare_idx] + 1 << 32 | codes[rare_idx - 1],
        ]
        cells, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        degrees = np.bincount(cells >> 32, minlength=2 * len(words)).reshape(-1, 2)
        offsets = lengths_to_offsets(degrees.sum(axis=1))
        for shard, word_slice in slices.items():
            pair_slice = slice(offsets[word_slice.start], offsets[word_slice.stop])
            neighbours = words[cells[pair_slice] & 0xFFFFFFFF]
            adjacency = _Adjacency(
                words[word_slice],
                _downcast_counts(degrees[word_slice]),
                neighbours,
                _downcast_counts(counts[pair_slice]),
            )
            yield _Message(
                shard, "counts", 0, (*adjacency, initial_classes[word_slice])
            )

    for chain in chains_in(batches):
        buffer.append(chain)
        if sum(len(keys) for keys, _ in buffer) >= _MAX_BUFFERED_TOKENS:
            yield _packed(flush_buffer())
    if buffer:
        yield _packed(flush_buffer())


def _sum_by_cell(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and their totals. Most counts are 1 and need no sorting."""
    distinct, totals = np.unique(cells, return_counts=True)
    repeated = np.flatnonzero(counts > 1)
    np.add.at(
        totals,
        np.searchsorted(distinct, cells[repeated]),
        counts[repeated].astype(np.int64) - 1,
    )
    return distinct, totals


def _merge_pair_counts(
    shard: int, parcels: list[_Message], n_frequent: int, shards: int
) -> Iterator[_Message]:
    """Merge a shard's pair counts and request its neighbours' classes from their shards."""
    columns = zip(*_get_payloads(parcels, "counts"), strict=True)
    keys, degrees, neighbours, counts, initial_classes = map(np.concatenate, columns)
    words, first_idx, word_idx = np.unique(keys, return_index=True, return_inverse=True)
    cells, neighbours, slices = _factorize_keys(neighbours, n_frequent, shards)
    cells |= np.repeat((2 * word_idx[:, None] + [0, 1]).ravel() << 32, degrees.ravel())
    cells, counts = _sum_by_cell(cells, counts)

    is_self_loop = words[cells >> 33] == neighbours[cells & 0xFFFFFFFF]
    self_loops = np.zeros(len(words), np.int64)
    self_loops[cells[is_self_loop] >> 33] = counts[is_self_loop]
    cells = cells[~is_self_loop]
    counts = counts[~is_self_loop]
    degrees = np.bincount(cells >> 32, minlength=2 * len(words)).reshape(-1, 2)
    adjacency = _Adjacency(
        words, *map(_downcast_counts, (degrees, cells & 0xFFFFFFFF, counts))
    )
    yield _Message(
        shard,
        "pairs",
        shard,
        [_compress_array(x) for x in (*adjacency, _downcast_counts(self_loops))],
    )
    yield _Message(shard, "start", shard, (words, initial_classes[first_idx]))
    yield from (
        _Message(dest, "wanted", shard, neighbours[word_slice])
        for dest, word_slice in slices.items()
    )


def _emit_class_updates(
    shard: int, classes: np.ndarray, n_moved: int, routes: dict
) -> Iterator[_Message]:
    yield _Message(shard, "own", shard, (classes, n_moved))
    yield from (
        _Message(dest, "classes", shard, classes[indices])
        for dest, indices in routes.items()
    )


def _build_routes(shard: int, parcels: list[_Message]) -> Iterator[_Message]:
    """Build a routing table of the words each shard requested, and send their initial classes."""
    ((words, classes),) = _get_payloads(parcels, "start")
    requests = (message for message in parcels if message.kind == "wanted")
    routes = {
        x.label: _downcast_counts(np.searchsorted(words, x.content)) for x in requests
    }
    yield _Message(shard, "routes", shard, routes)
    yield from _emit_class_updates(shard, classes, 0, routes)


def _reassign_words(
    shard: int,
    parcels: list[_Message],
    frequent: np.ndarray,
    joint: np.ndarray,
    turn: tuple,
) -> Iterator[_Message]:
    """Move each word with ``key % divisor == remainder``, as given by ``turn``, to its best class."""
    (adjacency, self_loops), ((old_classes, _),) = _get_adjacency_and_loops(
        parcels
    ), _get_payloads(parcels, "own")
    (routes,), (divisor, remainder) = _get_payloads(parcels, "routes"), turn
    neighbour_classes = np.concatenate([frequent, *_get_payloads(parcels, "classes")])
    lengths = adjacency.degrees.sum(axis=1, dtype=np.int64)
    offsets = lengths_to_offsets(lengths)
    new_classes = old_classes.copy()
    candidates = np.flatnonzero(adjacency.words % divisor == remainder)
    # Sort by degree: words of equal degree often have the same counts, which a step scores only once.
    candidates = candidates[
        np.argsort(_downcast_counts(lengths[candidates]), kind="stable")
    ]
    for start in range(0, len(candidates), _WORDS_PER_STEP):
        word_idx = candidates[start : start + _WORDS_PER_STEP]
        pair_idx = concat_ranges(offsets[word_idx], lengths[word_idx])
        rows = np.arange(2 * len(word_idx)).reshape(2, -1)
        cells = np.repeat(rows.T * len(joint), adjacency.degrees[word_idx].ravel())
        cells += neighbour_classes.take(adjacency.neighbours[pair_idx])
        context_counts = np.bincount(
            cells, adjacency.counts[pair_idx], rows.size * len(joint)
        )
        right_counts, left_counts = context_counts.reshape(2, -1, len(joint))
        new_classes[word_idx] = best_classes(
            joint,
            old_classes[word_idx],
            right_counts,
            left_counts,
            self_loops[word_idx],
        )
    yield from _emit_class_updates(
        shard, new_classes, int((new_classes != old_classes).sum()), routes
    )


def _count_class_pairs(
    shard: int, parcels: list[_Message], n_frequent: int, n_classes: int
) -> Iterator[_Message]:
    """Count how often each frequent word and each class follows and precedes each class's words."""
    (adjacency, self_loops), ((classes, n_moved),) = _get_adjacency_and_loops(
        parcels
    ), _get_payloads(parcels, "own")
    class_columns = (
        n_frequent + x.astype(np.int64) for x in _get_payloads(parcels, "classes")
    )
    columns = np.concatenate([np.arange(n_frequent), *class_columns])
    n_columns = n_frequent + n_classes
    rows = (2 * classes.astype(np.int64)[:, None] + [0, 1]).ravel()
    cells = (
        np.repeat(rows * n_columns, adjacency.degrees.ravel())
        + columns[adjacency.neighbours]
    )
    counts = np.bincount(cells, adjacency.counts, 2 * n_classes * n_columns).reshape(
        n_classes, 2, n_columns
    )
    counts[:, 0, n_frequent:] += np.diag(np.bincount(classes, self_loops, n_classes))
    yield from (
        _Message(i, "tally", i, _downcast_counts(counts[i]))
        for i in np.unique(classes).tolist()
    )
    yield _Message(n_classes, "moved", 0, np.array(n_moved))


def _sum_messages(batches: Batches) -> Iterator[Columns]:
    sums = defaultdict(int)
    for *key, content in _deserialize_messages(batches):
        sums[tuple(key)] += content.astype(np.int64)
    yield _packed(_Message(*key, total) for key, total in sums.items())


def _emit_word_classes(batches: Batches) -> Iterator[Columns]:
    messages = list(_deserialize_messages(batches))
    initial_states = _get_payloads(messages, "start")
    final_states = _get_payloads(messages, "own")
    for (words, _), (classes, _) in zip(initial_states, final_states, strict=True):
        yield {"key": words, "word_class": classes}


def cluster_all_words(
    texts: DataFrame,
    chains_in: Callable[[Batches], Iterable[Chain]],
    frequent_pairs: np.ndarray,
    frequent_classes: np.ndarray,
    n_rare_tokens: int,
    n_classes: int,
    max_sweeps: int,
) -> tuple[np.ndarray, DataFrame, np.ndarray]:
    """Return frequent words' classes, other words' ``key`` and ``word_class``, and class pair counts.

    In each sweep, every word is reassigned based on its own left and right class counts. Sharded
    words are reassigned in parallel. If their combined moves do not increase the likelihood, the
    moves are rolled back and the words are split into two halves, which are retried one at a time.
    The frequent words, whose moves affect each other most, are then reassigned sequentially. The
    likelihood therefore never decreases, and the result does not depend on the number of shards.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_frequent = len(frequent_classes)
    shards = max(parallelism, math.ceil(n_rare_tokens / _TOKENS_PER_SHARD))
    shard_kwargs = {"n_frequent": n_frequent, "shards": shards}
    counts = map_batches(
        texts,
        partial(_count_neighbours, chains_in=chains_in, **shard_kwargs),
        _MESSAGE_SCHEMA,
    )
    graph = materialize(
        _map_shards(partial(_merge_pair_counts, **shard_kwargs), shards, counts)
    )
    routed = materialize(
        _map_shards(_build_routes, shards, _filter_by_kind(graph, "start", "wanted"))
    )
    word_pairs = _filter_by_kind(graph, "pairs")
    routes = _filter_by_kind(routed, "routes")

    def collect_pair_counts(state: DataFrame) -> tuple[np.ndarray, int]:
        """Return pair counts (frequent words, then the rest by class) and the number of moves."""
        count_pairs = partial(
            _count_class_pairs, n_frequent=n_frequent, n_classes=n_classes
        )
        partial_counts = _map_shards(
            count_pairs, shards, word_pairs, state
        ).repartitionById(parallelism, "shard")
        pairs = np.pad(frequent_pairs, (0, n_classes))
        n_moved = 0
        sums = materialize(
            map_batches(partial_counts, _sum_messages, _MESSAGE_SCHEMA)
        ).toArrow()
        for _, kind, label, content in _deserialize_messages(sums.to_batches()):
            if kind == "moved":
                n_moved = int(content)
            else:
                pairs[n_frequent + label] = content[0]
                pairs[:n_frequent, n_frequent + label] = content[1, :n_frequent]
        return pairs, n_moved

    state = _filter_by_kind(routed, "own", "classes")
    classes, (pairs, _) = np.append(
        frequent_classes, np.arange(n_classes)
    ), collect_pair_counts(state)
    joint = count_class_pairs(pairs, classes, n_classes)
    initial_buckets = [(1, 0)]
    for _ in range(max_sweeps):
        prev_log_likelihood = compute_log_likelihood(joint)
        pending_buckets = list(initial_buckets)
        while pending_buckets:
            divisor, remainder = bucket = pending_buckets.pop()
            reassign = partial(
                _reassign_words, frequent=classes[:n_frequent], joint=joint, turn=bucket
            )
            new_state = materialize(
                _map_shards(reassign, shards, word_pairs, routes, state)
            )
            new_pairs, n_moved = collect_pair_counts(new_state)
            new_joint = count_class_pairs(new_pairs, classes, n_classes)
            if compute_log_likelihood(new_joint) > compute_log_likelihood(joint):
                state, pairs, joint = new_state, new_pairs, new_joint
            elif n_moved > 1:
                pending_buckets += [
                    (2 * divisor, remainder),
                    (2 * divisor, remainder + divisor),
                ]
                initial_buckets = [(2, 0), (2, 1)]
        classes = refine_classes(
            pairs, classes, n_classes, max_sweeps=1, movable=n_frequent
        )
        joint = count_class_pairs(pairs, classes, n_classes)
        if compute_log_likelihood(joint) <= prev_log_likelihood:
            break

    final_messages = _filter_by_kind(graph, "start").unionByName(
        _filter_by_kind(state, "own")
    )
    assignments = map_batches(
        final_messages.repartitionById(shards, "shard"),
        _emit_word_classes,
        "key long, word_class int",
    )
    return classes[:n_frequent], assignments, joint
