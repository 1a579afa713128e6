"""Sequence packing of tokenized documents for training with multiple context sizes."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lexitally.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_string_buffers,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_run_starts,
)
from lexitally.llm.batches import Batches, Columns, map_batches
from lexitally.llm.token_ids import TOKEN_DTYPE, DocumentEncoder, select_id_and_text

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, tier bigint, step_id bigint"
)
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, step_id bigint, tier bigint, n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint>>"
)

# Low bits of each sequence and step id reserved for a per-task counter.
_TASK_BITS = 36


@dataclass(frozen=True)
class PackingOptions:
    """Packing settings: ascending context sizes (``tiers``) and maximum tokens per training step.

    About ``pool_tokens`` tokens are packed at a time, which bounds task memory. The layout depends
    on row order, which can change when a task is retried after a shuffle, so each partition is
    sorted first. Disable ``sort_input`` only when the input is read directly from files.
    """

    tiers: tuple[int, ...] = (128, 256, 512, 1024)
    step_tokens: int = 32_768
    pool_tokens: int = 4_000_000
    sort_input: bool = True

    def __post_init__(self):
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError(f"tiers must be positive and ascending, not {self.tiers}")
        if self.step_tokens < self.tiers[-1]:
            raise ValueError(
                "a step must hold at least one sequence of the longest tier"
            )


class Piece(NamedTuple):
    """A contiguous token range of the document at index ``doc`` in the pool."""

    length: int
    doc: int
    start: int


class _TierQueues:
    """Per-tier queues of pending pieces, sorted by ascending length."""

    def __init__(self, tiers: Sequence[int]):
        self._tiers = tiers
        self.waiting: dict[int, list[Piece]] = {tier: [] for tier in tiers}

    def route(self, piece: Piece) -> None:
        """Enqueue a piece in the smallest tier that fits it."""
        insort(self.waiting[self._tiers[bisect_left(self._tiers, piece.length)]], piece)

    def take(self, capacity: int) -> Piece | None:
        """Pop the longest piece that fits, else a prefix of the shortest, or ``None`` if empty."""
        for queue in reversed(self.waiting.values()):
            if n_fitting := bisect_left(queue, (capacity + 1,)):
                return queue.pop(n_fitting - 1)
        for queue in self.waiting.values():
            if queue:
                length, doc, start = queue.pop(0)
                self.route(Piece(length - capacity, doc, start + capacity))
                return Piece(capacity, doc, start)
        return None


def plan_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> list[tuple[int, list[Piece]]]:
    """Bin-pack documents of the given lengths into windows, returned as ``(tier, pieces)`` pairs.

    Tiers are packed longest first so that pieces from shorter tiers can fill the gaps. Only the
    last window can be partially filled.
    """
    queues = _TierQueues(tiers)
    for doc, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            queues.route(Piece(min(tiers[-1], length - start), doc, start))
    windows = []
    for tier in reversed(tiers):
        while queues.waiting[tier]:
            pieces, capacity = [], tier
            while capacity and (piece := queues.take(capacity)):
                pieces.append(piece)
                capacity -= piece.length
            windows.append((tier, pieces))
    return windows


def balance_steps(tiers: np.ndarray, costs: np.ndarray, step_tokens: int) -> np.ndarray:
    """Return the training step index for each window.

    Each step contains windows from a single tier. Windows are sorted by cost and assigned in
    serpentine round-robin order, so a tier's steps differ in size by at most one window and have
    nearly equal cost.
    """
    steps = np.empty(len(tiers), np.int64)
    step_offset = 0
    for tier in np.unique(tiers):
        window_indices = np.flatnonzero(tiers == tier)
        n_steps = -(-len(window_indices) // (step_tokens // tier))
        round_idx, slot = np.divmod(np.arange(len(window_indices)), n_steps)
        sorted_by_cost = window_indices[
            np.argsort(-costs[window_indices], kind="stable")
        ]
        steps[sorted_by_cost] = step_offset + np.where(
            round_idx % 2, n_steps - 1 - slot, slot
        )
        step_offset += n_steps
    return steps


def _pack_partition(
    batches: Batches, encoder: DocumentEncoder, options: PackingOptions
) -> Iterator[Columns]:
    next_sequence_id = next_step_id = TaskContext.get().partitionId() << _TASK_BITS
    for doc_ids, token_ids, doc_tokens in encoder.pools(batches, options.pool_tokens):
        windows = plan_windows(doc_tokens.tolist(), options.tiers)
        tiers = np.array([tier for tier, _ in windows])
        piece_counts = np.array([len(pieces) for _, pieces in windows])
        length, doc_idx, start = np.array(
            [piece for _, pieces in windows for piece in pieces]
        ).T
        window_idx = lengths_to_row_indices(piece_counts)
        offsets = lengths_to_offsets(length)
        # Attention does not cross piece boundaries, so each piece costs its length squared.
        steps = balance_steps(
            tiers, np.bincount(window_idx, length**2), options.step_tokens
        )
        source_offsets = lengths_to_offsets(doc_tokens)[doc_idx] + start
        packed_ids = np.concatenate(
            [
                token_ids[pos : pos + n]
                for pos, n in zip(source_offsets, length, strict=True)
            ]
        )
        yield {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "ids": to_binary_array(packed_ids, offsets),
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": next_sequence_id + window_idx,
            "offset": offsets[:-1]
            - offsets[lengths_to_offsets(piece_counts)[window_idx]],
            "tier": tiers[window_idx],
            "step_id": next_step_id + steps[window_idx],
        }
        next_sequence_id += len(windows)
        next_step_id += int(steps.max()) + 1


def _assemble_sequences(
    batches: Batches, encoder: DocumentEncoder, options: PackingOptions
) -> Iterator[Columns]:
    """Concatenate each pool's pieces, already in sequence order, and pad the last sequence."""
    for pieces in _pack_partition(batches, encoder, options):
        run_starts = find_run_starts(pieces["sequence_id"])
        offsets = lengths_to_offsets(pieces["tier"][run_starts])
        token_ids = get_string_buffers(pieces["ids"])[0].view(TOKEN_DTYPE)
        padded_ids = np.pad(
            token_ids, (0, offsets[-1] - len(token_ids)), constant_values=encoder.end_id
        )
        metadata = pa.record_batch(
            {name: pieces[name] for name in ("doc_id", "start", "length")}
        )
        yield {
            **{
                name: pieces[name][run_starts]
                for name in ("sequence_id", "step_id", "tier")
            },
            "n_tokens": np.add.reduceat(pieces["length"], run_starts),
            "ids": to_binary_array(padded_ids, offsets),
            "pieces": to_list_array(
                metadata.to_struct_array(), np.append(run_starts, len(metadata))
            ),
        }


def _sort_if_requested(texts: DataFrame, options: PackingOptions) -> DataFrame:
    return texts.sortWithinPartitions("doc_id", "text") if options.sort_input else texts


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    options: PackingOptions = PackingOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Each document is routed to the smallest tier that fits it; longer documents are chunked to the
    longest tier. Each tier uses best-fit packing, with gaps filled from shorter tiers, and a piece
    is split only when no whole piece fits. Sequences are then grouped into balanced steps. Each
    partition is packed independently, one pool at a time, so there is no shuffle, failed tasks can
    be retried safely, and at most one sequence per pool needs padding.

    Each row has the ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its token ``ids`` as little-endian 32-bit integers, and its ``offset``
    within ``sequence_id``. That sequence has size ``tier`` and belongs to ``step_id``. Sequence and
    step ids are unique but not consecutive, and the layout depends on the input partitioning.

    A null or empty text is encoded as just the end token, and long texts are not truncated. Every
    row is treated as a document, even if its id is null or duplicated. Ties between equal-length
    pieces are broken by row order. Empty input returns no rows. Other input columns are ignored.
    """
    texts = _sort_if_requested(
        select_id_and_text(docs, id_column, text_column), options
    )
    return map_batches(
        texts,
        partial(_pack_partition, encoder=encoder, options=options),
        _PIECES_SCHEMA,
    )


def pack_sequences(
    docs: DataFrame,
    encoder: DocumentEncoder,
    options: PackingOptions = PackingOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents like :func:`pack_documents`, but return one training-ready row per sequence.

    ``ids`` contains ``tier`` little-endian 32-bit integers: ``n_tokens`` document tokens, padded
    with the end token. ``pieces`` lists each piece's ``doc_id``, ``start`` and ``length`` in order,
    from which attention masks and position ids can be derived. No shuffle is required, and edge
    cases are handled as in :func:`pack_documents`.
    """
    texts = _sort_if_requested(
        select_id_and_text(docs, id_column, text_column), options
    )
    return map_batches(
        texts,
        partial(_assemble_sequences, encoder=encoder, options=options),
        _SEQUENCES_SCHEMA,
    )
