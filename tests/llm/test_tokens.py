"""Round-trip tests for tokenization, sequence packing and token files."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexitally.llm.elias_fano import EliasFano
from lexitally.llm.packing import (
    PackingOptions,
    balance_steps,
    pack_documents,
    pack_sequences,
    plan_windows,
)
from lexitally.llm.token_files import (
    ShardWriter,
    TokenShard,
    read_manifest,
    read_token_store,
    write_token_store,
)
from lexitally.llm.token_ids import (
    DocumentEncoder,
    CachingEncoder,
    EncodedBatch,
    resolve_tokenizer_path,
)
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_doc_rows,
    generate_text,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
WHITESPACE_CHARS = "   \n\t\x1c\x85\xa0\u1680\u2003\u2028\u3000"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"\u0301\u0338aSΣé中😀1.='",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@cache
def encoder_for(name) -> CachingEncoder:
    return CachingEncoder(resolve_tokenizer_path(name).read_text())


def split_ids(ids, offsets) -> list[list[int]]:
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(plain_ids, name, texts):
    encoded = encoder_for(name).encode(pa.array(texts))
    assert split_ids(*encoded) == [plain_ids(name, text) for text in texts]


def test_cross_word_normalizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(resolve_tokenizer_path(BYTES).read_text())
    tokenizer_config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "w y"},
        "content": "!",
    }
    tokenizer_config = json.dumps(tokenizer_config)
    expected = Tokenizer.from_str(tokenizer_config).encode("in new york").ids
    assert split_ids(
        *CachingEncoder(tokenizer_config).encode(pa.array(["in new york", ""]))
    ) == [expected, []]


@given(st.lists(st.integers(1, 70), min_size=1, max_size=40))
def test_windows_contain_every_token_once_and_only_last_is_padded(lengths):
    windows = plan_windows(lengths, (4, 8, 16))
    pieces = [piece for _, pieces in windows for piece in pieces]
    packed_positions = sorted(
        (x.doc, x.start + n) for x in pieces for n in range(x.length)
    )
    assert packed_positions == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    gaps = [tier - sum(piece.length for piece in pieces) for tier, pieces in windows]
    assert not any(gaps[:-1]) and gaps[-1] >= 0


def test_gaps_are_filled_from_shorter_tiers_before_splitting_documents():
    windows = plan_windows([11, 5, 7, 1, 4, 16], (4, 8, 16))
    layout = [(tier, [piece.doc for piece in pieces]) for tier, pieces in windows]
    assert layout == [(16, [5]), (16, [0, 1]), (8, [2, 3]), (4, [4])]


def test_steps_have_single_tier_and_balanced_cost():
    tiers = np.repeat([16, 4], [80, 33])
    costs = np.random.default_rng(0).uniform(0.3, 1, len(tiers)) * tiers**2
    steps = balance_steps(tiers, costs, step_tokens=128)
    assert sorted(Counter(zip(steps, tiers, strict=True)).values()) == [8] * 10 + [
        16,
        17,
    ]
    assert len(set(steps)) == 12
    long_tier_costs = np.bincount(steps, costs)[np.unique(steps[:80])]
    assert long_tier_costs.max() < 1.05 * long_tier_costs.min()


def test_pack_documents_round_trip(spark, frame, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(n, n * 3) for n in range(150)),
    ]
    encoder = DocumentEncoder.load(spark, resolve_tokenizer_path(BYTES), end_id=0)
    docs = frame(make_doc_rows(texts), DOCS_SCHEMA).repartition(2)
    pieces = pack_documents(docs, encoder, PackingOptions(pool_tokens=50_000)).collect()

    ids_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    tiers = {}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {
        n: [*plain_ids(BYTES, text), 0] for n, text in make_doc_rows(texts)
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert (piece.doc_tokens, 4 * piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(piece.ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
        tiers[piece.sequence_id] = piece.tier
    assert all(
        sequence_lengths[sequence_id] <= tier for sequence_id, tier in tiers.items()
    )
    assert sequence_lengths.total() > 0.98 * sum(tiers.values())
    assert len({(x.step_id, x.tier) for x in pieces}) == len(
        {x.step_id for x in pieces}
    )


def test_packing_is_independent_of_row_order_within_partition(spark, frame):
    rows = [(n % 40 or None, generate_text(n, 30 + n % 3)) for n in range(90)]
    encoder = DocumentEncoder.load(spark, resolve_tokenizer_path(BYTES), end_id=0)
    forward_df, reversed_df = (
        pack_documents(
            frame(ordered_rows, DOCS_SCHEMA).coalesce(1),
            encoder,
            PackingOptions(pool_tokens=3_000),
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert collect_row_counts(forward_df) == collect_row_counts(reversed_df)


@pytest.mark.parametrize("count", [0, 70], ids=["empty", "odd"])
def test_sequences_are_concatenated_pieces_followed_by_padding(spark, frame, count):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 9_000),
        *(generate_text(n, n * 3) for n in range(59)),
    ][:count]
    docs = frame(
        [(n % 30 or None, text) for n, text in make_doc_rows(texts)], DOCS_SCHEMA
    ).coalesce(2)
    encoder = DocumentEncoder.load(spark, resolve_tokenizer_path(BYTES), end_id=7)
    options = PackingOptions(pool_tokens=5_000)
    expected = defaultdict(list)
    for piece in sorted(
        pack_documents(docs, encoder, options).collect(), key=lambda x: x.offset
    ):
        expected[piece.sequence_id, piece.step_id, piece.tier].append(piece)

    for sequence in pack_sequences(docs, encoder, options).collect():
        pieces = expected.pop((sequence.sequence_id, sequence.step_id, sequence.tier))
        assert sequence.pieces == [(x.doc_id, x.start, x.length) for x in pieces]
        assert sequence.n_tokens == sum(x.length for x in pieces)
        padding = np.full(sequence.tier - sequence.n_tokens, 7, "<u4").tobytes()
        assert sequence.ids == b"".join(x.ids for x in pieces) + padding
    assert not expected


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 600), max_size=400).map(sorted)
)
def test_elias_fano_round_trip(values):
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal():
    offsets = np.random.default_rng(0).integers(0, 2_000, 50_000).cumsum()
    encoded = EliasFano.encode(offsets)
    assert (encoded.select(np.arange(len(offsets))) == offsets).all()
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < np.log2(offsets[-1] / len(offsets)) + 2.5
    )
    with pytest.raises(IndexError):
        encoded.select([len(offsets)])
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize("largest", [65_535, 65_536])
def test_shard_supports_random_access_and_detects_truncation(largest):
    doc_ids = pa.array([None, -(2**63), 2**63 - 1])
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, largest)
    writer.append(
        EncodedBatch(doc_ids[:2], np.array([2, largest, 7, 2]), np.array([1, 3]))
    )
    writer.append(EncodedBatch(doc_ids[2:], np.array([9, 2]), np.array([2])))
    writer.finish()
    content = sink.getvalue()
    shard = TokenShard(pa.BufferReader(content))
    assert (len(shard), shard[1].tolist(), shard.doc_ids()) == (
        3,
        [largest, 7, 2],
        doc_ids,
    )
    with pytest.raises(ValueError, match="complete"):
        TokenShard(pa.BufferReader(content[:-1]))


def test_token_store_round_trip(spark, frame, plain_ids, tmp_path, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(n, n) for n in range(120)),
    ]
    rows = [((index * 37) % 131 - 50, text) for index, text in make_doc_rows(texts)]
    rows += [(None, "no id"), rows[20], rows[20]]
    encoder = DocumentEncoder.load(spark, resolve_tokenizer_path(WORDS), 2)
    store_path = tmp_path / "a [b] %20"
    write_token_store(frame(rows, DOCS_SCHEMA), encoder, store_path, shard_tokens=1_000)
    # Simulate an orphaned shard file from an executor that was lost mid-write.
    (store_path / "shard-000000-00000-abandoned.bin").write_bytes(b"unfinished")

    stored_rows = read_token_store(spark, store_path).orderBy("start").collect()
    rows.sort(key=lambda row: -99 if row[0] is None else row[0])
    expected = [(doc_id, [*plain_ids(WORDS, text), 2]) for doc_id, text in rows]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == expected
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(ids) for _, ids in expected)
    )
    assert read_manifest(spark, store_path).count() > 8
    with pytest.raises(FileExistsError):
        write_token_store(frame(rows, DOCS_SCHEMA), encoder, store_path)
