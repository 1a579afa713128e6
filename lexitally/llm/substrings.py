"""Exact substring deduplication: remove long repeated passages using suffix automata."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from lexitally.llm.arrays import lengths_to_row_indices
from lexitally.llm.automaton import SuffixAutomaton
from lexitally.llm.batches import (
    Batches,
    Columns,
    annotate,
    map_batches,
    text_or_empty,
    make_temp_column_name,
)
from lexitally.llm.reference_shards import Reference, build_reference, content_key
from lexitally.llm.words import Words
from lexitally.operators.lookups import join_lookup
from lexitally.storage.scratch import materialize

_RESULT_SCHEMA = "n_words bigint, n_removed bigint, kept_text string"


@dataclass(frozen=True)
class SubstringOptions:
    """Options for substring deduplication. Only ``min_words`` affects the result.

    Repeats of at least ``min_words`` words are removed. Anchors are ``anchor_words`` words long;
    an anchor with more than ``crowd`` occurrences is replaced by full windows. Each reference shard
    holds about ``shard_words`` words. The automata are broadcast if the shards hold at most
    ``broadcast_words`` words in total.
    """

    min_words: int = 35
    anchor_words: int = 8
    crowd: int = 64
    shard_words: int = 50_000
    broadcast_words: int = 200_000

    def __post_init__(self):
        if min(self.min_words, self.anchor_words, self.crowd, self.shard_words) < 1:
            raise ValueError("lengths and sizes must be positive")


def _build_shards(
    batches: Batches, shard_words: int
) -> Iterator[tuple[list[dict], SuffixAutomaton]]:
    """Group passages into shards and yield each shard with its suffix automaton.

    The input must be sorted by the partition key ``home``. A key is never split across shards.
    """

    def finalize_shard(shard: list[dict]) -> tuple[list[dict], SuffixAutomaton]:
        return shard, SuffixAutomaton(
            (row["text"].split(" "), row["copies"]) for row in shard
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    shard, word_count = [], 0
    for _, passages in groupby(rows, itemgetter("home")):
        for passage in passages:
            shard.append(passage)
            word_count += passage["words"]
        if word_count >= shard_words:
            yield finalize_shard(shard)
            shard, word_count = [], 0
    if shard:
        yield finalize_shard(shard)


def _remove_spans(
    words: Words, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Remove the words covered by the given spans, which may overlap."""
    text_offsets = words.offsets[texts]
    size = len(words.values) + 1
    deltas = np.bincount(text_offsets + starts, minlength=size) - np.bincount(
        text_offsets + ends, minlength=size
    )
    kept_words = words.where(np.cumsum(deltas[:-1]) == 0)
    n_removed = words.counts - kept_words.counts
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "kept_text": kept_words.joined(),
    }


def _build_automata(batches: Batches, shard_words: int) -> Iterator[Columns]:
    for _, automaton in _build_shards(batches, shard_words):
        yield {"automaton": [pickle.dumps(automaton)]}


def _broadcast_automata(
    shards: DataFrame, num_partitions: int, shard_words: int
) -> Broadcast:
    """Build the automata on the executors and broadcast them. The caller must check their size."""
    partitioned = shards.repartition(num_partitions, "home").sortWithinPartitions(
        "home"
    )
    build_fn = partial(_build_automata, shard_words=shard_words)
    pickled_rows = map_batches(partitioned, build_fn, "automaton binary").collect()
    return shards.sparkSession.sparkContext.broadcast(
        [pickle.loads(x) for (x,) in pickled_rows]
    )


def _deduplicate_documents(
    texts: pa.Array, automata: Broadcast, min_words: int
) -> Columns:
    words = Words.of(texts)
    spans = [
        (row_index, *span)
        for row_index, text in enumerate(words.joined().to_pylist())
        for automaton in automata.value
        for span in automaton.repeated_spans(text.split(" "), min_words)
    ]
    return _remove_spans(words, *np.array(spans, np.int64).reshape(-1, 3).T)


def _match_passages(batches: Batches, options: SubstringOptions) -> Iterator[Columns]:
    for shard, automaton in _build_shards(batches, options.shard_words):
        texts = (row["text"].split(" ") for row in shard)
        yield {
            "key": [row["key"] for row in shard],
            "uses": [row["copies"] for row in shard],
            "spans": [
                automaton.repeated_spans(words, options.min_words) for words in texts
            ],
        }


def _map_spans_to_sources(passages: DataFrame, matches: DataFrame) -> DataFrame:
    """Convert the ``spans`` of distinct passages to word offsets in their source texts."""
    joined = join_lookup(
        passages.select("key", "source", "start"), matches, "key", sizes="uses"
    )
    source_span = struct(
        *((col(bound) + col("start")).alias(bound) for bound in ("first", "stop"))
    )
    return (
        joined.select("source", "start", inline("spans"))
        .groupBy(col("source").alias("key"))
        .agg(collect_set(source_span).alias("spans"))
    )


def _match_spans_by_shard(reference: Reference, options: SubstringOptions) -> DataFrame:
    """Match each shard within its partition and return the documents' ``key`` and ``spans``."""
    partitioned = reference.shards.repartition("home").sortWithinPartitions("home")
    schema = "key binary, uses bigint, spans array<struct<first: int, stop: int>>"
    matches = materialize(
        map_batches(partitioned, partial(_match_passages, options=options), schema)
    )
    hot_key_counts = reference.crowded.select("key", col("copies").alias("uses"))
    hot_key_matches = _map_spans_to_sources(reference.refined, matches).join(
        hot_key_counts.hint("merge"), "key"
    )
    return materialize(
        _map_spans_to_sources(reference.passages, matches.unionByName(hot_key_matches))
    )


def _cut_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    row_indices = lengths_to_row_indices(spans.value_lengths().fill_null(0).to_numpy())
    return _remove_spans(
        Words.of(texts), row_indices, *(x.to_numpy() for x in spans.flatten().flatten())
    )


def remove_repeated_passages(
    docs: DataFrame,
    options: SubstringOptions = SubstringOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``kept_text`` (the text without repeated passages), ``n_words`` and ``n_removed``.

    A word is removed if it is part of ``min_words`` consecutive words that also occur at another
    position in the input, including in the same document. All occurrences are removed, and the
    remaining words are joined with single spaces.

    The reference is the set of candidate passages that may repeat. It is sharded so that identical
    passages are co-located, and a suffix automaton is built per shard. Streaming text through an
    automaton yields its matching statistics, and maximal matches of at least ``min_words`` words
    are removed. If the reference fits within ``broadcast_words``, the automata are broadcast and
    matched against whole documents. A larger reference cannot be broadcast, so each automaton stays
    on the executor that built it and receives only the document passages that can match it. Both
    strategies compare the actual words, so matches are exact.

    Null and empty texts have no words, and long texts are searched in full. Duplicate rows count as
    repeats, so both lose all their words unless they have fewer than ``min_words``. Ids may be null
    or duplicated. Empty input produces empty output. Other columns are passed through, unless an
    output column of the same name overwrites them. ``docs`` is scanned three times.
    """
    # The id only salts the key, to spread duplicates of one text across tasks.
    doc_key = content_key(xxhash64(id_column), text_or_empty(text_column))
    texts = docs.select(
        doc_key.alias("key"),
        text_or_empty(text_column).alias("text"),
        lit(1).alias("copies"),
    )
    reference = build_reference(
        texts, options.min_words, options.anchor_words, options.crowd
    )
    total_words = reference.shards.agg(zeroifnull(F.sum("words"))).first()[0]
    if total_words <= options.broadcast_words:
        num_partitions = total_words // options.shard_words + 1
        automata = _broadcast_automata(
            reference.shards, num_partitions, options.shard_words
        )
        deduplicate_fn = partial(
            _deduplicate_documents, automata=automata, min_words=options.min_words
        )
        return annotate(docs, deduplicate_fn, _RESULT_SCHEMA, text_column)

    key_column = make_temp_column_name()
    spans_column = make_temp_column_name()
    repeated_spans = _match_spans_by_shard(reference, options).toDF(
        key_column, spans_column
    )
    joined = docs.withColumn(key_column, doc_key).join(
        repeated_spans.hint("merge"), key_column, "left"
    )
    return annotate(
        joined, _cut_spans, _RESULT_SCHEMA, text_column, col(spans_column)
    ).drop(key_column, spans_column)
