"""A Brown class-based bigram model: P(word | previous) = P(class | previous class) P(word | class).

Each text is tokenized into words with A-Z lower-cased, followed by one end token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    zeroifnull,
)

from lexitally.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_string_buffers,
    lengths_to_offsets,
    lengths_to_row_indices,
    hash_windows,
)
from lexitally.llm.batches import (
    Batches,
    Columns,
    annotate,
    slice_batches,
    map_batches,
    text_or_empty,
)
from lexitally.llm.exchange import count_class_pairs, run_exchange_clustering
from lexitally.llm.word_graph import Chain, cluster_all_words
from lexitally.llm.word_table import WordTable
from lexitally.llm.words import Words, hash_strings
from lexitally.operators.lookups import join_lookup
from lexitally.storage.scratch import materialize

_MAX_BUFFERED_WORDS = 1 << 19
_ROWS_PER_BATCH = 128
_PAIR_ROWS_SCHEMA = "unit int, following array<int>, counts array<bigint>"

# Longer words are excluded from the word lists sent to executors, which bounds their size.
_MAX_BROADCAST_WORD_BYTES = 40


@dataclass(frozen=True)
class ClassModelOptions:
    """Model size and additive smoothing settings.

    Each training word is assigned a class individually, over at most ``max_sweeps`` passes. Classes
    are initialised from a coarse clustering of the ``single_words`` most frequent words and
    ``ending_groups`` suffix groups, which bucket the remaining words by their last two bytes.
    Unseen words are scored by their suffix group.
    """

    classes: int = 64
    single_words: int = 2_500
    ending_groups: int = 500
    max_sweeps: int = 6
    smoothing: float = 0.5

    def __post_init__(self):
        if self.classes < 2 or self.ending_groups < 1 or self.smoothing <= 0:
            raise ValueError(
                "the model needs two classes, an ending group and some smoothing"
            )


@dataclass(frozen=True)
class ClusteringUnits:
    """Units of the coarse clustering: the end token (unit 0), frequent words, then suffix groups."""

    single_words: pa.Array
    ending_groups: int

    def __len__(self) -> int:
        return 1 + len(self.single_words) + self.ending_groups

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id of each word."""
        data, offsets = get_string_buffers(words)
        last = offsets[1:] - 1
        suffix = (
            data[np.maximum(last - 1, offsets[:-1])].astype(np.uint64) * 256
            + data[last]
        )
        group = (hash_windows(suffix, [0]) % self.ending_groups).astype(np.int64)
        word_index = pc.index_in(words, self.single_words).fill_null(-1).to_numpy()
        return 1 + np.where(word_index >= 0, word_index, len(self.single_words) + group)

    def chain(self, words: Words) -> np.ndarray:
        """Concatenate the unit ids of all texts, with an end token first and after each text."""
        return np.insert(self.of(words.values), words.offsets, 0)

    @property
    def first_group(self) -> int:
        """The unit id of the first suffix group."""
        return 1 + len(self.single_words)

    def keyed(self, words: pa.Array) -> Columns:
        """Return each word's ``unit`` and ``key`` (unit id if frequent, else a negative hash)."""
        units = self.of(words)
        hashes = (hash_strings(words) | np.uint64(1 << 63)).view(np.int64)
        return {"unit": units, "key": np.where(units < self.first_group, units, hashes)}


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``vocabulary`` is a DataFrame; the other fields are small in-memory values.

    ``ending_shares`` holds the class distribution of the training words in each suffix group. An
    unseen word is treated as a mixture of classes, weighted by the distribution of its group.
    """

    vocabulary: DataFrame
    units: ClusteringUnits
    ending_shares: np.ndarray
    class_pairs: np.ndarray
    class_words: np.ndarray
    smoothing: float

    @property
    def n_texts(self) -> int:
        """The number of training texts, which equals the count of the end token."""
        return int(self.class_pairs[0].sum())

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.class_pairs.sum())

    @property
    def n_distinct(self) -> int:
        """The number of distinct training tokens, including the end token."""
        return int(self.class_words.sum()) + (self.n_texts > 0)

    def step_scores(self) -> np.ndarray:
        """Return log10(P(class | previous class) / class emission mass) for each pair of states.

        The states are the classes, followed by one class mixture per suffix group for unseen words.
        A word's probability is this ratio times its smoothed count. Each suffix group reserves the
        smoothed count of one unseen word.
        """
        groups_per_class = self.ending_shares.sum(axis=0)
        mass = self.class_pairs.sum(axis=1) + self.smoothing * (
            self.class_words + groups_per_class
        )
        mass[0] = 1
        smoothed = (self.class_pairs + self.smoothing) * (mass > 0)
        transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
        states = np.vstack([np.eye(len(mass)), self.ending_shares])
        scaled = np.divide(
            transitions, mass, out=np.ones_like(transitions), where=mass > 0
        )
        return np.log10(states @ scaled @ states.T)

    def word_classes(self) -> DataFrame:
        """Return every training ``word`` with its ``cnt`` and ``word_class``."""
        return self.vocabulary.select("word", "cnt", "word_class")


def _tokenize_batches(batches: Batches) -> Iterator[Words]:
    return (Words.of(pc.ascii_lower(batch["text"])) for batch in slice_batches(batches))


def _iter_token_chains(
    batches: Batches, units: ClusteringUnits, classes: np.ndarray
) -> Iterator[Chain]:
    for words in _tokenize_batches(batches):
        codes, distinct = words.coded
        keyed = units.keyed(distinct)
        columns = keyed["key"], classes[keyed["unit"]]
        yield tuple(np.insert(column[codes], words.offsets, 0) for column in columns)


def _count_words(batches: Batches) -> Iterator[Columns]:
    """Yield word counts, pre-aggregated within the task using a bounded buffer."""
    buffer: list[pa.StructArray] = []

    def flush() -> Columns:
        words, counts = pa.concat_arrays(buffer).flatten()
        buffer.clear()
        encoded = words.dictionary_encode()
        return {"word": encoded.dictionary, "cnt": np.bincount(encoded.indices, counts)}

    for words in _tokenize_batches(batches):
        buffer.append(words.values.value_counts())
        if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
            yield flush()
    if buffer:
        yield flush()


def _sum_pair_counts(
    entries: Iterable[tuple[np.ndarray, np.ndarray]], size: int
) -> Iterator[Columns]:
    """Accumulate counts in a ``size`` by ``size`` matrix, then yield its rows in sparse form."""
    matrix = np.zeros((size, size), np.int64)
    for flat_indices, counts in entries:
        np.add.at(matrix.reshape(-1), flat_indices, counts)
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    for start in range(0, len(nonzero_rows), _ROWS_PER_BATCH):
        units = nonzero_rows[start : start + _ROWS_PER_BATCH]
        row, next_units = np.nonzero(matrix[units])
        offsets = lengths_to_offsets(np.bincount(row))
        yield {
            "unit": units,
            "following": to_list_array(next_units, offsets),
            "counts": to_list_array(matrix[units[row], next_units], offsets),
        }


def _decode_sparse_rows(
    batch: pa.RecordBatch, size: int
) -> tuple[np.ndarray, np.ndarray]:
    units = np.repeat(
        batch["unit"].to_numpy().astype(np.int64), batch["counts"].value_lengths()
    )
    next_units, counts = (
        batch[name].flatten().to_numpy() for name in ("following", "counts")
    )
    return units * size + next_units, counts


def _count_pairs(batches: Batches, units: ClusteringUnits) -> Iterator[Columns]:
    sequences = map(units.chain, _tokenize_batches(batches))
    return _sum_pair_counts(
        ((x[:-1] * len(units) + x[1:], 1) for x in sequences), len(units)
    )


def _merge_pairs(batches: Batches, size: int) -> Iterator[Columns]:
    return _sum_pair_counts(
        (_decode_sparse_rows(batch, size) for batch in batches), size
    )


def _compute_unit_pair_matrix(texts: DataFrame, units: ClusteringUnits) -> np.ndarray:
    """Return the matrix of unit bigram counts. Its size is bounded by the model options alone."""
    size = len(units)
    partial_counts = map_batches(
        texts, partial(_count_pairs, units=units), _PAIR_ROWS_SCHEMA
    )
    merge = partial(_merge_pairs, size=size)
    merged = map_batches(partial_counts.repartition("unit"), merge, _PAIR_ROWS_SCHEMA)
    pair_counts = np.zeros((size, size))
    for batch in merged.toArrow().to_batches():
        np.put(pair_counts, *_decode_sparse_rows(batch, size))
    return pair_counts


def _filter_broadcastable_words(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.where(octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)


def _get_cutoff_count(words: DataFrame, top_n: int) -> int:
    """Return the count of the most frequent word outside the ``top_n``, or 0 if there is none."""
    histogram = (
        words.groupBy("cnt").count().orderBy(desc("cnt")).limit(top_n + 1).toArrow()
    )
    tail_counts = histogram["cnt"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > top_n
    ]
    return int(tail_counts.max(initial=0))


def _cluster_vocabulary(
    texts: DataFrame,
    vocabulary: DataFrame,
    units: ClusteringUnits,
    options: ClassModelOptions,
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the words with ``unit`` and ``word_class``, class bigram counts and coarse classes."""
    pair_counts = _compute_unit_pair_matrix(texts, units)
    ungrouped = slice(units.first_group)
    coarse_classes = run_exchange_clustering(
        pair_counts, options.classes, options.max_sweeps
    )
    words = annotate(vocabulary, units.keyed, "unit int, key bigint", "word")
    if n_grouped_tokens := int(pair_counts[units.first_group :].sum()):
        compact_classes = coarse_classes.astype(np.min_scalar_type(options.classes))
        classes, assignments, class_pairs = cluster_all_words(
            texts,
            partial(_iter_token_chains, units=units, classes=compact_classes),
            pair_counts[ungrouped, ungrouped],
            coarse_classes[ungrouped],
            n_grouped_tokens,
            options.classes,
            options.max_sweeps,
        )
        words = words.join(assignments.hint("merge"), "key", "left")
    else:
        classes = coarse_classes
        class_pairs = count_class_pairs(pair_counts, coarse_classes, options.classes)
        words = words.withColumn("word_class", lit(None))
    class_by_unit = from_json(lit(str(classes.tolist())), "array<int>")
    word_class = coalesce("word_class", get(class_by_unit, "unit")).alias("word_class")
    return (
        materialize(words.select("word", "cnt", "unit", word_class)),
        class_pairs,
        coarse_classes,
    )


def train_class_model(
    docs: DataFrame,
    options: ClassModelOptions = ClassModelOptions(),
    text_column: str = "text",
) -> ClassModel:
    """Count unigrams and bigrams, then cluster the words with the exchange algorithm.

    Both counts are pre-aggregated within each task before the shuffle, so frequent words do not
    become hot keys. Every word, however rare or long, is assigned a class based on its own
    neighbours. The size of all state held outside DataFrames is bounded by ``options``.

    A null or empty text contributes one end token, long texts are not truncated, and duplicate
    rows are each counted. Frequency ties are broken by byte order. Empty input produces a model
    with an empty vocabulary. Other columns are ignored.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    counts = map_batches(texts, _count_words, "word string, cnt bigint")
    vocabulary = materialize(counts.groupBy("word").agg(F.sum("cnt").alias("cnt")))
    words = _filter_broadcastable_words(vocabulary)
    frequent_words = words.where(
        col("cnt") >= _get_cutoff_count(words, options.single_words)
    )
    top_words = frequent_words.orderBy(desc("cnt"), "word").limit(options.single_words)
    single_words = pa.array([row["word"] for row in top_words.collect()], pa.string())
    units = ClusteringUnits(single_words, options.ending_groups)

    vocabulary, class_pairs, coarse_classes = _cluster_vocabulary(
        texts, vocabulary, units, options
    )
    unit_class_counts = vocabulary.groupBy("unit", "word_class").count().toArrow()
    unit, word_class, n_words = (
        column.to_numpy() for column in unit_class_counts.columns
    )
    membership = np.zeros((len(units), options.classes), np.int64)
    membership[unit, word_class] = n_words
    class_words = membership.sum(axis=0)
    empty_units = np.flatnonzero(~membership.any(axis=1))
    membership[empty_units, coarse_classes[empty_units]] = 1
    shares = (membership / membership.sum(axis=1, keepdims=True))[units.first_group :]
    return ClassModel(
        vocabulary, units, shares, class_pairs, class_words, options.smoothing
    )


def _get_state_dtype(transition_scores: np.ndarray) -> np.dtype:
    """Return the smallest dtype for all states and -1. State arrays pass through Spark as bytes."""
    return np.min_scalar_type(-len(transition_scores))


@dataclass(frozen=True)
class _Scorer:
    """Computes the part of a text's score that does not need the counts or classes of rare words.

    Transitions to or from a rare word are deferred and returned as ``sources`` and ``targets``.
    In those arrays, -1 is a placeholder for the text's next rare word, whose state falls back to
    ``if_unseen`` if the word is not in the vocabulary.
    """

    ending_groups: int
    step_scores: np.ndarray
    common: WordTable
    smoothing: float

    def __call__(self, texts: pa.Array) -> Columns:
        words = Words.of(pc.ascii_lower(texts))
        codes, distinct = words.coded
        state_dtype = _get_state_dtype(self.step_scores)
        counts = np.zeros(len(distinct))
        states = np.full(len(distinct), -1, state_dtype)
        table_indices = self.common.places(distinct)
        matched = np.flatnonzero(table_indices >= 0)
        matched_rows = self.common.rows.select(["cnt", "word_class"]).take(
            table_indices[matched]
        )
        counts[matched], states[matched] = (
            column.to_numpy() for column in matched_rows.columns
        )
        emission_scores = np.where(counts > 0, np.log10(counts + self.smoothing), 0)

        sequence = np.insert(states[codes], words.offsets, 0)
        sources = sequence[:-1]
        targets = sequence[1:]
        text_indices = lengths_to_row_indices(words.counts + 1)
        is_deferred = (sources < 0) | (targets < 0)
        transition_sums = np.bincount(
            text_indices, np.where(is_deferred, 0, self.step_scores[sources, targets])
        )
        deferred_offsets = lengths_to_offsets(
            np.bincount(text_indices[is_deferred], minlength=len(texts))
        )
        rare_words = words.where((counts == 0)[codes])
        suffix_units = ClusteringUnits(pa.array([], pa.string()), self.ending_groups)
        fallback_states = (
            suffix_units.of(rare_words.values)
            + len(self.step_scores)
            - len(suffix_units)
        )
        return {
            "n_tokens": words.counts + 1,
            "known": words.counts - rare_words.counts,
            "unigram": words.sum_per_text(np.log10(counts + 1)[codes]),
            "bigram": transition_sums + words.sum_per_text(emission_scores[codes]),
            "rare": to_list_array(rare_words.values, rare_words.offsets),
            "if_unseen": to_binary_array(
                fallback_states.astype(state_dtype), rare_words.offsets
            ),
            "sources": to_binary_array(sources[is_deferred], deferred_offsets),
            "targets": to_binary_array(targets[is_deferred], deferred_offsets),
        }


def _score_deferred_transitions(transition_scores: np.ndarray) -> Column:
    """Score each text's deferred transitions using the rare-word positions and classes in ``found``."""

    def unpack_states(states: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        (data, offsets), dtype = get_string_buffers(
            states.cast(pa.binary())
        ), _get_state_dtype(transition_scores)
        return data.copy().view(dtype), offsets // dtype.itemsize

    def score_steps(*columns: pa.Array) -> pa.Array:
        matches, *packed = columns
        (states, state_offsets), (sources, deferred_offsets), (targets, _) = map(
            unpack_states, packed
        )
        match_text_indices = lengths_to_row_indices(
            matches.value_lengths().fill_null(0).to_numpy()
        )
        positions, classes = (field.to_numpy() for field in matches.flatten().flatten())
        states[state_offsets[match_text_indices] + positions] = classes
        sources[sources < 0] = targets[targets < 0] = states
        text_indices = lengths_to_row_indices(np.diff(deferred_offsets))
        sums = np.bincount(
            text_indices, transition_scores[sources, targets], len(matches)
        )
        return pa.array(sums, pa.float64())

    return arrow_udf(score_steps, "double")("found", "if_unseen", "sources", "targets")


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    common_words: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and its likelihood under the model.

    ``score`` is the log10 probability of the document's ``n_tokens`` tokens, of which ``n_known``
    were seen in training, and ``perplexity`` is derived from it. ``base_score`` is the log10
    probability under an add-one unigram baseline.

    The counts and classes of at most ``common_words`` words are sent to every task. Other words are
    looked up with a salted join on the vocabulary, so this limit affects cost but not results.

    A null or empty text is scored as one end token, and long texts are not truncated. Every row is
    scored separately, even if its id is null or duplicated. Empty input produces empty output.
    Other columns are ignored.
    """
    words = _filter_broadcastable_words(model.word_classes())
    transition_scores = model.step_scores()
    common_table = words.where(
        col("cnt") > _get_cutoff_count(words, common_words)
    ).toArrow()
    scorer = _Scorer(
        model.units.ending_groups,
        transition_scores,
        WordTable(common_table),
        model.smoothing,
    )
    schema = (
        "n_tokens bigint, known bigint, unigram double, bigram double, rare array<string>, "
        "if_unseen binary, sources binary, targets binary"
    )
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    scored = annotate(texts, scorer, schema, "text").drop("text")
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))

    rare_words = scored.select("row", posexplode("rare").alias("place", "word"))
    # The join spreads a text's words across partitions, so partial aggregation would save nothing.
    rare_sums = (
        join_lookup(rare_words, model.vocabulary, "word")
        .repartition("row")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("cnt") + 1)).alias("rare_unigram"),
            F.sum(log10(col("cnt") + model.smoothing)).alias("rare_bigram"),
            collect_list(struct("place", "word_class")).alias("found"),
        )
    )

    def total(name: str) -> Column:
        return col(name) + zeroifnull(f"rare_{name}")

    log_unigram_mass = float(np.log10(model.n_tokens + model.n_distinct + 1))
    end_token_score = float(np.log10(model.n_texts + 1))
    n_unseen = col("n_tokens") - 1 - total("known")
    score = (
        total("bigram")
        + col("open_steps")
        + n_unseen * float(np.log10(model.smoothing))
    )
    joined = scored.join(rare_sums.hint("merge"), "row", "left")
    return joined.withColumn(
        "open_steps", _score_deferred_transitions(transition_scores)
    ).select(
        "doc_id",
        "n_tokens",
        (total("known") + int(model.n_texts > 0)).alias("n_known"),
        (total("unigram") + end_token_score - col("n_tokens") * log_unigram_mass).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )
