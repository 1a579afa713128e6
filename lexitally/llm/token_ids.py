"""Encode texts as token ids using a ``tokenizers`` file, caching the ids of each distinct word."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lexitally.llm.arrays import (
    to_binary_array,
    slice_by_size,
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from lexitally.llm.batches import Batches, slice_batches, text_or_empty

TOKEN_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Larger slices have fewer distinct words per byte.
_SLICE_BYTES = 4 << 20

_MAX_DOCS_PER_BATCH = 100_000
_MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 64 << 10

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))

# Tokenizer steps that process the two sides of every _pretokenize boundary independently.
_CHARACTER_NORMALIZERS = {"NFC", "NFD", "Lowercase"}
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of tokenizer ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return Path(folder, name)


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether encoding word by word is known to give the same ids as encoding a full text."""
    normalizer = definition["normalizer"]
    pretokenizer = definition["pre_tokenizer"]
    if not pretokenizer or not all(
        token["special"] for token in definition["added_tokens"]
    ):
        return False
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step = pretokenizer.get("pretokenizers", [pretokenizer])[0]
    is_safe_byte_level = first_step["type"] == "ByteLevel" and first_step.get(
        "use_regex", True
    )
    is_safe_byte_level = is_safe_byte_level and not first_step["add_prefix_space"]
    return (is_safe_byte_level or first_step == _WORD_SPLIT_PRETOKENIZER) and all(
        step["type"] in _CHARACTER_NORMALIZERS
        or step == _COLLAPSE_WHITESPACE_NORMALIZER
        for step in normalizers
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with the index of each text's first word.

    Splits fall between a visible character and a space, and between an ASCII letter and punctuation.
    """
    data, offsets = get_string_buffers(texts)
    space_positions = np.flatnonzero(data[3:] == 0x20) + 3
    # All non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 and E3.
    may_follow_whitespace = (
        (data[space_positions - 1] <= 0x20)
        | (data[space_positions - 2] == 0xC2)
        | ((data[space_positions - 3] >= 0xE1) & (data[space_positions - 3] <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[~may_follow_whitespace]] = True
    punct_positions = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    is_boundary[punct_positions[_IS_LETTER[data[punct_positions - 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class CachingEncoder:
    """A tokenizer with a size-bounded cache of token ids per word.

    Special token strings are encoded as ordinary text, so documents cannot inject special tokens.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = _supports_per_word_encoding(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, TOKEN_DTYPE)
        self._offsets = np.zeros(1, np.int64)

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached early."""
        self._words = self._words[: len(self._words) // 2]
        self._offsets = self._offsets[: len(self._words) + 1]
        self._ids = self._ids[: self._offsets[-1]]

    def _tokenize(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, TOKEN_DTYPE)], []
        for batch_slice in slice_by_size(
            pc.binary_length(strings).to_numpy(), _BYTES_PER_CALL
        ):
            batch = strings[batch_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), TOKEN_DTYPE))
            lengths += map(len, id_lists)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > _MAX_CACHE_BYTES
        ):
            self._forget_newer_half()
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids, offsets = self._tokenize(uncached_words)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._word_by_word:
            return self._tokenize(texts)
        words, word_offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[codes]
        return (
            self._ids[concat_ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[word_offsets],
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns that :meth:`DocumentEncoder.pools` expects."""
    doc_id = col(id_column).cast("bigint").alias("doc_id")
    return docs.select(doc_id, text_or_empty(text_column).alias("text"))


class EncodedBatch(NamedTuple):
    """A batch of encoded documents: document ids, concatenated token ids and token counts."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def drain(cls, buffer: list[EncodedBatch]) -> EncodedBatch:
        """Concatenate the batches in ``buffer``, and clear the list to free their memory."""
        doc_ids, ids, lengths = zip(*buffer, strict=True)
        buffer.clear()
        return cls(
            pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)
        )


@dataclass(frozen=True)
class DocumentEncoder:
    """A broadcast tokenizer definition, with its end-of-document token id and maximum token id."""

    definition: Broadcast
    end_id: int
    largest_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | os.PathLike, end_id: int
    ) -> DocumentEncoder:
        """Read a tokenizer file on the driver and broadcast it to the executors."""
        definition = Path(path).read_text("utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, max_token_id)

    def pools(self, batches: Batches, target_tokens: int) -> Iterator[EncodedBatch]:
        """Encode documents in order, yielding a batch whenever ``target_tokens`` are buffered."""
        encoder = _get_worker_encoder(self.definition.value)
        buffer = []
        for batch in slice_batches(batches, min(_SLICE_BYTES, target_tokens)):
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            buffer.append(
                EncodedBatch(batch["doc_id"], terminated_ids, np.diff(offsets) + 1)
            )
            n_docs = sum(len(encoded.lengths) for encoded in buffer)
            if (
                sum(len(encoded.ids) for encoded in buffer) >= target_tokens
                or n_docs >= _MAX_DOCS_PER_BATCH
            ):
                yield EncodedBatch.drain(buffer)
        if buffer:
            yield EncodedBatch.drain(buffer)
