"""Binary files of token ids with Elias-Fano encoded document boundaries.

A token store is a directory of shard files and a Parquet ``manifest`` that lists them in order.
Each shard has the following little-endian layout:

1. the concatenated token ids of its documents, 16-bit if the vocabulary fits and 32-bit otherwise;
2. the document boundaries as token offsets, Elias-Fano encoded;
3. the document ids minus the minimum id, Elias-Fano encoded; documents with null ids come first;
4. a 48-byte footer.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from lexitally.llm.arrays import to_binary_array, slice_by_size, lengths_to_offsets
from lexitally.llm.batches import Batches, Columns, map_batches
from lexitally.llm.elias_fano import EliasFano
from lexitally.llm.token_ids import (
    TOKEN_DTYPE,
    DocumentEncoder,
    EncodedBatch,
    select_id_and_text,
)
from lexitally.operators.ordering import running_totals
from lexitally.session import get_shuffle_partitions
from lexitally.storage.paths import Location, SharedPath, read_parquet
from lexitally.storage.scratch import materialize, scratch_scope
from lexitally.storage.worker_files import resolve_filesystem

_MAGIC = b"LXTOKEF1"
# Bytes per token, token count, minimum document id, sizes of both Elias-Fano indexes, magic bytes.
_FOOTER = struct.Struct("<QQqQQ8s")

_SHARDS_SCHEMA = "task int, part int, file string, n_docs bigint, n_tokens bigint"
_MANIFEST_SCHEMA = "file string, start bigint, n_docs bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TOKENS_PER_READ = 1 << 20
_TOKENS_PER_WRITE = 1 << 22

# Bounds memory: a writer buffers each document's id and length until its shard is complete.
_MAX_DOCS_PER_SHARD = 500_000


class ShardWriter:
    """Streams documents into an open shard file. They must be sorted by id, nulls first."""

    def __init__(self, file: pa.NativeFile, max_token_id: int):
        self._file = file
        self._type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.n_docs = self.n_tokens = 0

    def append(self, batch: EncodedBatch) -> None:
        """Write the tokens of a batch of documents."""
        self._file.write(batch.ids.astype(self._type))
        self._doc_ids.append(batch.doc_ids.drop_null().to_numpy())
        self._lengths.append(batch.lengths)
        self.n_docs += len(batch.lengths)
        self.n_tokens += len(batch.ids)

    def finish(self) -> None:
        """Write the two Elias-Fano indexes and the footer."""
        doc_ids = np.concatenate(self._doc_ids)
        min_doc_id = doc_ids[0] if len(doc_ids) else 0
        boundaries = lengths_to_offsets(np.concatenate(self._lengths))
        relative_ids = doc_ids - min_doc_id
        indexes = [
            EliasFano.encode(x.view(np.uint64)).to_bytes()
            for x in (boundaries, relative_ids)
        ]
        footer_fields = (
            self._type.itemsize,
            self.n_tokens,
            min_doc_id,
            *map(len, indexes),
        )
        self._file.write(b"".join(indexes) + _FOOTER.pack(*footer_fields, _MAGIC))


class TokenShard:
    """Random-access reader for an open shard file. Only its two small indexes are held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = max(file.size() - _FOOTER.size, 0)
        footer = file.read_at(_FOOTER.size, footer_offset).ljust(_FOOTER.size)
        itemsize, n_tokens, self._smallest_id, boundary_bytes, id_bytes, magic = (
            _FOOTER.unpack(footer)
        )
        index_offset = itemsize * n_tokens
        if magic != _MAGIC or footer_offset != index_offset + boundary_bytes + id_bytes:
            raise ValueError("not a complete token shard")
        self._file = file
        self._type = np.dtype(f"<u{itemsize}")
        self._boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, index_offset)
        )
        self._doc_ids = EliasFano.from_bytes(
            file.read_at(id_bytes, index_offset + boundary_bytes)
        )

    def __len__(self) -> int:
        return self._boundaries.size - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at zero-based index ``number``."""
        return self.tokens(*self.offsets([number, number + 1]))

    def offsets(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return the token offset of each given document within the shard."""
        return self._boundaries.select(doc_indices).astype(np.int64)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the offset range ``[start, end)``."""
        itemsize = self._type.itemsize
        buffer = self._file.read_at(itemsize * (end - start), itemsize * start)
        return np.frombuffer(buffer, self._type).astype(TOKEN_DTYPE)

    def doc_ids(self) -> pa.Array:
        """Return the id of each document."""
        relative_ids = self._doc_ids.select(np.arange(self._doc_ids.size)).view(
            np.int64
        )
        null_ids = pa.nulls(len(self) - len(relative_ids), pa.int64())
        return pa.concat_arrays([null_ids, pa.array(relative_ids + self._smallest_id)])


def _write_shards(
    batches: Batches, encoder: DocumentEncoder, folder: str, shard_tokens: int
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    filesystem, path = resolve_filesystem(folder)
    encoded_batches = encoder.pools(batches, min(shard_tokens, _TOKENS_PER_WRITE))
    for part, first_batch in enumerate(encoded_batches):
        filename = f"shard-{partition_id:06d}-{part:05d}-{attempt_id}.bin"
        with filesystem.open_output_stream(f"{path}/{filename}") as file:
            writer = ShardWriter(file, encoder.largest_id)
            for batch in chain([first_batch], encoded_batches):
                writer.append(batch)
                if (
                    writer.n_tokens >= shard_tokens
                    or writer.n_docs >= _MAX_DOCS_PER_SHARD
                ):
                    break
            writer.finish()
        counts = {"n_docs": [writer.n_docs], "n_tokens": [writer.n_tokens]}
        yield {"task": [partition_id], "part": [part], "file": [filename], **counts}


def write_token_store(
    docs: DataFrame,
    encoder: DocumentEncoder,
    output: Location,
    shard_tokens: int = 250_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize the documents and write them, sorted by id, to the unused directory ``output``.

    The texts are range-partitioned and sorted once, and each task streams its partition into shards
    of up to about ``shard_tokens`` tokens. Every task attempt uses unique file names, and the
    manifest is written last and lists only successful attempts. A lost executor can therefore leave
    orphaned files but cannot corrupt the store. ``output`` must be on a file system that PyArrow
    can access.

    A null or empty text is encoded as just the end-of-document token, and no text is split across
    shards. Null ids sort first. Rows with duplicate ids are all written, ordered by a hash of their
    text. Empty input produces an empty store. Other input columns are ignored.
    """
    spark = docs.sparkSession
    folder = SharedPath(spark, output).require_unused()
    folder.make_folder()
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "tie", xxhash64("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    write_fn = partial(
        _write_shards, encoder=encoder, folder=str(folder), shard_tokens=shard_tokens
    )
    with scratch_scope(spark):
        shards = materialize(map_batches(sorted_texts, write_fn, _SHARDS_SCHEMA))
        with_offsets = running_totals(
            shards, ["task", "part"], {"end": col("n_tokens")}
        )
        start = (col("end") - col("n_tokens")).alias("start")
        with_offsets.select("file", start, "n_docs", "n_tokens").write.parquet(
            str(folder / "manifest")
        )


def _read_shards(batches: Batches, folder: str) -> Iterator[Columns]:
    filesystem, path = resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
            shard = TokenShard(file)
            doc_ids, offsets = shard.doc_ids(), shard.offsets(np.arange(len(shard) + 1))
            for doc_slice in slice_by_size(np.diff(offsets), _TOKENS_PER_READ):
                bounds = offsets[doc_slice.start : doc_slice.stop + 1]
                yield {
                    "doc_id": doc_ids[doc_slice],
                    "start": entry["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(
                        shard.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
                    ),
                }


def read_manifest(spark: SparkSession, store_path: Location) -> DataFrame:
    """Read each shard's ``file``, ``start`` token offset, ``n_docs`` and ``n_tokens``."""
    manifest_path = (SharedPath(spark, store_path) / "manifest").require_existing()
    return read_parquet(spark, manifest_path, _MANIFEST_SCHEMA)


def read_token_store(spark: SparkSession, store_path: Location) -> DataFrame:
    """Read the shard files into a DataFrame with one row per document.

    ``start`` is the document's token offset within the whole store. ``ids`` holds its ``n_tokens``
    token ids as little-endian 32-bit integers.
    """
    shards = read_manifest(spark, store_path).repartition(
        get_shuffle_partitions(spark), "file"
    )
    read_fn = partial(_read_shards, folder=str(SharedPath(spark, store_path)))
    return map_batches(shards, read_fn, _DOCUMENTS_SCHEMA)
