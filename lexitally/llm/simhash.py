"""Near-duplicate document detection using SimHash fingerprints."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64

from lexitally.llm.arrays import lengths_to_row_indices, concat_ranges
from lexitally.llm.batches import Columns, annotate
from lexitally.llm.components import find_connected_components
from lexitally.llm.covering import find_close_fingerprint_pairs
from lexitally.llm.words import Words, hash_strings
from lexitally.operators.lookups import join_lookup
from lexitally.storage.scratch import materialize

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_SHINGLES_PER_STEP = 1 << 17


@dataclass(frozen=True)
class SimHashOptions:
    """Shingle size in words, hash seed, and maximum Hamming distance between near-duplicates."""

    shingle_words: int = 3
    seed: int = 42
    max_distance: int = 2


def _hash_shingles(
    words: Words, starts: np.ndarray, options: SimHashOptions
) -> np.ndarray:
    """Return the hashes of the shingles that begin at the word offsets in ``starts``."""
    shingle_size = options.shingle_words
    hashes = np.empty(max(len(words.values) - shingle_size + 1, 0), "<u8")
    for chunk_start in range(0, len(hashes), _SHINGLES_PER_STEP):
        chunk_size = min(_SHINGLES_PER_STEP, len(hashes) - chunk_start)
        columns = (
            words.values.slice(chunk_start + offset, chunk_size)
            for offset in range(shingle_size)
        )
        shingles = pc.binary_join_element_wise(*columns, " ")
        hashes[chunk_start : chunk_start + chunk_size] = hash_strings(
            shingles, options.seed
        )
    return hashes[starts]


def _compute_majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise strict majority of each consecutive group of ``counts`` hashes."""
    bin_offsets = 256 * lengths_to_row_indices(counts)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    bit_counts = [
        np.bincount(bin_offsets + octet, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for octet in octets.T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def _compute_fingerprints(texts: pa.Array, options: SimHashOptions) -> Columns:
    words = Words.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - options.shingle_words + 1, 0)
    hashes = _hash_shingles(
        words, concat_ranges(words.offsets[:-1], shingle_counts), options
    )
    fingerprints = _compute_majority_bits(hashes, shingle_counts)
    is_short = (shingle_counts == 0) & (words.counts > 0)
    short_texts = words.where(is_short[words.owners]).joined().filter(is_short)
    fingerprints[is_short] = hash_strings(short_texts, options.seed)
    return {"fingerprint": fingerprints.view(np.int64)}


def add_fingerprints(
    docs: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    text_column: str = "text",
) -> DataFrame:
    """Add a 64-bit ``fingerprint`` of the bits set in more than half of the text's shingle hashes.

    Shingles are word n-grams, ASCII-lowercased, joined by a space and hashed with XXH64. Repeated
    shingles count every time. A text shorter than one shingle is hashed whole. A null text or one
    without words gets fingerprint 0.
    """
    compute_fingerprints = partial(_compute_fingerprints, options=options)
    return annotate(docs, compute_fingerprints, "fingerprint bigint", text_column)


def _add_group_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``: the minimum ``member`` in the connected component of each ``fingerprint``."""
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(
            F.min("member").alias("least"), count("*").alias("n")
        )
    )
    roots = find_connected_components(
        find_close_fingerprint_pairs(fingerprints, max_distance)
    )
    roots = roots.withColumnRenamed("node", "fingerprint").hint("merge")
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = with_roots.groupBy("root").agg(
        F.min("least").alias("leader"), count("*").alias("size")
    )
    representatives = join_lookup(
        with_roots, groups.where("size > 1"), "root", how="left", sizes="size"
    )
    representatives = representatives.select(
        "fingerprint", coalesce("leader", "least").alias("leader"), "n"
    )
    return join_lookup(members, representatives, "fingerprint", sizes="n").drop("n")


def near_duplicate_groups(
    docs: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Matches are transitive. Fingerprints are deduplicated before the anchor search and joined back
    on a salted key, so a large group of duplicates does not cause skew. No text is shuffled.

    Null and empty texts have fingerprint 0 and match like any other; long texts are not truncated.
    Duplicate rows are all returned. Null ids are ignored when choosing ``component_id``, so it is
    null only if every id in the group is null. Different texts are not grouped just because they
    share an id. Empty input gives empty output, and other input columns are ignored.
    """
    texts = docs.select(col(id_column).alias("member"), col(text_column).alias("text"))
    members = materialize(add_fingerprints(texts, options).drop("text"))
    return _add_group_representatives(members, options.max_distance).select(
        col("member").alias("doc_id"),
        "fingerprint",
        col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by a hash of
    the text, then arbitrarily. ``docs`` is read twice.
    """
    doc_id = col(id_column)
    member_key = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text_column).alias("tie"),
    ).alias("member")
    texts = docs.select(member_key, col(text_column).alias("text"))
    members = materialize(add_fingerprints(texts, options).drop("text"))
    representatives = _add_group_representatives(members, options.max_distance).where(
        "member = leader"
    )
    key_counts = materialize(representatives.groupBy("member").count())

    def select_matching_rows(keys: DataFrame) -> DataFrame:
        keyed_docs = docs.select(member_key, struct("*").alias("row"))
        return keyed_docs.join(keys.hint("merge"), "member", "left_semi")

    deduplicated = select_matching_rows(key_counts.where("count = 1"))
    duplicate_keys = key_counts.where("count > 1")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            select_matching_rows(duplicate_keys).dropDuplicates(["member"])
        )
    return deduplicated.select("row.*")
