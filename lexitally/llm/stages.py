"""Pipeline stages that wrap the operators. Each takes a session, documents and the data directory.

All stages except :func:`pack` preserve the input columns, regardless of their names. See each
stage's operator for how it handles null, empty and very long texts, duplicate rows and empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from lexitally.llm.decontamination import find_contamination
from lexitally.llm.packing import PackingOptions, pack_documents
from lexitally.llm.pii import mask_personal_data
from lexitally.llm.pii_examples import generate_labelled_examples
from lexitally.llm.repetition import judge_repetition
from lexitally.llm.shape_tagger import ShapeTagger
from lexitally.llm.simhash import drop_near_duplicates
from lexitally.llm.tables import read_table
from lexitally.llm.token_ids import DocumentEncoder, resolve_tokenizer_path
from lexitally.storage.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _filter_by_annotation(
    docs: DataFrame, annotator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on columns added by ``annotator``, nesting rows in a struct to avoid name collisions."""
    return (
        annotator(docs.select("text", struct("*").alias("row")))
        .where(condition)
        .select("row.*")
    )


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return _filter_by_annotation(docs, judge_repetition, col("kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Null and empty texts are kept."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return _filter_by_annotation(
        docs, lambda df: find_contamination(df, benchmark), ~col("contaminated")
    )


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask PII in every text and recompute ``n_chars`` if present. Null texts stay null."""
    masked = mask_personal_data(
        docs, ShapeTagger.train(generate_labelled_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack stored documents into sequences, with one row per chunk holding its token ids and CRC."""
    encoder = DocumentEncoder.load(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    chunks = pack_documents(docs, encoder, PackingOptions(sort_input=False))
    return chunks.withColumn("ids_crc32", crc32("ids"))


def run_stages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
) -> DataFrame:
    """Run the named stages in order, materializing each result to Parquet for the next stage."""
    for _, stage in stages:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
