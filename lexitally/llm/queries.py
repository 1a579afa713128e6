"""Queries that run each operator with production settings on the full tables in ``data_dir``.

Results contain digests instead of large texts and token ids, for monitoring and comparing runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from lexitally.llm.class_model import score_texts, train_class_model
from lexitally.llm.decontamination import find_contamination
from lexitally.llm.packing import PackingOptions, pack_documents
from lexitally.llm.pii import find_personal_data
from lexitally.llm.pii_examples import generate_labelled_examples
from lexitally.llm.pii_patterns import KINDS
from lexitally.llm.quality import score_quality, train_quality_classifier
from lexitally.llm.repetition import judge_repetition
from lexitally.llm.shape_tagger import ShapeTagger
from lexitally.llm.simhash import near_duplicate_groups
from lexitally.llm.substrings import remove_repeated_passages
from lexitally.llm.tables import read_table, read_texts
from lexitally.llm.token_files import read_token_store, write_token_store
from lexitally.llm.token_ids import DocumentEncoder, resolve_tokenizer_path
from lexitally.llm.urls import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    classify_urls,
    label_by_terms,
)
from lexitally.storage.outputs import output_or_scratch
from lexitally.storage.paths import Location

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
# Terms that indicate gambling, pharmacy spam, advertising and adult sites.
BLOCKED_URL_TERMS = (
    "ads",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)
QUALITY_THRESHOLD = 0.3


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return judge_repetition(read_texts(spark, data_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "n_covered_words", "longest_repeat"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern-based matches."""

    def format_spans(spans_column: str) -> Column:
        entries = transform(
            spans_column, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        spans = F.filter("pattern_spans", lambda span: span["kind"] == kind)
        return size(spans).cast("bigint").alias(f"n_{kind}")

    tagger = ShapeTagger.train(generate_labelled_examples(spark))
    return find_personal_data(read_texts(spark, data_dir), tagger).select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class model trained on 6/7 of the corpus."""
    docs = read_texts(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = train_class_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known"),
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, and the matching item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(read_texts(spark, data_dir), benchmark)
    return contamination.select(
        "doc_id",
        "contaminated",
        size("item_ids").cast("bigint").alias("n_items"),
        array_join(col("item_ids").cast("array<string>"), ",").alias("items"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in training sequences of at most 1,024 tokens."""
    encoder = DocumentEncoder.load(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, encoder, PackingOptions(sort_input=False)).select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "tier", "step_id"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a tree ensemble, holding out a fifth of the labels."""
    docs = read_texts(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = train_quality_classifier(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree ensemble on URL features."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classifier = UrlClassifier.train(label_by_terms(pages, BLOCKED_URL_TERMS))
    classified = classify_urls(pages, URL_RULES, classifier)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def token_store(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Write all documents to binary token files, then read them back and summarise each one."""
    encoder = DocumentEncoder.load(
        spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    store_path = output_or_scratch(spark, output, "tokens")
    write_token_store(read_table(spark, data_dir, "documents"), encoder, store_path)
    stored_docs = read_token_store(spark, store_path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in repeated passages and a digest of the remaining text."""
    return remove_repeated_passages(read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
    WITH split AS (
            SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
            FROM documents),
         placed AS (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM split),
         windows AS (
            SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content FROM placed
            WINDOW ahead AS (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
            QUALIFY count(*) OVER ahead = 35),
         repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
         removed AS (
            SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place, true AS goes
            FROM repeated)
    SELECT doc_id, count(word) AS n_words, count(goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (goes IS NULL), ''))
               AS kept_sha256
    FROM split LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id"""
