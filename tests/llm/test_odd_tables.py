"""Tests for every operator and stage on empty tables, nulls, duplicates and column name collisions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, when

from lexitally.llm import stages
from lexitally.llm.class_model import ClassModelOptions, score_texts, train_class_model
from lexitally.llm.decontamination import find_contamination
from lexitally.llm.pii import find_personal_data
from lexitally.llm.quality import score_quality, train_quality_classifier
from lexitally.llm.repetition import judge_repetition
from lexitally.llm.simhash import near_duplicate_groups
from lexitally.llm.substrings import SubstringOptions, remove_repeated_passages
from lexitally.llm.token_files import read_token_store, write_token_store
from lexitally.llm.token_ids import DocumentEncoder, resolve_tokenizer_path
from lexitally.llm.urls import UrlClassifier, classify_urls
from tests.llm.texts import DOCS_SCHEMA, collect_row_counts, generate_text

GOOD = generate_text(1, 60)
OTHER = generate_text(2, 60)
EDGE_CASE_ROWS = [(1, GOOD), (1, GOOD), (None, OTHER), (None, None), (2, "")]

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "kept n_words spans score fingerprint member leader row count key home copies id label tie ids "
    "features contaminated item_ids host path verdict rare word start a.b"
).split()

PARAMETRIZE_ROWS = pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"]
)


@pytest.fixture
def docs(frame, rows):
    extra_columns = {
        name: when(col("doc_id") == 1, name) for name in CONFLICTING_COLUMNS
    }
    return frame(rows, DOCS_SCHEMA).withColumns(
        {**extra_columns, "n_chars": length("text")}
    )


@pytest.fixture
def operators(spark, frame, tagger, tmp_path):
    def round_trip_token_store(docs):
        encoder = DocumentEncoder.load(
            spark, resolve_tokenizer_path("word_bpe_49k.json"), 2
        )
        write_token_store(docs, encoder, tmp_path / "store")
        return read_token_store(spark, tmp_path / "store")

    items = frame([(1, OTHER)], "item_id bigint, text string")
    labels = frame([(1, 1), (2, 0)], "doc_id bigint, quality int")
    no_broadcast_options = SubstringOptions(broadcast_words=-1)
    small_model_options = ClassModelOptions(classes=3)
    return {
        "repetition": judge_repetition,
        "pii": lambda docs: find_personal_data(docs, tagger),
        "class model": lambda docs: score_texts(
            docs, train_class_model(docs, small_model_options)
        ),
        "simhash": near_duplicate_groups,
        "contamination": lambda docs: find_contamination(docs, items),
        "quality": lambda docs: score_quality(
            docs, train_quality_classifier(docs, labels)
        ),
        "urls": lambda docs: classify_urls(
            docs,
            {"com/": "allow"},
            UrlClassifier.train(docs, url_column="text"),
            url_column="text",
        ),
        "token store": round_trip_token_store,
        "substrings": remove_repeated_passages,
        "routed substrings": lambda docs: remove_repeated_passages(
            docs, no_broadcast_options
        ),
    }


@PARAMETRIZE_ROWS
@pytest.mark.parametrize(
    ("name", "replaced"),
    [
        ("repetition", {"kept", "n_words"}),
        ("pii", {"spans"}),
        ("class model", None),
        ("simhash", None),
        ("contamination", {"contaminated", "item_ids"}),
        ("quality", {"score"}),
        ("urls", {"host", "path", "verdict"}),
        ("token store", None),
        ("substrings", {"n_words"}),
        ("routed substrings", {"n_words"}),
    ],
)
def test_operator_returns_one_row_per_input_row(operators, docs, rows, name, replaced):
    result = operators[name](docs).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in result:
        if replaced is not None and row.doc_id == 1:
            assert {
                column for column in CONFLICTING_COLUMNS if row[column] != column
            } == replaced


@PARAMETRIZE_ROWS
@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (stages.drop_repetitive, [0, 1, 2]),
        (stages.keep_one_copy, [0, 2, 4]),
        (stages.drop_contaminated, [0, 1, 3, 4]),
        (stages.mask_private, [0, 1, 2, 3, 4]),
    ],
)
def test_stage_preserves_schema_and_returns_subset_of_input(
    spark, frame, tmp_path, docs, rows, stage, staying
):
    benchmark_df = frame([(1, OTHER)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    result_df = stage(spark, docs, str(tmp_path))
    assert result_df.dtypes == docs.dtypes
    input_rows = docs.collect()
    assert collect_row_counts(result_df) == Counter(
        tuple(row) for n, row in enumerate(input_rows) if n in staying
    )


@PARAMETRIZE_ROWS
def test_packing_stage_includes_every_row(spark, docs, rows):
    first_pieces_df = stages.pack(spark, docs, "unused").where("start = 0")
    assert collect_row_counts(first_pieces_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in rows
    )
