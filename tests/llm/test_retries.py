"""Tests that results are unchanged when tasks fail partway through and are retried."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark import TaskContext

from lexitally.llm.packing import PackingOptions, pack_documents
from lexitally.llm.token_files import read_manifest, read_token_store, write_token_store
from lexitally.llm.token_ids import DocumentEncoder, resolve_tokenizer_path
from lexitally.storage.scratch import materialize
from tests.llm.texts import (
    DOCS_SCHEMA,
    collect_row_counts,
    make_doc_rows,
    generate_text,
)


@dataclass(frozen=True)
class CrashingEncoder(DocumentEncoder):
    """Encoder that kills its worker process on a task's first attempt, after partial output."""

    deaths: Path

    def pools(self, batches, tokens):
        task_context = TaskContext.get()
        for pool_index, pool in enumerate(super().pools(batches, tokens)):
            if pool_index == 2 and task_context.attemptNumber() == 0:
                (self.deaths / f"died-{task_context.taskAttemptId()}").touch()
                os._exit(1)
            yield pool


@pytest.fixture
def encoders(spark, tmp_path):
    baseline_encoder = DocumentEncoder.load(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return baseline_encoder, CrashingEncoder(**vars(baseline_encoder), deaths=tmp_path)


@pytest.fixture
def docs(frame):
    return frame(
        make_doc_rows(generate_text(n, 200) for n in range(80)), DOCS_SCHEMA
    ).repartition(2, "doc_id")


def test_token_store_ignores_files_from_failed_attempts(
    spark, docs, encoders, tmp_path
):
    store_paths = [tmp_path / "steady", tmp_path / "retried"]
    for encoder, store_path in zip(encoders, store_paths, strict=True):
        write_token_store(docs, encoder, store_path, shard_tokens=4_000)
    baseline_path, retried_path = store_paths
    assert (
        len(list(retried_path.glob("*.bin")))
        > read_manifest(spark, retried_path).count()
    )
    assert collect_row_counts(
        read_token_store(spark, retried_path)
    ) == collect_row_counts(read_token_store(spark, baseline_path))


def test_packing_is_deterministic_across_task_retries(docs, encoders, tmp_path):
    options = PackingOptions(pool_tokens=4_000)
    baseline_df, retried_df = (
        materialize(pack_documents(docs, encoder, options)) for encoder in encoders
    )
    assert len(list(tmp_path.glob("died-*"))) == 2
    assert collect_row_counts(retried_df) == collect_row_counts(baseline_df)
