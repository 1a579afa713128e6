"""Incremental updates to persisted counts, and rank changes caused by document revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.analysis.rank_shift import count_words_by_version, compute_rank_shift
from lexitally.jobs.standing_tables import INITIAL_BATCH, DocCounts, WordTotals
from lexitally.operators.counts import merge_counts
from lexitally.operators.screening import validate_doc_counts
from lexitally.plans import sql
from lexitally.plans.collection import Collection
from lexitally.storage.outputs import output_or_scratch
from lexitally.storage.paths import Location, SharedPath


def add_corpus_to_totals(
    spark: SparkSession,
    data_dir: str,
    table: Location | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Add the corpus to the running totals in ``table``, which are seeded from archived counts.

    ``batch_id`` identifies the corpus (default: ``data_dir``). Re-adding a batch is a no-op.
    """
    collection = Collection(spark, data_dir)
    totals = WordTotals(spark, output_or_scratch(spark, table, "totals"))
    archived_counts = validate_doc_counts(collection.table("shard_counts")).accepted
    totals.add(INITIAL_BATCH, merge_counts(archived_counts))
    batch_id = batch_id or str(SharedPath(spark, data_dir))
    totals.add(batch_id, collection.counts())
    return totals.breakdown(batch_id)


ADD_CORPUS_TO_TOTALS_SQL = f"""
    WITH standing AS (
        SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM {sql.USABLE_SHARD_COUNTS} GROUP BY word)
    SELECT word, coalesce(standing.cnt, 0) AS old_cnt, coalesce(added.cnt, 0) AS added_cnt,
           old_cnt + added_cnt AS cnt
    FROM standing FULL JOIN {sql.COUNTS} AS added USING (word)"""


def apply_doc_revisions(
    spark: SparkSession, data_dir: str, table: Location | None = None
) -> DataFrame:
    """Apply revisions to the per-document counts in ``table``, initializing it first if needed."""
    collection = Collection(spark, data_dir)
    table = output_or_scratch(spark, table, "doc-counts")
    doc_counts = DocCounts(spark, table, collection.analysis_rules())
    doc_counts.initialize(collection.lines())
    doc_counts.apply(collection.table("doc_revisions"))
    return doc_counts.read()


APPLY_DOC_REVISIONS_SQL = f"FROM {sql.counts(sql.words(sql.REVISED_LINES), 'doc')}"


def top_words_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranks before and after revisions for words in either version's corpus top 100."""
    collection = Collection(spark, data_dir)
    revisions = collection.table("doc_revisions")
    return compute_rank_shift(
        count_words_by_version(
            collection.lines(), revisions, collection.analysis_rules()
        )
    )


TOP_WORDS_RANK_SHIFT_SQL = f"""
    SELECT word, earlier.rank AS old_rank, later.rank AS new_rank,
           coalesce(earlier.cnt, 0) AS old_cnt, coalesce(later.cnt, 0) AS new_cnt
    FROM {sql.ranking(sql.COUNTS, k=None)} AS earlier
    FULL JOIN {sql.ranking(sql.counts(sql.words(sql.REVISED_LINES)), k=None)} AS later USING (word)
    WHERE earlier.rank <= 100 OR later.rank <= 100"""
