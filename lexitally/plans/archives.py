"""Queries that process and audit stored shard counts, frequency tables and raw input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.analysis import audits
from lexitally.analysis.file_audit import audit_files
from lexitally.jobs.archives import merge_shards, rebuild_reports, recover_counts
from lexitally.operators.counts import recount
from lexitally.operators.ranking import top_k
from lexitally.operators.screening import validate_doc_counts
from lexitally.plans import sql
from lexitally.plans.collection import Collection
from lexitally.storage.outputs import output_or_scratch
from lexitally.storage.paths import Location


def merge_shard_counts(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Sum the counts from all shards by document and word. Invalid rows are quarantined."""
    output = output_or_scratch(spark, output, "merged-shards")
    return merge_shards(Collection(spark, data_dir).table("shard_counts"), output)


MERGE_SHARD_COUNTS_SQL = f"""
    SELECT doc, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM {sql.USABLE_SHARD_COUNTS} GROUP BY ALL"""


def refilter_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reapply the current rules to archived counts and return each document's top 100 words."""
    collection = Collection(spark, data_dir)
    valid_df = validate_doc_counts(collection.table("shard_counts")).accepted
    return top_k(recount(valid_df, collection.analysis_rules(), ["doc"]), by=["doc"])


REFILTER_SAVED_COUNTS_SQL = f"""
    WITH stored AS (SELECT doc, word AS line, cnt FROM {sql.USABLE_SHARD_COUNTS}),
         summed AS (
            SELECT doc, word, CAST(sum(cnt) AS BIGINT) AS cnt
            FROM {sql.words("stored")} GROUP BY ALL)
    FROM {sql.ranking("summed", "doc")}"""

_VALID_LINES = r"""(
    SELECT run_id, layout, file_no, line_no, nullif(f.doc, '') AS doc, f.word AS word,
           CAST(f.cnt AS BIGINT) AS cnt, f.cnt AS stored_cnt
    FROM (
        SELECT *, CASE layout
            WHEN 'corpus'
            THEN regexp_extract(line, '^([0-9]{1,18})\t()([^ \t]+)$', ['cnt', 'doc', 'word'])
            WHEN 'doc'
            THEN regexp_extract(line, '^([0-9]{1,18})\t([^\t]+) ([^ \t]+)$', ['cnt', 'doc', 'word'])
            END AS f
        FROM frequency_lines)
    WHERE f.word <> '')"""


def read_frequency_tables(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Parse the archived text frequency tables into counts. Malformed lines are quarantined."""
    output = output_or_scratch(spark, output, "recovered-counts")
    return recover_counts(Collection(spark, data_dir).frequency_lines(), output)


READ_FREQUENCY_TABLES_SQL = f"SELECT * EXCLUDE (stored_cnt) FROM {_VALID_LINES}"


def reports_from_frequency_tables(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Rebuild the top-100 reports of earlier runs from their frequency tables."""
    output = output_or_scratch(spark, output, "rebuilt-reports")
    return rebuild_reports(Collection(spark, data_dir).frequency_lines(), output)


REPORTS_FROM_FREQUENCY_TABLES_SQL = f"""
    WITH heads AS (
        SELECT *, row_number() OVER (PARTITION BY run_id, layout, file_no ORDER BY line_no) AS pos
        FROM {_VALID_LINES} QUALIFY pos <= 100)
    SELECT run_id, layout, file_no, pos, pos || ': ' || word || ',' || stored_cnt AS line FROM heads
    UNION ALL
    SELECT run_id, layout, file_no, 0, doc FROM heads WHERE pos = 1 AND layout = 'doc'
    UNION ALL
    SELECT run_id, layout, file_no, 101, repeat('-', 27) FROM heads WHERE pos = 1 AND layout = 'doc'
    """


def frequency_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality issues in each archived frequency file."""
    return audits.audit_frequency_tables(Collection(spark, data_dir).frequency_lines())


FREQUENCY_TABLE_AUDIT_SQL = f"""
    WITH judged AS (
        SELECT *,
               cnt > lag(cnt) OVER (PARTITION BY run_id, layout, file_no ORDER BY line_no) AS rises,
               row_number() OVER (PARTITION BY run_id, layout, file_no, doc, word) > 1 AS repeated
        FROM {_VALID_LINES})
    SELECT run_id, layout, file_no, count(*) AS line_cnt,
           count(*) - count(word) AS malformed,
           count(*) FILTER (rises) AS out_of_order,
           count(*) FILTER (repeated) AS repeats,
           count(*) FILTER (strlen(word) < 3 OR {sql.IS_NUMERIC}) AS bad_words,
           count(DISTINCT doc) AS doc_cnt,
           malformed + out_of_order + repeats + bad_words = 0 AND doc_cnt <= 1 AS ok
    FROM frequency_lines LEFT JOIN judged USING (run_id, layout, file_no, line_no)
    GROUP BY run_id, layout, file_no"""


def reconcile_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words whose counts differ between a run's corpus and per-document tables."""
    return audits.reconcile_frequency_tables(
        Collection(spark, data_dir).frequency_lines()
    )


RECONCILE_FREQUENCY_TABLES_SQL = f"""
    SELECT run_id, word,
           CAST(sum(if(layout = 'corpus', cnt, 0)) AS DECIMAL(38)) AS corpus_cnt,
           CAST(sum(if(layout = 'doc', cnt, 0)) AS DECIMAL(38)) AS docs_cnt,
           corpus_cnt - docs_cnt AS difference
    FROM {_VALID_LINES} GROUP BY run_id, word HAVING difference <> 0"""


def input_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which input files a run will skip and which are empty, unreadable or badly encoded."""
    return audit_files(Collection(spark, data_dir).table("input_files"))
