"""Full vocabulary exports. Each query writes its files, then reads them back as its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.plans import sql, steps
from lexitally.plans.collection import Collection
from lexitally.sinks.counts import export_sequence_files, save_counts
from lexitally.sinks.text_files import write_frequency_by_doc, write_frequency_table
from lexitally.sources.counts import (
    import_sequence_files,
    load_counts,
    scan_frequency_table,
)
from lexitally.sources.text_folder import scan_text_lines
from lexitally.storage.outputs import new_output, output_or_scratch
from lexitally.storage.paths import Location


def saved_counts(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Save the corpus counts as a reusable Parquet table."""
    output = output_or_scratch(spark, output, "counts")
    save_counts(steps.corpus_counts(spark, data_dir), output)
    return load_counts(spark, output)


SAVED_COUNTS_SQL = steps.CORPUS_COUNTS_SQL


def exchanged_counts(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Export the corpus counts as SequenceFiles keyed by word."""
    output = output_or_scratch(spark, output, "sequence-files")
    export_sequence_files(steps.corpus_counts(spark, data_dir), output)
    return import_sequence_files(spark, output)


EXCHANGED_COUNTS_SQL = steps.CORPUS_COUNTS_SQL


def count_table_exchange(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Save per-document counts to ``output/table`` and export them to ``output/sequence_files``."""
    output = output_or_scratch(spark, output, "exchange")
    with new_output(spark, output) as output_dir:
        save_counts(Collection(spark, data_dir).doc_counts(), output_dir / "table")
        counts_df = load_counts(spark, output_dir / "table")
        export_sequence_files(counts_df, output_dir / "sequence_files", by_doc=True)
    return import_sequence_files(spark, output / "sequence_files", by_doc=True)


COUNT_TABLE_EXCHANGE_SQL = f"FROM {sql.DOC_COUNTS}"


def corpus_frequency_table(
    spark: SparkSession,
    data_dir: str,
    output: Location | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the full corpus vocabulary as text. ``rank`` is the line position across the files."""
    output = output_or_scratch(spark, output, "frequencies")
    write_frequency_table(steps.corpus_counts(spark, data_dir), output, single_file)
    return scan_frequency_table(spark, output, with_rank=True)


CORPUS_FREQUENCY_TABLE_SQL = (
    f"SELECT rank, cnt, word FROM {sql.ranking(sql.REPORT_COUNTS, k=None)}"
)


def frequency_file_lines(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Write the corpus frequency table and return its raw lines, as an external tool reads them."""
    output = output_or_scratch(spark, output, "frequencies")
    write_frequency_table(steps.corpus_counts(spark, data_dir), output)
    return scan_text_lines(spark, output)


FREQUENCY_FILE_LINES_SQL = (
    f"SELECT cnt || chr(9) || word AS line FROM {sql.REPORT_COUNTS}"
)


def reparsed_counts(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Write the corpus frequency table and parse it back into word counts."""
    output = output_or_scratch(spark, output, "frequencies")
    write_frequency_table(steps.corpus_counts(spark, data_dir), output)
    return scan_frequency_table(spark, output)


REPARSED_COUNTS_SQL = steps.CORPUS_COUNTS_SQL


def doc_frequency_tables(
    spark: SparkSession,
    data_dir: str,
    output: Location | None = None,
    split_large: bool = False,
) -> DataFrame:
    """Write one frequency table per document. ``rank`` is the line position within each table."""
    output = output_or_scratch(spark, output, "doc-frequencies")
    write_frequency_by_doc(steps.doc_counts(spark, data_dir), output, split_large)
    return scan_frequency_table(
        spark, output, by_doc=True, with_rank=True, folder_per_doc=True
    )


DOC_FREQUENCY_TABLES_SQL = f"SELECT doc, rank, cnt, word FROM {sql.ranking(sql.REPORT_DOC_COUNTS, 'doc', k=None)}"


def split_doc_frequency_tables(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Write per-document frequency tables, splitting large ones into parts written in parallel."""
    return doc_frequency_tables(spark, data_dir, output, split_large=True)


SPLIT_DOC_FREQUENCY_TABLES_SQL = DOC_FREQUENCY_TABLES_SQL
