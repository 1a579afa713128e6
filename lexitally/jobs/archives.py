"""Jobs that process the output of earlier runs: unmerged shard counts and text frequency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lexitally.functions.formats import extract_count_text
from lexitally.operators.counts import merge_counts
from lexitally.operators.ordering import top_k_rows
from lexitally.operators.ranking import DEFAULT_TOP
from lexitally.operators.reports import report_top_words_by_doc
from lexitally.operators.screening import split_valid_rejected, validate_doc_counts
from lexitally.sources.counts import ARCHIVED_FILE_KEY, parse_archived_lines
from lexitally.storage.outputs import new_output
from lexitally.storage.paths import Location, read_parquet
from lexitally.storage.scratch import write_table


def _publish_counts(
    counts: DataFrame, rejected: DataFrame, output: Location
) -> DataFrame:
    spark = counts.sparkSession
    with new_output(spark, output) as output_dir:
        counts.write.parquet(f"{output_dir}/counts")
        rejected.write.parquet(f"{output_dir}/quarantine")
    return read_parquet(spark, f"{output}/counts", counts.schema)


def merge_shards(shard_counts: DataFrame, output: Location) -> DataFrame:
    """Write and return ``output/counts``, one row per document and word, summed over all shards.

    Invalid rows are written to ``output/quarantine`` with a rejection reason.
    """
    valid, rejected = validate_doc_counts(shard_counts)
    return _publish_counts(merge_counts(valid, by=["doc"]), rejected, output)


def recover_counts(frequency_lines: DataFrame, output: Location) -> DataFrame:
    """Parse the well-formed archived lines, write them to ``output/counts`` and return them.

    Malformed lines are written to ``output/quarantine`` with their source file and line number.
    """
    parsed = parse_archived_lines(frequency_lines)
    valid, rejected = split_valid_rejected(
        parsed, when(col("word").isNull(), "malformed line")
    )
    return _publish_counts(
        valid.select(*ARCHIVED_FILE_KEY, "line_no", "doc", "word", "cnt"),
        rejected.select(*ARCHIVED_FILE_KEY, "line_no", "line", "reason"),
        output,
    )


def rebuild_reports(
    frequency_lines: DataFrame, output: Location, k: int = DEFAULT_TOP
) -> DataFrame:
    """Write one report per run and layout under ``output/reports``, and return the report lines.

    The first ``k`` well-formed lines of each file are used as is, without re-sorting or merging.
    A large report is split into part files; concatenate them in filename order to read it.
    """
    valid = parse_archived_lines(frequency_lines).where(col("word").isNotNull())
    raw_counts = valid.withColumn("cnt", extract_count_text(col("line"))).drop("line")
    ranked = top_k_rows(raw_counts, ["line_no"], k, ARCHIVED_FILE_KEY)
    with new_output(frequency_lines.sparkSession, output) as output_dir:
        report = write_table(
            report_top_words_by_doc(ranked, k, ARCHIVED_FILE_KEY), output_dir / "lines"
        )
        sorted_lines = report.orderBy(*ARCHIVED_FILE_KEY, "pos").select(
            "run_id", "layout", "line"
        )
        sorted_lines.write.partitionBy("run_id", "layout").text(f"{output_dir}/reports")
    return read_parquet(report.sparkSession, f"{output}/lines", report.schema)
