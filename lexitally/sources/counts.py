"""Readers for saved count tables and text frequency tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StructType

from lexitally.functions import formats
from lexitally.session import file_listing_settings, default_settings
from lexitally.sources.small_files import scan_small_files
from lexitally.sources.text_folder import (
    READ_OPTIONS,
    number_lines,
    read_position_columns,
)
from lexitally.storage.paths import Location, SharedPath, read_parquet

# Composite key that identifies a file in the archived frequency tables.
ARCHIVED_FILE_KEY = ("run_id", "layout", "file_no")


def load_counts(spark: SparkSession, path: Location) -> DataFrame:
    """Read a table written by :func:`lexitally.sinks.counts.save_counts`."""
    return read_parquet(spark, SharedPath(spark, path).require_existing())


def import_sequence_files(
    spark: SparkSession, path: Location, by_doc: bool = False
) -> DataFrame:
    """Read SequenceFiles whose text key is ``word`` or, with ``by_doc``, ``doc word``."""
    input_dir = SharedPath(spark, path).require_existing()
    # Spark supports SequenceFiles only through the RDD API. Call the JVM steps of createDataFrame
    # directly, since it would otherwise send every record through a Python worker first.
    rdd = spark.sparkContext.sequenceFile(input_dir.as_pattern())
    serde = spark._jvm.SerDeUtil
    row_rdd = serde.toJavaArray(serde.pythonToJava(rdd._jrdd, True)).rdd()
    schema = StructType.fromDDL("key string, cnt bigint").json()
    pairs_df = DataFrame(
        spark._jsparkSession.applySchemaToPythonRDD(row_rdd, schema), spark
    )
    doc_cols = [formats.extract_doc(col("key")).alias("doc")] if by_doc else []
    return pairs_df.select(
        *doc_cols, formats.extract_word(col("key")).alias("word"), "cnt"
    )


def parse_frequency_lines(lines: DataFrame, by_doc: Column) -> DataFrame:
    """Parse ``line`` into ``doc``, ``word`` and ``cnt``, which are all null if it is malformed.

    ``by_doc`` selects each line's layout. ``doc`` is null in the corpus layout.
    """
    line = col("_well_formed")
    key = formats.extract_key(line)
    well_formed = when(formats.is_frequency_line(col("line"), by_doc), col("line"))
    fields = {
        "doc": when(by_doc, formats.extract_doc(key)),
        "word": formats.extract_word(key),
        "cnt": formats.extract_count_text(line).cast("bigint"),
    }
    return (
        lines.withColumn("_well_formed", well_formed)
        .withColumns(fields)
        .drop("_well_formed")
    )


def parse_archived_lines(lines: DataFrame) -> DataFrame:
    """Apply :func:`parse_frequency_lines` using each row's ``layout`` ('corpus' or 'doc')."""
    layout = col("layout")
    return parse_frequency_lines(
        lines, when(layout.isin("corpus", "doc"), layout == "doc")
    )


def scan_frequency_table(
    spark: SparkSession,
    path: Location,
    by_doc: bool = False,
    with_rank: bool = False,
    folder_per_doc: bool = False,
) -> DataFrame:
    """Parse a text frequency table, or the per-document tables under ``path``, into counts.

    ``with_rank`` adds each line's position in its table. A malformed line fails the job; use
    :func:`parse_frequency_lines` for tables that may be corrupt.

    Ranking materializes all lines first, since a document may span multiple files. Pass
    ``folder_per_doc`` if each document has exactly one dedicated subdirectory, as in freshly
    written output. Only tables that span multiple files or splits are then materialized.
    """
    path = SharedPath(spark, path).require_existing()
    lines = (
        scan_small_files(path, mark_whole=with_rank and folder_per_doc)
        if by_doc
        else None
    )
    if lines is None:
        with default_settings(spark, file_listing_settings(spark)):
            raw_df = spark.read.options(**READ_OPTIONS).text(path.as_pattern())
        position_cols = read_position_columns() if with_rank else []
        lines = raw_df.select(col("value").alias("line"), *position_cols)
    parse_error = raise_error(concat(lit("malformed frequency line: "), "line"))
    counts = (
        parse_frequency_lines(lines, lit(by_doc))
        .withColumns({name: coalesce(name, parse_error) for name in ("word", "cnt")})
        .drop("line")
    )
    group_cols = ["doc"] if by_doc else []
    if not with_rank:
        return counts.select(*group_cols, "word", "cnt")
    output_cols = [*group_cols, "rank", "cnt", "word"]
    if "_whole" not in counts.columns:
        return number_lines(counts, group_cols, "rank").select(output_cols)
    single_split_df = counts.where("_whole").withColumnRenamed("_sequence", "rank")
    multi_split_df = number_lines(
        counts.where("NOT _whole").drop("_whole"), group_cols, "rank"
    )
    return single_split_df.select(output_cols).union(multi_split_df.select(output_cols))
