"""An inverted index that maps each word to the documents and lines where it occurs.

The index is a directory of two Parquet tables, both sorted by word so that lookups skip most data.
``entries`` has one row per word and document, with line numbers inline for single-block documents.
Line numbers of long (multi-block) documents are stored per block in ``blocks``, so row size does
not grow with document size. ``entries`` is partitioned by ``is_long`` to allow partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    collect_set,
    count,
    desc,
    flatten,
    isnull,
    row_number,
    sort_array,
)

from lexitally.operators.counts import merge_counts
from lexitally.operators.lookups import find_hot_keys, join_lookup
from lexitally.operators.ordering import LINES_PER_BLOCK, line_block, number_rows
from lexitally.operators.tokens import words
from lexitally.rules import WordRules
from lexitally.session import scoped_settings, get_shuffle_partitions
from lexitally.storage.outputs import new_output
from lexitally.storage.paths import Location, read_parquet
from lexitally.storage.scratch import (
    materialize,
    estimate_source_bytes,
    estimate_task_count,
    write_table,
)

# Lines and postings expand to about 40x their stored size while being sorted by word.
_BYTES_PER_TASK = 4 << 20

# Spark falls back to sorting a task's rows by partition once this many files are open.
# This write needs only two.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

_ENTRIES_SCHEMA = (
    "word string, doc string, doc_rank bigint, cnt bigint, line_nos array<bigint>"
)
_BLOCKS_SCHEMA = (
    "word string, doc string, block bigint, cnt bigint, line_nos array<bigint>"
)


def _add_doc_rank(entries: DataFrame, hot_words: DataFrame, tasks: int) -> DataFrame:
    """Add ``doc_rank``, reusing the shuffle that sorts the entries by word.

    The few ``hot_words`` are skewed keys too large for one task, so they are ranked across
    multiple partitions and written to separate files.
    """
    spark = entries.sparkSession
    order_by = [desc("cnt"), "doc"]
    hot_keys = broadcast(hot_words)
    rank = (
        row_number().over(Window.partitionBy("word").orderBy(*order_by)).cast("bigint")
    )
    regular_entries = entries.join(hot_keys, "word", "left_anti").repartitionByRange(
        tasks, "word"
    )
    # Hot words may account for most entries, so give them at least as many partitions as the rest.
    num_hot_partitions = max(tasks, get_shuffle_partitions(spark))
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_hot_partitions)}
    ):
        hot_entries = number_rows(
            entries.join(hot_keys, "word", "left_semi"), order_by, ["word"], "doc_rank"
        )
    return regular_entries.withColumn("doc_rank", rank).unionByName(hot_entries)


def write_word_index(
    lines: DataFrame,
    rules: WordRules,
    output: Location,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write an inverted index of the countable words in ``lines`` to the new directory ``output``."""
    lines = lines.withColumn("block", line_block(lines_per_block))
    line_nos = sort_array(collect_set("line_no")).alias("line_nos")
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, estimate_source_bytes(lines) // _BYTES_PER_TASK)
    with new_output(lines.sparkSession, output) as output_dir:
        # Shuffle the lines, which are far smaller than their postings. Once each block is
        # co-located, aggregating the postings needs no further shuffle.
        partitioned_lines = lines.repartition(num_tasks, "doc", "block")
        by_block = words(partitioned_lines, rules).groupBy("word", "doc", "block")
        postings = materialize(by_block.agg(count("*").alias("cnt"), line_nos))
        num_tasks = estimate_task_count(postings, _BYTES_PER_TASK)
        # A word's posting count is an upper bound on its entry count and needs no join or merge.
        hot_words = find_hot_keys(postings, "word")
        doc_flags = postings.groupBy("doc").agg(
            (F.min("block") < F.max("block")).alias("is_long")
        )
        postings = join_lookup(postings, doc_flags.where("is_long"), "doc", how="left")
        inline_entries = postings.where("is_long IS NULL").drop("is_long", "block")
        # A global sort reads its input twice, so materialize the long documents' postings first.
        long_postings = materialize(postings.where("is_long").drop("is_long"))
        blocks = write_table(
            long_postings.orderBy("word", "doc", "block"), output_dir / "blocks"
        )
        entries = inline_entries.unionByName(
            merge_counts(blocks, by=["doc"]), allowMissingColumns=True
        )
        ranked = _add_doc_rank(entries, hot_words, num_tasks).withColumn(
            "is_long", isnull("line_nos")
        )
        with scoped_settings(lines.sparkSession, _CONCURRENT_WRITER_CONF):
            ranked.write.partitionBy("is_long").parquet(f"{output_dir}/entries")


def read_blocks(spark: SparkSession, index: Location) -> DataFrame:
    """Read the postings of long documents: ``word``, ``doc``, ``block``, ``cnt``, ``line_nos``."""
    return read_parquet(spark, f"{index}/blocks", _BLOCKS_SCHEMA)


def read_word_index(spark: SparkSession, index: Location) -> DataFrame:
    """Read the index as ``word``, ``doc``, ``doc_rank``, ``cnt`` and ``line_nos``.

    ``doc_rank`` is 1 for the document where the word is most frequent. A filter on ``word`` is
    pushed down to both tables. Each row holds all line numbers for its word and document; use
    :func:`read_blocks` if that could be too large for one row.
    """
    entries = read_parquet(
        spark, f"{index}/entries", f"{_ENTRIES_SCHEMA}, is_long boolean"
    )
    # is_long is null in legacy, unpartitioned indexes.
    inline_entries = entries.where("is_long IS NOT true AND line_nos IS NOT NULL").drop(
        "is_long"
    )
    long_entries = entries.where("is_long IS NOT false AND line_nos IS NULL").drop(
        "is_long", "line_nos"
    )
    line_nos = flatten(sort_array(collect_list("line_nos"))).alias("line_nos")
    merged_blocks = read_blocks(spark, index).groupBy("word", "doc").agg(line_nos)
    return inline_entries.unionByName(long_entries.join(merged_blocks, ["word", "doc"]))
