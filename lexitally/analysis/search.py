"""BM25 document ranking using precomputed word counts instead of the raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log1p

from lexitally.operators.counts import doc_frequencies, doc_sizes
from lexitally.operators.lookups import join_lookup
from lexitally.operators.ordering import number_rows
from lexitally.rules import WordList
from lexitally.storage.outputs import new_output
from lexitally.storage.paths import Location, read_parquet
from lexitally.storage.scratch import materialize


def write_search_tables(doc_counts: DataFrame, output: Location) -> None:
    """Write ``counts``, sorted by word to enable data skipping, and document ``lengths``."""
    with new_output(doc_counts.sparkSession, output) as output_dir:
        doc_counts = materialize(doc_counts)
        doc_counts.orderBy("word", "doc").write.parquet(f"{output_dir}/counts")
        doc_sizes(doc_counts).write.parquet(f"{output_dir}/lengths")


def search(
    index_dir: Location, terms: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return ``rank``, ``matched`` and ``score`` for each ``doc`` with a ``word`` in ``terms``.

    ``k1`` controls term frequency saturation and ``b`` controls document length normalization.
    Scores equal to 8 decimals are ordered by document name. A short term list is pushed down to
    the scan as a predicate.
    """
    spark = terms.sparkSession
    query_terms = WordList.from_table(terms)
    counts = read_parquet(
        spark, f"{index_dir}/counts", "doc string, word string, cnt bigint"
    )
    lengths = read_parquet(
        spark, f"{index_dir}/lengths", "doc string, occurrences bigint"
    )
    num_docs, mean_length = lengths.agg(count("*"), avg("occurrences")).first()

    if query_terms.is_inline:
        hits = materialize(counts.where(query_terms.contains(col("word"))))
    else:
        hits = materialize(join_lookup(counts, query_terms.table, "word"))
    idf = log1p((num_docs - col("doc_cnt") + 0.5) / (col("doc_cnt") + 0.5))
    length_norm = k1 * (1 - b + b * col("occurrences") / lit(mean_length))
    term_score = idf * (k1 + 1) * col("cnt") / (col("cnt") + length_norm)
    scored = (
        join_lookup(hits, doc_frequencies(hits), "word", sizes="doc_cnt")
        .join(lengths.hint("merge"), "doc")
        .groupBy("doc")
        .agg(count("*").alias("matched"), F.sum(term_score).alias("score"))
    )
    ranked = number_rows(materialize(scored), [F.round("score", 8).desc(), "doc"])
    return ranked.select("doc", "rank", "matched", "score")
