"""Low-cost approximate queries based on sampling and bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.analysis import sketches
from lexitally.operators.tokens import words
from lexitally.plans.collection import Collection
from lexitally.storage.outputs import output_or_scratch
from lexitally.storage.paths import Location
from lexitally.storage.scratch import write_table


def _words(collection: Collection) -> DataFrame:
    return words(collection.lines(), collection.analysis_rules())


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Estimate document, author and corpus vocabulary sizes from per-document sketches.

    The sketches are saved as a table at ``output`` and can be merged for any other grouping.
    """
    collection = Collection(spark, data_dir)
    output = output_or_scratch(spark, output, "vocabulary-sketches")
    sketch_df = write_table(
        sketches.build_vocabulary_sketches(_words(collection), ["doc"]), output
    )
    return sketches.estimate_vocabulary_sizes(sketch_df, collection.catalog())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words above 0.1% of the total word count, with error within 0.01% of that total."""
    return sketches.find_frequent_words(_words(Collection(spark, data_dir)))


def approx_watch_word_counts(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Save a count-min sketch of all words to ``output`` and query it for the watchlist words."""
    collection = Collection(spark, data_dir)
    output = output_or_scratch(spark, output, "count-sketch")
    sketch_df = write_table(sketches.build_count_min_sketch(_words(collection)), output)
    return sketches.query_count_min_sketch(sketch_df, collection.watched_words())


def approx_word_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the per-document relative frequency of each of the top 100 words."""
    return sketches.rate_quantiles(Collection(spark, data_dir).doc_counts())


def sampled_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the corpus's top 100 words from a reproducible 10% random sample of its lines."""
    collection = Collection(spark, data_dir)
    return sketches.estimate_top_words(
        collection.table("corpus_lines"), collection.analysis_rules()
    )
