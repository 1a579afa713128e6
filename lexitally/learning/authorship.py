"""Authorship attribution using Burrows's Delta over the most frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from lexitally.operators.counts import merge_counts
from lexitally.operators.lookups import join_lookup
from lexitally.operators.ordering import top_k_rows
from lexitally.operators.ranking import DEFAULT_TOP, top_k
from lexitally.storage.scratch import compute_in_bounded_tasks, materialize


def _compute_feature_rates(
    doc_counts: DataFrame, catalog: DataFrame, features: int
) -> DataFrame:
    """Return ``doc``, ``author``, ``feature`` and ``rate`` for each top word, including zeros."""
    doc_counts = materialize(doc_counts)
    totals = compute_in_bounded_tasks(merge_counts(doc_counts))
    top_words = broadcast(top_k(totals, features).select("word", "rank"))
    # A document's map has at most one entry per feature.
    entries = collect_list(when(col("rank").isNotNull(), struct("rank", "cnt")))
    # collect_list over many documents falls back to sorting all of a task's rows.
    docs = compute_in_bounded_tasks(
        doc_counts.join(top_words, "word", "left")
        .groupBy("doc")
        .agg(
            F.sum("cnt").alias("occurrences"), map_from_entries(entries).alias("counts")
        )
        .join(catalog.select("doc", "author"), "doc", "left")
    )
    docs = materialize(docs)
    rate = zeroifnull(col("counts")[col("feature")]) / col("occurrences")
    feature_ids = explode(sequence(lit(1), lit(features).cast("bigint")))
    return docs.withColumn("feature", feature_ids).select(
        "doc", "author", "feature", rate.alias("rate")
    )


def attribute_authors(
    doc_counts: DataFrame, catalog: DataFrame, features: int = DEFAULT_TOP
) -> DataFrame:
    """Return the nearest ``author`` and its ``distance`` for each document without an author.

    The distance is the mean absolute difference between the document's rates and the author's
    mean rates, each scaled by its standard deviation across documents with a known author. Words
    with zero variance across those documents are skipped.
    """
    rates = _compute_feature_rates(doc_counts, catalog, features)
    labeled_rates = rates.where(col("author").isNotNull())
    feature_stddevs = (
        labeled_rates.groupBy("feature")
        .agg(
            stddev_pop("rate").alias("spread"),
            (F.min("rate") < F.max("rate")).alias("varies"),
        )
        .where("varies")
    )
    author_profiles = (
        labeled_rates.groupBy("author", "feature")
        .agg(avg("rate").alias("usual_rate"))
        .join(broadcast(feature_stddevs), "feature")
    )
    unlabeled_rates = rates.where(col("author").isNull()).drop("author")
    distances = (
        join_lookup(unlabeled_rates, author_profiles, "feature")
        .groupBy("doc", "author")
        .agg(
            avg(F.abs(col("rate") - col("usual_rate")) / col("spread")).alias(
                "distance"
            )
        )
    )
    return top_k_rows(distances, [F.round("distance", 9), "author"], 1, ["doc"]).drop(
        "rank"
    )
