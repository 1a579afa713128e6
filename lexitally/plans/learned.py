"""Machine learning queries built on the collection's word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.analysis.cooccurrence import count_word_pairs
from lexitally.learning.authorship import attribute_authors
from lexitally.learning.clusters import cluster_docs
from lexitally.learning.embeddings import find_nearest_words, train_word_embeddings
from lexitally.learning.genres import classify_genres
from lexitally.learning.neighbours import find_related_docs
from lexitally.learning.topics import train_topic_model
from lexitally.plans import sql
from lexitally.plans.collection import Collection
from lexitally.storage.outputs import output_or_scratch
from lexitally.storage.paths import Location


def approx_related_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per document, with exact vocabulary similarity."""
    return find_related_docs(Collection(spark, data_dir).doc_counts())


def word_usage_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by embedding for each word with co-occurrence data."""
    collection = Collection(spark, data_dir)
    lines_df = collection.numbered_lines()
    rules = collection.analysis_rules()
    return find_nearest_words(
        train_word_embeddings(count_word_pairs(lines_df, rules, distance=4))
    )


def doc_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into 12 clusters by vocabulary similarity, without using labels."""
    return cluster_docs(Collection(spark, data_dir).doc_counts())


def doc_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 12 topics and return each document's ``share`` of each, with its ``leading_words``."""
    return train_topic_model(Collection(spark, data_dir).doc_counts()).labelled_mixes()


def genre_classifier(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Predict a genre for each document outside the training set. Saves the model and accuracy."""
    collection = Collection(spark, data_dir)
    output = output_or_scratch(spark, output, "genres")
    return classify_genres(collection.doc_counts(), collection.catalog(), output)


def author_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each anonymous document's author by Burrows' Delta on the corpus's top 100 words."""
    collection = Collection(spark, data_dir)
    return attribute_authors(collection.doc_counts(), collection.catalog())


AUTHOR_ATTRIBUTION_SQL = f"""
    WITH by_doc AS {sql.DOC_COUNTS},
         features AS (SELECT word FROM by_doc GROUP BY word ORDER BY sum(cnt) DESC, word LIMIT 100),
         grid AS (
            SELECT doc, sum(cnt) AS size, unnest((SELECT list(word) FROM features)) AS word
            FROM by_doc GROUP BY doc),
         rates AS (
            SELECT doc, author, word, coalesce(cnt, 0) / size AS rate
            FROM grid LEFT JOIN by_doc USING (doc, word) LEFT JOIN work_catalog USING (doc)),
         scales AS (
            SELECT word, avg(rate) AS mean, stddev_pop(rate) AS spread
            FROM rates WHERE author IS NOT NULL GROUP BY word HAVING min(rate) < max(rate)),
         scores AS (
            SELECT doc, author, word, (rate - mean) / spread AS z
            FROM rates JOIN scales USING (word)),
         profiles AS (
            SELECT author, word, avg(z) AS z FROM scores WHERE author IS NOT NULL GROUP BY ALL),
         distances AS (
            SELECT doc, profiles.author, avg(abs(scores.z - profiles.z)) AS distance
            FROM scores JOIN profiles USING (word) WHERE scores.author IS NULL GROUP BY ALL)
    FROM distances
    QUALIFY row_number() OVER (PARTITION BY doc ORDER BY round(distance, 9), author) = 1"""
