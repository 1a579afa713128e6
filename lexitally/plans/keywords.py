"""Keyword, trend and search queries over documents, authors, genres and decades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.analysis.catalog import (
    count_words_by_author,
    compute_decade_trends,
    count_words_by_facet,
)
from lexitally.analysis.keywords import (
    extract_log_likelihood_keywords,
    extract_tf_idf_keywords,
)
from lexitally.analysis.search import search, write_search_tables
from lexitally.operators.ranking import top_k
from lexitally.plans import sql
from lexitally.plans.collection import Collection
from lexitally.storage.outputs import output_or_scratch
from lexitally.storage.paths import Location


def catalog_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words for each author, genre and decade."""
    collection = Collection(spark, data_dir)
    counts_df = count_words_by_facet(
        collection.lines(), collection.catalog(), collection.analysis_rules()
    )
    return top_k(counts_df, by=["facet", "facet_value"])


CATALOG_TOP_WORDS_SQL = f"""
    WITH facets AS (
            SELECT doc, unnest(['author', 'genre', 'decade']) AS facet,
                   unnest([author, genre, CAST({sql.DECADE} AS VARCHAR)]) AS facet_value
            FROM work_catalog),
         labelled AS (FROM {sql.WORDS} JOIN facets USING (doc) WHERE facet_value IS NOT NULL)
    FROM {sql.ranking(sql.counts("labelled", "facet", "facet_value"), "facet", "facet_value")}"""


def watch_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency of each watchlist word by decade."""
    collection = Collection(spark, data_dir)
    watchlist_df = collection.watched_words()
    rules = collection.analysis_rules()
    return compute_decade_trends(
        collection.lines(), collection.catalog(), watchlist_df, rules
    )


WATCH_WORD_TRENDS_SQL = f"""
    WITH dated AS (
            SELECT word, {sql.DECADE} AS decade
            FROM {sql.WORDS} JOIN work_catalog USING (doc) WHERE written_year IS NOT NULL),
         grid AS (
            SELECT decade, count(*) AS total,
                   unnest((SELECT list(word) FROM {sql.WATCHED_WORDS})) AS word
            FROM dated GROUP BY decade)
    SELECT word, decade, coalesce(found.cnt, 0) AS cnt,
           coalesce(found.cnt, 0) * 1e6 / total AS per_million
    FROM grid LEFT JOIN {sql.counts("dated", "decade")} AS found USING (word, decade)"""


def doc_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top 20 keywords by TF-IDF."""
    return extract_tf_idf_keywords(Collection(spark, data_dir).doc_counts())


DOC_KEYWORDS_SQL = f"""
    WITH by_doc AS (SELECT *, count(*) OVER (PARTITION BY word) AS doc_cnt FROM {sql.DOC_COUNTS}),
         scored AS (
            SELECT *, cnt * ln((SELECT count(DISTINCT doc) FROM by_doc) / doc_cnt) AS score
            FROM by_doc)
    SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY round(score, 8) DESC, word) AS rank,
           word, cnt, doc_cnt, score
    FROM scored QUALIFY rank <= 20"""


def author_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's 100 most overrepresented words versus the others, by log-likelihood."""
    collection = Collection(spark, data_dir)
    counts_df = count_words_by_author(
        collection.lines(), collection.catalog(), collection.analysis_rules()
    )
    return extract_log_likelihood_keywords(counts_df, "author")


AUTHOR_KEYWORDS_SQL = f"""
    WITH attributed AS (FROM {sql.WORDS} JOIN work_catalog USING (doc) WHERE author IS NOT NULL),
         sides AS (
            SELECT *, CAST(sum(cnt) OVER (PARTITION BY word) - cnt AS BIGINT) AS other_cnt,
                   sum(cnt) OVER (PARTITION BY author) AS size,
                   sum(cnt) OVER () - size AS other_size
            FROM {sql.counts("attributed", "author")}),
         scored AS (
            SELECT *, (cnt + other_cnt) / (size + other_size) AS p,
                   2 * (cnt * ln(cnt / (size * p))
                        + if(other_cnt = 0, 0, other_cnt * ln(other_cnt / (other_size * p))))
                       AS score
            FROM sides WHERE cnt * other_size > other_cnt * size)
    SELECT author,
           row_number() OVER (PARTITION BY author ORDER BY round(score, 6) DESC, word) AS rank,
           word, cnt, other_cnt, score
    FROM scored QUALIFY rank <= 100"""


def search_docs(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Write the search tables and use them to rank documents against the watchlist by BM25."""
    collection = Collection(spark, data_dir)
    output = output_or_scratch(spark, output, "search-tables")
    write_search_tables(collection.doc_counts(), output)
    return search(output, collection.watched_words())


SEARCH_DOCS_SQL = f"""
    WITH by_doc AS (SELECT *, count(*) OVER (PARTITION BY word) AS d FROM {sql.DOC_COUNTS}),
         sizes AS (
            SELECT doc, sum(cnt) / avg(sum(cnt)) OVER () AS size, count(*) OVER () AS docs
            FROM by_doc GROUP BY doc),
         scored AS (
            SELECT doc, count(*) AS matched,
                   sum(ln(1 + (docs - d + 0.5) / (d + 0.5))
                       * 2.2 * cnt / (cnt + 1.2 * (0.25 + 0.75 * size))) AS score
            FROM by_doc JOIN {sql.WATCHED_WORDS} USING (word) JOIN sizes USING (doc) GROUP BY doc)
    SELECT doc, row_number() OVER (ORDER BY round(score, 8) DESC, doc) AS rank, matched, score
    FROM scored"""
