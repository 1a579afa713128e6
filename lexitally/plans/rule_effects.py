"""Queries that measure how token filters, stop words and skip patterns affect the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.analysis import rule_effects
from lexitally.operators.tokens import fold_case
from lexitally.plans import sql
from lexitally.plans.collection import Collection
from lexitally.rules import ASCII_PUNCTUATION, WordRules


def token_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens dropped by each filter and the tokens kept, per document."""
    collection = Collection(spark, data_dir)
    return rule_effects.compute_filter_funnel(
        collection.lines(), collection.analysis_rules()
    )


TOKEN_FILTER_FUNNEL_SQL = f"""
    WITH judged AS (
        SELECT doc, CASE WHEN {sql.IS_NUMERIC} THEN 'numeric'
                         WHEN strlen(word) < 3 THEN 'short'
                         WHEN word IN {sql.STOP_WORDS} THEN 'stopped'
                         ELSE 'kept' END AS fate
        FROM {sql.tokens()})
    SELECT doc, count(fate) AS token_cnt,
           count(*) FILTER (fate = 'numeric') AS numeric_cnt,
           count(*) FILTER (fate = 'short') AS short_cnt,
           count(*) FILTER (fate = 'stopped') AS stopped_cnt,
           count(*) FILTER (fate = 'kept') AS kept_cnt,
           token_cnt - numeric_cnt AS input_words
    FROM (SELECT DISTINCT doc FROM corpus_lines) LEFT JOIN judged USING (doc) GROUP BY doc"""


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens each stop word matches and removes, to find unused or redundant entries."""
    collection = Collection(spark, data_dir)
    stop_words_df = collection.table("stop_words")
    return rule_effects.count_stop_word_hits(
        collection.lines(), stop_words_df, WordRules(ASCII_PUNCTUATION)
    )


STOP_WORD_HITS_SQL = f"""
    SELECT word, count(doc) AS hits, count(DISTINCT doc) AS doc_cnt,
           if(strlen(word) < 3 OR {sql.IS_NUMERIC}, 0, hits) AS removed
    FROM (SELECT DISTINCT word FROM {sql.STOP_WORDS}) LEFT JOIN {sql.tokens()} USING (word)
    GROUP BY word"""


def skip_pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each skip pattern's matches, to find patterns that are unused or shadowed."""
    collection = Collection(spark, data_dir)
    return rule_effects.count_skip_pattern_hits(
        fold_case(collection.lines()), collection.skip_patterns()
    )


SKIP_PATTERN_HITS_SQL = """
    WITH RECURSIVE
        listed AS (
            SELECT pattern, row_number() OVER (ORDER BY pattern) AS step
            FROM (SELECT DISTINCT pattern FROM skip_patterns WHERE pattern <> '')),
        applied(step, line, matches) AS (
            SELECT CAST(0 AS BIGINT), lower(line), CAST(0 AS BIGINT)
            FROM corpus_lines WHERE line IS NOT NULL
            UNION ALL
            SELECT listed.step, regexp_replace(line, pattern, ' ', 'g'),
                   len(regexp_extract_all(line, pattern))
            FROM applied JOIN listed ON listed.step = applied.step + 1)
    SELECT pattern, step, CAST(coalesce(sum(matches), 0) AS BIGINT) AS match_cnt,
           count(*) FILTER (matches > 0) AS line_cnt
    FROM listed LEFT JOIN applied USING (step) GROUP BY pattern, step"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest words found in at least half of the documents as stop words, with dispersion."""
    return rule_effects.stop_word_candidates(Collection(spark, data_dir).doc_counts())


STOP_WORD_CANDIDATES_SQL = f"""
    WITH by_doc AS {sql.DOC_COUNTS},
         shares AS (
            SELECT word, cnt, cnt / sum(cnt) OVER (PARTITION BY word) AS of_word,
                   sum(cnt) OVER (PARTITION BY doc) / sum(cnt) OVER () AS of_corpus
            FROM by_doc)
    SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt, count(*) AS doc_cnt,
           (sum(abs(of_word - of_corpus)) + (1 - sum(of_corpus))) / 2 AS unevenness
    FROM shares GROUP BY word HAVING 2 * doc_cnt >= (SELECT count(DISTINCT doc) FROM by_doc)"""
