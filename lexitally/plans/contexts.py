"""Inverted index, concordance and word co-occurrence queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.analysis import cooccurrence
from lexitally.analysis.centrality import compute_centrality
from lexitally.analysis.concordance import build_concordance
from lexitally.analysis.word_index import read_word_index, write_word_index
from lexitally.plans import sql
from lexitally.plans.collection import Collection
from lexitally.rules import ASCII_PUNCTUATION, WordList, WordRules
from lexitally.storage.outputs import output_or_scratch
from lexitally.storage.paths import Location


def word_index(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Write and return an inverted index of each word's ranked documents and line numbers."""
    collection = Collection(spark, data_dir)
    output = output_or_scratch(spark, output, "index")
    write_word_index(collection.numbered_lines(), collection.analysis_rules(), output)
    return read_word_index(spark, output)


WORD_INDEX_SQL = f"""
    SELECT word, doc, row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, doc) AS doc_rank,
           count(*) AS cnt, list_sort(list(DISTINCT line_no)) AS line_nos
    FROM {sql.WORDS} GROUP BY word, doc"""


def watch_word_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occurrence of a watchlist word with five tokens of context on either side."""
    collection = Collection(spark, data_dir)
    watchlist = WordList.from_table(collection.watched_words())
    return build_concordance(
        collection.numbered_lines(), watchlist, WordRules(ASCII_PUNCTUATION)
    )


WATCH_WORD_CONCORDANCE_SQL = f"""
    SELECT doc, line_no, CAST(place AS BIGINT) AS pos, word,
           coalesce(string_agg(word, ' ') OVER earlier, '') AS left_text,
           coalesce(string_agg(word, ' ') OVER later, '') AS right_text
    FROM {sql.tokens()}
    WINDOW reading AS (PARTITION BY doc ORDER BY line_no, place),
           earlier AS (reading ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
           later AS (reading ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
    QUALIFY word IN {sql.WATCHED_WORDS}"""


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent bigrams and the 100 most frequent trigrams."""
    collection = Collection(spark, data_dir)
    counts_df = cooccurrence.count_phrases(
        collection.numbered_lines(), collection.analysis_rules()
    )
    return cooccurrence.get_top_phrases(counts_df)


TOP_PHRASES_SQL = f"""
    WITH kept AS {sql.WORDS},
         twos AS (
            SELECT doc, line_no, b.place, a.word || ' ' || b.word AS phrase
            FROM kept AS a JOIN kept AS b USING (doc, line_no) WHERE b.place = a.place + 1),
         phrases AS (
            SELECT 2 AS n, phrase FROM twos
            UNION ALL
            SELECT 3, phrase || ' ' || word
            FROM twos JOIN kept USING (doc, line_no) WHERE kept.place = twos.place + 1)
    SELECT n, row_number() OVER (PARTITION BY n ORDER BY count(*) DESC, phrase) AS rank,
           phrase, count(*) AS cnt
    FROM phrases GROUP BY n, phrase QUALIFY rank <= 100"""


def word_collocates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's top ten collocates by PMI, requiring at least five co-occurrences."""
    collection = Collection(spark, data_dir)
    return cooccurrence.find_collocates(
        collection.numbered_lines(), collection.analysis_rules()
    )


WORD_COLLOCATES_SQL = f"""
    WITH kept AS (
            SELECT *, row_number() OVER (PARTITION BY doc, line_no ORDER BY place) AS pos
            FROM {sql.WORDS}),
         totals AS {sql.counts("kept")},
         reach AS (
            SELECT doc, line_no, word, pos + unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS pos FROM kept),
         pairs AS (
            SELECT reach.word, kept.word AS partner, count(*) AS pair_cnt
            FROM reach JOIN kept USING (doc, line_no, pos)
            WHERE reach.word <> kept.word GROUP BY ALL HAVING pair_cnt >= 5)
    SELECT pairs.word,
           row_number() OVER (PARTITION BY pairs.word ORDER BY pair_cnt / b.cnt DESC, partner)
               AS rank,
           partner, pair_cnt,
           log2(pair_cnt * (SELECT sum(cnt) FROM totals) / (a.cnt * b.cnt)) AS score
    FROM pairs JOIN totals AS a ON a.word = pairs.word JOIN totals AS b ON b.word = partner
    QUALIFY rank <= 10"""


def word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's centrality in the word adjacency graph, an alternative to frequency."""
    collection = Collection(spark, data_dir)
    lines_df = collection.numbered_lines()
    rules = collection.analysis_rules()
    return compute_centrality(
        cooccurrence.count_word_pairs(lines_df, rules, distance=1)
    )
