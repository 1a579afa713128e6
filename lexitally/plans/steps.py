"""The stages of the pipeline from lines to reports, exposed separately for inspection or reuse.

All stages use the same word rules as the published reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import counts, ranking, reports, tokens
from lexitally.plans import sql
from lexitally.plans.collection import PUNCTUATION_FILE, Collection
from lexitally.rules import WordRules


def _counts(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    collection = Collection(spark, data_dir)
    return counts.count_words(collection.lines(), collection.report_rules(), by)


def distinct_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count of each document that has at least one non-null line."""
    return counts.distinct_docs(Collection(spark, data_dir).table("corpus_lines"))


DISTINCT_DOCS_SQL = """
    SELECT doc, count(*) AS line_cnt FROM corpus_lines WHERE line IS NOT NULL GROUP BY doc"""


def folded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every line to lowercase."""
    return tokens.fold_case(Collection(spark, data_dir).table("corpus_lines"))


FOLDED_LINES_SQL = "SELECT doc, line_no, lower(line) AS line FROM corpus_lines"


def scrubbed_lines(spark: SparkSession, data_dir: str, *skip_files: str) -> DataFrame:
    """Lowercase every line and apply the patterns from the given skip files (default: all)."""
    collection = Collection(spark, data_dir)
    lowercase_df = tokens.fold_case(collection.numbered_lines())
    return tokens.scrub_patterns(lowercase_df, collection.skip_patterns(*skip_files))


SCRUBBED_LINES_SQL = (
    f"SELECT doc, line_no, {sql.scrubbed(files='true')} AS line FROM corpus_lines"
)


def unpunctuated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase every line and apply only the punctuation skip file."""
    return scrubbed_lines(spark, data_dir, PUNCTUATION_FILE)


UNPUNCTUATED_LINES_SQL = (
    f"SELECT doc, line_no, {sql.scrubbed()} AS line FROM corpus_lines"
)


def raw_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, before any filtering."""
    collection = Collection(spark, data_dir)
    rules = WordRules(collection.skip_patterns(PUNCTUATION_FILE))
    return tokens.tokenize_lines(collection.numbered_lines(), rules)


RAW_TOKENS_SQL = f"SELECT doc, line_no, word FROM {sql.REPORT_TOKENS}"


def non_numeric_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that pass the numeric filter."""
    return tokens.drop_numeric(raw_tokens(spark, data_dir))


NON_NUMERIC_TOKENS_SQL = f"{RAW_TOKENS_SQL} WHERE NOT {sql.IS_NUMERIC}"


def long_enough_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that pass the minimum length filter."""
    return tokens.drop_short(raw_tokens(spark, data_dir))


LONG_ENOUGH_TOKENS_SQL = f"{RAW_TOKENS_SQL} WHERE strlen(word) >= 3"


def unstopped_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that are not stop words."""
    stop_words = Collection(spark, data_dir).stop_words()
    return tokens.remove_stopwords(raw_tokens(spark, data_dir), stop_words)


UNSTOPPED_TOKENS_SQL = f"{RAW_TOKENS_SQL} WHERE word NOT IN {sql.STOP_WORDS}"


def input_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``input_words`` metric: the number of non-numeric tokens in the corpus."""
    return counts.input_word_count(raw_tokens(spark, data_dir))


INPUT_WORD_COUNT_SQL = f"SELECT count(*) AS input_words FROM ({NON_NUMERIC_TOKENS_SQL})"


def unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a ``(doc, word, 1)`` row for each token that passes the filters."""
    collection = Collection(spark, data_dir)
    words_df = tokens.words(collection.lines(), collection.report_rules())
    return counts.emit_occurrences(words_df, ["doc"])


UNIT_COUNTS_SQL = f"SELECT doc, word, CAST(1 AS BIGINT) AS cnt FROM {sql.REPORT_WORDS}"


def word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each retained token with its line, position among that line's words and a count of 1."""
    collection = Collection(spark, data_dir)
    words_df = tokens.words_with_positions(
        collection.numbered_lines(), collection.report_rules()
    )
    return counts.emit_occurrences(words_df, ["doc", "line_no", "pos"])


WORD_OCCURRENCES_SQL = f"""
    SELECT doc, line_no, row_number() OVER (PARTITION BY doc, line_no ORDER BY place) AS pos,
           word, CAST(1 AS BIGINT) AS cnt
    FROM {sql.REPORT_WORDS}"""


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word across the corpus."""
    return _counts(spark, data_dir)


CORPUS_COUNTS_SQL = f"FROM {sql.REPORT_COUNTS}"


def doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per document."""
    return _counts(spark, data_dir, "doc")


DOC_COUNTS_SQL = f"FROM {sql.REPORT_DOC_COUNTS}"


def merged_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-document counts into corpus counts."""
    return counts.merge_counts(doc_counts(spark, data_dir))


MERGED_DOC_COUNTS_SQL = CORPUS_COUNTS_SQL


def inverted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document counts with the count column first, as in a frequency table."""
    return counts.invert_counts(doc_counts(spark, data_dir), ["doc"])


INVERTED_COUNTS_SQL = f"SELECT cnt, doc, word FROM {sql.REPORT_DOC_COUNTS}"


def sorted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the corpus counts by descending frequency."""
    return ranking.sort_by_frequency(corpus_counts(spark, data_dir))


SORTED_COUNTS_SQL = f"{CORPUS_COUNTS_SQL} ORDER BY cnt DESC, word"


def sorted_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the per-document counts by document, then by descending frequency."""
    return ranking.sort_by_frequency(doc_counts(spark, data_dir), ["doc"])


SORTED_DOC_COUNTS_SQL = f"{DOC_COUNTS_SQL} ORDER BY doc, cnt DESC, word"


def ranked_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words in the corpus by frequency."""
    return ranking.rank_words(corpus_counts(spark, data_dir))


RANKED_WORDS_SQL = f"FROM {sql.ranking(sql.REPORT_COUNTS, k=None)}"


def ranked_doc_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words in each document by frequency."""
    return ranking.rank_words(doc_counts(spark, data_dir), ["doc"])


RANKED_DOC_WORDS_SQL = f"FROM {sql.ranking(sql.REPORT_DOC_COUNTS, 'doc', k=None)}"


def leading_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's top 100 words as a single lazy plan that writes no files."""
    return ranking.top_k(corpus_counts(spark, data_dir))


LEADING_WORDS_SQL = f"FROM {sql.ranking(sql.REPORT_COUNTS)}"


def leading_doc_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top 100 words as a single lazy plan that writes no files."""
    return ranking.top_k(doc_counts(spark, data_dir), by=["doc"])


LEADING_DOC_WORDS_SQL = f"FROM {sql.ranking(sql.REPORT_DOC_COUNTS, 'doc')}"


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted lines of the corpus report."""
    return reports.report_top_words(leading_words(spark, data_dir))


REPORT_LINES_SQL = f"FROM {sql.report(sql.ranking(sql.REPORT_COUNTS))}"


def doc_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted lines of the per-document report."""
    return reports.report_top_words_by_doc(leading_doc_words(spark, data_dir))


DOC_REPORT_LINES_SQL = (
    f"FROM {sql.doc_report(sql.ranking(sql.REPORT_DOC_COUNTS, 'doc'))}"
)
