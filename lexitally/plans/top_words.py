"""Top-word queries for the corpus and for each document, under various tokenization rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexitally.jobs.resumable import ResumableCorpusJob
from lexitally.jobs.top_words import (
    ReportOptions,
    run_combined_job,
    run_corpus_job,
    run_doc_job,
)
from lexitally.operators.counts import count_words
from lexitally.operators.ranking import find_cutoff_ties, top_k, top_k_with_ties
from lexitally.operators.tokens import split_lines
from lexitally.plans import sql
from lexitally.plans.collection import PUNCTUATION_FILE, Collection
from lexitally.rules import ASCII_PUNCTUATION, WordList, WordRules
from lexitally.sources.tables import spread
from lexitally.sources.word_lists import load_skip_patterns
from lexitally.storage.outputs import output_or_scratch
from lexitally.storage.paths import Location, SharedPath

# Stop words for mixed-language texts: very common English, German, French and Spanish words.
MIXED_LANGUAGE_STOP_WORDS = tuple(
    "the and that for was with this are from der die und que des les los".split()
)
MIXED_LANGUAGE_RULES = WordRules(
    ASCII_PUNCTUATION, WordList.of(MIXED_LANGUAGE_STOP_WORDS)
)


def corpus_top_words(
    spark: SparkSession,
    data_dir: str,
    output: Location | None = None,
    rules: WordRules | None = None,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Return the corpus's top words and publish its frequency table, report and input metric."""
    collection = Collection(spark, data_dir)
    output = output_or_scratch(spark, output, "corpus-report")
    rules = rules or collection.report_rules()
    return run_corpus_job(collection.lines(), rules, output, options).ranking


CORPUS_TOP_WORDS_SQL = f"FROM {sql.ranking(sql.REPORT_COUNTS)}"


def doc_top_words(
    spark: SparkSession,
    data_dir: str,
    output: Location | None = None,
    rules: WordRules | None = None,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Return each document's top words and publish a report with one section per document."""
    collection = Collection(spark, data_dir)
    output = output_or_scratch(spark, output, "doc-report")
    return run_doc_job(
        collection.lines(), rules or collection.report_rules(), output, options
    )


DOC_TOP_WORDS_SQL = f"FROM {sql.ranking(sql.REPORT_DOC_COUNTS, 'doc')}"


def corpus_and_doc_top_words(
    spark: SparkSession, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Return the corpus and per-document top 100 and publish both reports, using a single scan."""
    collection = Collection(spark, data_dir)
    output = output_or_scratch(spark, output, "reports")
    return run_combined_job(
        collection.lines(), collection.report_rules(), output
    ).ranking


CORPUS_AND_DOC_TOP_WORDS_SQL = f"""
    WITH kept AS {sql.REPORT_WORDS},
         totals AS {sql.counts("kept")},
         by_doc AS {sql.counts("kept", "doc")}
    SELECT 'corpus' AS scope, '' AS doc, *, cnt AS corpus_cnt FROM {sql.ranking("totals")}
    UNION ALL
    SELECT 'doc', doc, rank, word, ranked.cnt, totals.cnt
    FROM {sql.ranking("by_doc", "doc")} AS ranked JOIN totals USING (word)"""


def top_words_after_restart(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Compute the corpus's top 100 in two stages, resuming if rerun with the same ``folder``.

    Counts are checkpointed in ``folder/state`` and results are published to ``folder/output``.
    """
    collection = Collection(spark, data_dir)
    folder = output_or_scratch(spark, folder, "two-stage-report")
    rules = collection.report_rules()

    def create_job() -> ResumableCorpusJob:
        # The stages share only the persisted state, as if they ran in separate applications.
        return ResumableCorpusJob(
            spark, folder / "state", str(SharedPath(spark, data_dir)), rules
        )

    if not create_job().is_counted():
        create_job().count(collection.lines())
    return create_job().finish(folder / "output")


TOP_WORDS_AFTER_RESTART_SQL = CORPUS_TOP_WORDS_SQL


def top_words_case_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's case-sensitive top 100, so proper nouns are counted separately."""
    collection = Collection(spark, data_dir)
    rules = replace(collection.report_rules(), case_sensitive=True)
    return top_k(count_words(collection.lines(), rules))


_CASED_WORDS = sql.words(split=sql.token_list(sql.scrubbed("line")))
TOP_WORDS_CASE_SENSITIVE_SQL = f"FROM {sql.ranking(sql.counts(_CASED_WORDS))}"


def top_words_without_skip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's top 100 without applying skip patterns, so tokens keep punctuation."""
    collection = Collection(spark, data_dir)
    return top_k(
        count_words(collection.lines(), WordRules(stop_words=collection.stop_words()))
    )


_UNSCRUBBED_WORDS = sql.words(split=sql.token_list("lower(line)"))
TOP_WORDS_WITHOUT_SKIP_FILES_SQL = f"FROM {sql.ranking(sql.counts(_UNSCRUBBED_WORDS))}"


def doc_top_words_all_skip_files(
    spark: SparkSession, data_dir: str, skip_files: Sequence[Location] = ()
) -> DataFrame:
    """Return each document's top 100 using ``skip_files`` (default: all in the collection)."""
    collection = Collection(spark, data_dir)
    patterns = (
        load_skip_patterns(spark, *skip_files)
        if skip_files
        else collection.skip_patterns()
    )
    rules = WordRules(patterns, collection.stop_words())
    return top_k(count_words(collection.lines(), rules, ["doc"]), by=["doc"])


_FULLY_SCRUBBED_WORDS = sql.words(split=sql.token_list(sql.scrubbed(files="true")))
DOC_TOP_WORDS_ALL_SKIP_FILES_SQL = (
    f"FROM {sql.ranking(sql.counts(_FULLY_SCRUBBED_WORDS, 'doc'), 'doc')}"
)


def top_words_legacy_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's top 100, ignoring the stop list's last line as legacy runs did."""
    collection = Collection(spark, data_dir)
    patterns = collection.skip_patterns(PUNCTUATION_FILE)
    rules = WordRules(patterns, collection.stop_words(drop_last=True))
    return top_k(count_words(collection.lines(), rules))


_LEGACY_STOP_WORDS = """(
    SELECT word FROM stop_words
    WHERE word IS NOT NULL AND line_no < (SELECT max(line_no) FROM stop_words))"""
_LEGACY_WORDS = sql.words(split=sql.REPORT_TOKEN_LIST, stop_words=_LEGACY_STOP_WORDS)
TOP_WORDS_LEGACY_STOP_LIST_SQL = f"FROM {sql.ranking(sql.counts(_LEGACY_WORDS))}"


def doc_top_words_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top 100 with shared ranks, including all ties at the cutoff."""
    return top_k_with_ties(Collection(spark, data_dir).doc_counts(), by=["doc"])


DOC_TOP_WORDS_WITH_TIES_SQL = f"""
    SELECT doc, rank() OVER (PARTITION BY doc ORDER BY cnt DESC) AS rank, word, cnt
    FROM {sql.DOC_COUNTS} QUALIFY rank <= 100"""


def top_words_cut_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with a tie across ranks 100 and 101, which legacy reports may validly vary."""
    collection = Collection(spark, data_dir)
    return find_cutoff_ties(
        count_words(collection.lines(), collection.report_rules(), ["doc"]), ["doc"]
    )


TOP_WORDS_CUT_TIES_SQL = f"""
    SELECT doc, cnt AS cut_cnt, count(*) AS tied_words, count(*) FILTER (rank <= 100) AS tied_kept,
           max(word) FILTER (rank = 100) AS last_kept, max(word) FILTER (rank = 101) AS first_cut
    FROM {sql.ranking(sql.REPORT_DOC_COUNTS, "doc", k=None)}
    GROUP BY doc, cnt HAVING min(rank) <= 100 AND max(rank) > 100"""


def _document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = spread(Collection(spark, data_dir).table("documents"), "doc_id")
    return split_lines(documents.select(col("source").alias("doc"), "text"))


def text_table_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 of the multilingual ``documents`` table, which has one text per row."""
    return top_k(count_words(_document_lines(spark, data_dir), MIXED_LANGUAGE_RULES))


_DOCUMENT_WORDS = sql.words(
    "(SELECT source AS doc, text AS line FROM documents)",
    stop_words=str(MIXED_LANGUAGE_STOP_WORDS),
)
TEXT_TABLE_TOP_WORDS_SQL = f"FROM {sql.ranking(sql.counts(_DOCUMENT_WORDS))}"


def text_table_top_words_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 per non-null ``source`` (aliased to ``doc``) in ``documents``."""
    lines = _document_lines(spark, data_dir).where(col("doc").isNotNull())
    return top_k(count_words(lines, MIXED_LANGUAGE_RULES, ["doc"]), by=["doc"])


TEXT_TABLE_TOP_WORDS_BY_SOURCE_SQL = f"FROM {sql.ranking(sql.counts(_DOCUMENT_WORDS, 'doc'), 'doc')} WHERE doc IS NOT NULL"
