"""Access to a text collection's tables and the word rules built from its lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexitally.operators.counts import count_words
from lexitally.operators.ordering import line_block
from lexitally.rules import ASCII_PUNCTUATION, WordList, WordRules
from lexitally.sources.counts import ARCHIVED_FILE_KEY
from lexitally.sources.tables import read_table, spread
from lexitally.sources.word_lists import (
    skip_patterns_from_table,
    stopwords_from_table,
    watched_words,
)
from lexitally.storage.paths import Location

PUNCTUATION_FILE = "punctuation.txt"

# When repartitioning a small table, keep consecutive lines together for map-side aggregation.
_LINES_PER_RUN = 1_024


@dataclass(frozen=True)
class Collection:
    """A text collection stored in ``data_dir``."""

    spark: SparkSession
    data_dir: Location

    def table(self, name: str) -> DataFrame:
        """Read one of the collection's tables by name."""
        return read_table(self.spark, self.data_dir, name)

    def numbered_lines(self) -> DataFrame:
        """Return ``doc``, ``line_no`` and ``line`` for the whole corpus."""
        return spread(self.table("corpus_lines"), "doc", line_block(_LINES_PER_RUN))

    def lines(self) -> DataFrame:
        """Return ``doc`` and ``line`` for the whole corpus."""
        return self.numbered_lines().drop("line_no")

    def frequency_lines(self) -> DataFrame:
        """Return the lines of all archived frequency tables."""
        return spread(
            self.table("frequency_lines"),
            *ARCHIVED_FILE_KEY,
            line_block(_LINES_PER_RUN),
        )

    def catalog(self) -> DataFrame:
        """Return the author, genre and year of each document in the catalog."""
        return self.table("work_catalog")

    def watched_words(self) -> DataFrame:
        """Return the words on the user's watchlist."""
        return watched_words(self.table("watch_words"))

    def stop_words(self, drop_last: bool = False) -> WordList:
        """Load the stop word list, omitting its last line if ``drop_last`` is set."""
        return stopwords_from_table(self.table("stop_words"), drop_last)

    def skip_patterns(self, *file_names: str) -> tuple[str, ...]:
        """Load the patterns from the given skip files, or from all skip files by default."""
        patterns_df = self.table("skip_patterns")
        if file_names:
            patterns_df = patterns_df.where(col("file_name").isin(*file_names))
        return skip_patterns_from_table(patterns_df)

    def report_rules(self) -> WordRules:
        """Build the rules for published reports from the punctuation skip file and stop words."""
        return WordRules(self.skip_patterns(PUNCTUATION_FILE), self.stop_words())

    def analysis_rules(self) -> WordRules:
        """Build the rules for analyses: split on all ASCII punctuation and remove stop words."""
        return WordRules(ASCII_PUNCTUATION, self.stop_words())

    def counts(self) -> DataFrame:
        """Count words across the corpus using the analysis rules."""
        return count_words(self.lines(), self.analysis_rules())

    def doc_counts(self) -> DataFrame:
        """Count words per document using the analysis rules."""
        return count_words(self.lines(), self.analysis_rules(), ["doc"])
