"""A two-stage corpus job that checkpoints its counts, so a later failure does not force a recount."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.top_words import (
    ReportOptions,
    count_input_words,
    publish_corpus,
    read_ranking,
)
from lexitally.rules import WordRules, stable_hash
from lexitally.storage.outputs import new_output
from lexitally.storage.paths import Location, SharedPath
from lexitally.storage.versioned import VersionedTable

_PUBLISH_MARKER = "_PUBLISHED"


class ResumableCorpusJob:
    """Call :meth:`count`, then :meth:`finish`. Both are idempotent and can be in separate runs.

    Counts are saved in ``state``, keyed by ``corpus_id`` and the rules, so counts for a different
    corpus or different rules are never reused. Use a new ``corpus_id`` when the text changes.
    """

    def __init__(
        self, spark: SparkSession, state: Location, corpus_id: str, rules: WordRules
    ):
        self._spark = spark
        self._rules = rules
        self._run_id = stable_hash([corpus_id, rules.fingerprint()])
        self._counts = VersionedTable(
            spark, f"{state}/{self._run_id}", "word string, cnt bigint"
        )

    def is_counted(self) -> bool:
        """Return whether complete counts have been saved."""
        return self._counts.has_batch(self._run_id)

    def count(self, lines: DataFrame) -> None:
        """Count the words in ``lines`` and save the counts. Skips the read if already counted."""
        self._counts.update(self._run_id, count_input_words(lines, self._rules))

    def finish(
        self, output: Location, options: ReportOptions = ReportOptions()
    ) -> DataFrame:
        """Publish ``output`` from the saved counts and return the ranking.

        An ``output`` already published by this job with the same options is left unchanged; any
        other existing output is rejected.
        """
        if not self.is_counted():
            raise FileNotFoundError(
                "no complete counts are saved for this corpus and these rules"
            )
        publish_hash = stable_hash([self._run_id, *astuple(options)])
        marker_path = SharedPath(self._spark, output) / _PUBLISH_MARKER
        if not (marker_path.exists() and marker_path.read_text() == publish_hash):
            with new_output(self._spark, output) as output_dir:
                publish_corpus(self._counts.read(), self._rules, output_dir, options)
                (output_dir / _PUBLISH_MARKER).write_text(publish_hash)
        return read_ranking(self._spark, output)
