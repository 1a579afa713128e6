"""Rank changes of the top words between two versions of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, explode, lit, nvl2

from lexitally.operators.counts import count_words, merge_counts
from lexitally.operators.lookups import join_lookup
from lexitally.operators.ranking import DEFAULT_TOP, ranked_spectrum, top_k
from lexitally.operators.revisions import (
    latest_revisions,
    revised_lines,
    screen_revisions,
)
from lexitally.rules import WordRules
from lexitally.storage.scratch import materialize

VERSIONS = ("old", "new")


def count_words_by_version(
    lines: DataFrame, revisions: DataFrame, rules: WordRules
) -> DataFrame:
    """Count words per ``version``, 'old' (original) and 'new' (revised), reading each text once."""
    revised_docs = screen_revisions(revisions).accepted.select(
        "doc", lit("old").alias("only_in")
    )
    old_lines = join_lookup(lines, revised_docs.distinct(), "doc", how="left")
    new_lines = revised_lines(latest_revisions(revisions)).withColumn(
        "only_in", lit("new")
    )
    all_lines = old_lines.select("only_in", "line").unionByName(new_lines.drop("doc"))
    versions = nvl2("only_in", array("only_in"), lit(list(VERSIONS)))
    counts = count_words(all_lines, rules, ["only_in"]).withColumn(
        "version", explode(versions)
    )
    return merge_counts(counts, by=["version"])


def compute_rank_shift(version_counts: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """Return the old and new rank and count of each word in the top ``k`` of either version.

    A rank may be much greater than ``k``, and is null where the word is absent. Ranks are computed
    by counting higher-ranked words, which avoids sorting either vocabulary.
    """
    counts = materialize(version_counts)
    # Small enough to broadcast: at most 2 * k words and 4 * k count rows.
    top_words = broadcast(top_k(counts, k, ["version"]).select("word"))
    top_word_counts = broadcast(counts.join(top_words, "word", "left_semi"))
    tie_positions = (
        counts.withColumnRenamed("word", "rival")
        .join(top_word_counts, ["version", "cnt"])
        .where(col("rival") <= col("word"))
        .groupBy("version", "word", "cnt")
        .agg(count("*").alias("place"))
    )
    return (
        tie_positions.join(ranked_spectrum(counts, ["version"]), ["version", "cnt"])
        .groupBy("word")
        .pivot("version", list(VERSIONS))
        .agg(
            F.max(col("words_ahead") + col("place")).alias("rank"),
            F.max("cnt").alias("cnt"),
        )
        .fillna(0, ["old_cnt", "new_cnt"])
        .select("word", "old_rank", "new_rank", "old_cnt", "new_cnt")
    )
