"""Filter statistics and stop word candidates, for maintaining stop lists and skip files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)

from lexitally.functions import text
from lexitally.functions.patterns import build_scrub_passes
from lexitally.operators.counts import doc_sizes, word_counts
from lexitally.operators.lookups import join_in_bounded_tasks
from lexitally.operators.tokens import tokenize_lines, line_tokens
from lexitally.rules import WordList, WordRules
from lexitally.storage.scratch import (
    aggregate_lines,
    compute_in_bounded_tasks,
    materialize,
)


def compute_filter_funnel(lines: DataFrame, rules: WordRules) -> DataFrame:
    """Count each document's tokens by the first filter that drops them, or as kept if none does."""
    tokens = lines.select("doc", explode_outer(line_tokens(rules)).alias("word"))
    word = col("word")
    outcome = (
        when(text.is_numeric(word), "numeric")
        .when(text.is_short(word, rules.min_bytes), "short")
        .when(col("is_stop_word"), "stopped")
        .when(word.isNotNull(), "kept")
    )
    outcome_counts = [
        count_if(col("fate") == name).alias(f"{name}_cnt")
        for name in ("numeric", "short", "stopped", "kept")
    ]
    return (
        rules.stop_words.flag(tokens, "is_stop_word")
        .select("doc", outcome.alias("fate"))
        .groupBy("doc")
        .agg(count("fate").alias("token_cnt"), *outcome_counts)
        .withColumn("input_words", col("token_cnt") - col("numeric_cnt"))
    )


def count_stop_word_hits(
    lines: DataFrame, stop_words: DataFrame, rules: WordRules
) -> DataFrame:
    """Count the matching tokens (``hits``) and documents for each distinct stop word.

    ``removed`` is 0 for a stop word that the numeric or length filter would drop anyway.
    """
    group_cols = ["doc"]
    counts = aggregate_lines(
        lines, group_cols, lambda df: word_counts(tokenize_lines(df, rules), group_cols)
    )
    flagged = WordList.from_table(stop_words).flag(counts, "listed")
    hits = (
        flagged.where("listed")
        .groupBy("word")
        .agg(F.sum("cnt").alias("hits"), count("*").alias("doc_cnt"))
    )
    word = col("word")
    is_redundant = text.is_numeric(word) | text.is_short(word, rules.min_bytes)
    return (
        stop_words.select("word")
        .where(word.isNotNull())
        .distinct()
        .join(hits, "word", "left")
        .fillna(0)
        .withColumn("removed", when(is_redundant, 0).otherwise(col("hits")))
    )


def _label_matches(
    lines: DataFrame, patterns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return a ``labels`` array per line (one element per match) and the label of each pattern."""
    df = lines.select("line", array().cast("array<string>").alias("labels"))
    passes = build_scrub_passes(patterns)
    if len(passes) > text.MAX_NESTED_PASSES:
        return _label_matches_iteratively(df, patterns)
    labels: list[str] = []
    for scrub_pass in passes:
        if scrub_pass.characters:
            # Use the matched character as the label, attributed to the first pattern listing it.
            new_labels = col("found")
            for character in scrub_pass.characters:
                labels.append("shadowed" if character in labels else character)
        else:
            labels.append(f"step {len(labels)}")
            new_labels = array_repeat(lit(labels[-1]), size("found"))
        scrubbed = when(
            size("found") > 0, text.apply_scrub_passes(col("line"), [scrub_pass])
        )
        df = df.withColumn(
            "found", regexp_extract_all("line", lit(scrub_pass.regex), 0)
        )
        df = df.select(
            scrubbed.otherwise(col("line")).alias("line"),
            concat("labels", new_labels).alias("labels"),
        )
    return df.select("labels"), labels


def _label_matches_iteratively(
    df: DataFrame, patterns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    def apply_pattern(acc: Column, step: Column) -> Column:
        new_labels = array_repeat(step["0"], regexp_count(acc["line"], step["1"]))
        line = regexp_replace(acc["line"], step["1"], " ")
        return struct(
            line.alias("line"), concat(acc["labels"], new_labels).alias("labels")
        )

    labels = [f"step {index}" for index in range(len(patterns))]
    steps = arrays_zip(lit(labels), lit(list(patterns)))
    result = aggregate(steps, struct("line", "labels"), apply_pattern)
    return df.select(result["labels"].alias("labels")), labels


def count_skip_pattern_hits(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Count each pattern's matches and matching lines, after applying the preceding patterns."""
    patterns = [pattern for pattern in patterns if pattern]
    matches, labels = _label_matches(lines.where(col("line").isNotNull()), patterns)
    matches_per_line = size("labels") - size(array_remove("labels", col("label")))
    hits = (
        matches.withColumn("label", explode(array_distinct("labels")))
        .groupBy("label")
        .agg(F.sum(matches_per_line).alias("match_cnt"), count("*").alias("line_cnt"))
    )
    columns = [lit(values).cast("array<string>") for values in (patterns, labels)]
    patterns_df = (
        lines.sparkSession.range(1)
        .select(posexplode(arrays_zip(*columns)))
        .selectExpr("col.`0` AS pattern", "bigint(pos + 1) AS step", "col.`1` AS label")
    )
    return patterns_df.join(hits, "label", "left").drop("label").fillna(0)


def stop_word_candidates(
    doc_counts: DataFrame, min_doc_share: float = 0.5
) -> DataFrame:
    """Return words found in at least ``min_doc_share`` of the documents, with ``unevenness``.

    Unevenness (Gries's deviation of proportions) is 0 for a word distributed in proportion to
    document size and approaches 1 for a word concentrated in a small part of the corpus.
    """
    doc_counts = materialize(doc_counts)
    sizes = materialize(doc_sizes(doc_counts))
    num_docs, total = sizes.agg(count("*"), F.sum("occurrences")).first()
    candidates = compute_in_bounded_tasks(
        doc_counts.groupBy("word")
        .agg(F.sum("cnt").alias("word_total"), count("*").alias("doc_cnt"))
        .where(col("doc_cnt") >= min_doc_share * num_docs)
    )
    # Both distributions sum to 1, so half the sum of absolute differences equals the sum of the
    # positive differences, and documents without the word need no row.
    deviation = col("cnt") / col("word_total") - col("occurrences") / lit(total)
    candidate_counts = join_in_bounded_tasks(doc_counts, candidates, "word")
    return (
        join_in_bounded_tasks(candidate_counts, sizes, "doc")
        .groupBy("word", "word_total", "doc_cnt")
        .agg(F.sum(greatest(deviation, lit(0.0))).alias("unevenness"))
        .withColumnRenamed("word_total", "cnt")
    )
