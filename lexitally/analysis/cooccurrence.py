"""Word co-occurrence within a line: phrases (n-grams), word pairs and collocates.

Neighbours come from each line's word array, so no join or shuffle is needed before counting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    size,
    struct,
    when,
)

from lexitally.operators.counts import total_count
from lexitally.operators.lookups import join_lookup
from lexitally.operators.ordering import top_k_rows
from lexitally.operators.ranking import DEFAULT_TOP
from lexitally.operators.tokens import line_words
from lexitally.rules import WordRules
from lexitally.storage.scratch import compute_in_bounded_tasks, materialize


def _build_word_windows(
    lines: DataFrame, rules: WordRules, window_size: int, keep_gaps: bool
) -> DataFrame:
    """Return a null-padded sliding window (``run``) of ``window_size`` words per line position."""
    shifted = [
        F.slice("words", offset + 1, size("words")) for offset in range(window_size)
    ]
    zipped = line_words(lines, rules, keep_gaps).select(inline(arrays_zip(*shifted)))
    return zipped.select(array(*zipped.columns).alias("run"))


def count_phrases(
    lines: DataFrame, rules: WordRules, sizes: Sequence[int] = (2, 3)
) -> DataFrame:
    """Return ``n``, ``phrase`` and ``cnt`` for n-grams that do not span a dropped token."""
    phrases = []
    for n in sizes:
        parts = [part for offset in range(n) for part in (lit(" "), col("run")[offset])]
        phrases.append(struct(lit(n).alias("n"), concat(*parts[1:]).alias("phrase")))
    counts = (
        _build_word_windows(lines, rules, max(sizes), keep_gaps=True)
        .select(inline(array(*phrases)))
        .where(col("phrase").isNotNull())
        .groupBy("n", "phrase")
        .agg(count("*").alias("cnt"))
    )
    return compute_in_bounded_tasks(counts, expansion=len(sizes))


def get_top_phrases(phrases: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """Return the ``k`` most frequent phrases per ``n`` from the output of :func:`count_phrases`."""
    ranked = top_k_rows(phrases, [desc("cnt"), "phrase"], k, ["n"])
    return ranked.select("n", "rank", "phrase", "cnt")


def count_word_pairs(
    lines: DataFrame,
    rules: WordRules,
    distance: int,
    min_count: int = 1,
    diagonal: bool = False,
) -> DataFrame:
    """Return ``word``, ``partner`` and ``pair_cnt`` for co-occurring words, in both directions.

    Two different words co-occur if they are at most ``distance`` positions apart in a line after
    filtering. With ``diagonal``, each word also gets one self-pair holding its unigram count.
    """
    pairs = _build_word_windows(lines, rules, distance + 1, keep_gaps=False).select(
        col("run")[0].alias("one"), posexplode("run").alias("apart", "other")
    )
    is_diagonal = col("low") == col("high")
    unordered_counts = (
        pairs.where(
            (col("one") != col("other")) | ((col("apart") == 0) & lit(diagonal))
        )
        .groupBy(
            least("one", "other").alias("low"), greatest("one", "other").alias("high")
        )
        .agg(count("*").alias("pair_cnt"))
        .where((col("pair_cnt") >= min_count) | is_diagonal)
    )
    pair_words = when(is_diagonal, array("low")).otherwise(array("low", "high"))
    partner = when(col("word") == col("low"), col("high")).otherwise(col("low"))
    symmetric_counts = unordered_counts.withColumn("word", explode(pair_words)).select(
        "word", partner.alias("partner"), "pair_cnt"
    )
    return compute_in_bounded_tasks(symmetric_counts, expansion=distance)


def find_collocates(
    lines: DataFrame,
    rules: WordRules,
    distance: int = 4,
    min_count: int = 5,
    k: int = 10,
) -> DataFrame:
    """Return each word's top ``k`` partners by pointwise mutual information (``score``, bits)."""
    cooccurrences = materialize(
        count_word_pairs(lines, rules, distance, min_count, diagonal=True)
    )
    pairs = cooccurrences.where("word <> partner")
    counts = cooccurrences.where("word = partner").select(
        "word", col("pair_cnt").alias("cnt")
    )
    partner_counts = counts.toDF("partner", "partner_cnt")
    association = col("pair_cnt") / col("partner_cnt")
    ranked = top_k_rows(
        join_lookup(pairs, partner_counts, "partner"),
        [association.desc(), "partner"],
        k,
        ["word"],
    )
    numerator = col("pair_cnt") * float(total_count(counts))
    score = log2(numerator / (col("cnt").cast("double") * col("partner_cnt")))
    return ranked.join(counts, "word").select(
        "word", "rank", "partner", "pair_cnt", score.alias("score")
    )
