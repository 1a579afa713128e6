"""Word counts grouped by catalog field: author, genre and decade.

The catalog is joined to the lines rather than the much larger set of tokens. Words are then
aggregated directly by field, with no intermediate per-document aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    pmod,
    struct,
    when,
)

from lexitally.operators.counts import count_words, word_counts
from lexitally.operators.lookups import join_lookup
from lexitally.operators.tokens import words
from lexitally.rules import WordList, WordRules
from lexitally.storage.scratch import materialize


def _decade() -> Column:
    return col("written_year") - pmod("written_year", lit(10))


def _join_catalog_label(
    lines: DataFrame, catalog: DataFrame, output_col: str, label: Column
) -> DataFrame:
    """Add the catalog's ``label`` to each line as ``output_col``, dropping unlabelled documents."""
    labels = catalog.select("doc", label.alias(output_col)).where(
        col(output_col).isNotNull()
    )
    return join_lookup(lines, labels, "doc")


def count_words_by_author(
    lines: DataFrame, catalog: DataFrame, rules: WordRules
) -> DataFrame:
    """Count words per ``author``, excluding documents with no author."""
    author_lines = _join_catalog_label(lines, catalog, "author", col("author"))
    return count_words(author_lines, rules, ["author"])


def count_words_by_facet(
    lines: DataFrame, catalog: DataFrame, rules: WordRules
) -> DataFrame:
    """Count words per ``facet`` ('author', 'genre' or 'decade') and non-null ``facet_value``."""
    facets = map_from_arrays(
        lit(["author", "genre", "decade"]),
        array("author", "genre", _decade().cast("string")),
    )
    facet_lines = _join_catalog_label(lines, catalog, "facets", map_entries(facets))
    tokens = (
        words(facet_lines, rules)
        .select(inline("facets").alias("facet", "facet_value"), "word")
        .where(col("facet_value").isNotNull())
    )
    return word_counts(tokens, ["facet", "facet_value"])


def compute_decade_trends(
    lines: DataFrame, catalog: DataFrame, watchlist: DataFrame, rules: WordRules
) -> DataFrame:
    """Return ``cnt`` and ``per_million`` for each ``watchlist`` word in every non-empty decade."""
    tokens = words(_join_catalog_label(lines, catalog, "decade", _decade()), rules)
    flagged = WordList.from_table(watchlist).flag(tokens, "is_watched")
    # Group all other words under a null key, since they are only needed for the decade total.
    masked_tokens = flagged.withColumn("word", when(col("is_watched"), col("word")))
    counts = materialize(word_counts(masked_tokens, ["decade"]))
    # Collect the totals into a single small array with one element per decade.
    decade_totals = (
        counts.groupBy("decade")
        .agg(F.sum("cnt").alias("total"))
        .agg(collect_list(struct("decade", "total")))
    )
    return (
        watchlist.withColumn("decades", decade_totals.scalar())
        .select("word", inline("decades"))
        .join(counts, ["word", "decade"], "left")
        .fillna(0, ["cnt"])
        .select(
            "word",
            "decade",
            "cnt",
            (col("cnt") * 1e6 / col("total")).alias("per_million"),
        )
    )
