"""Turning counts into weights and sparse vectors, without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lexitally.operators.counts import doc_frequencies, count_docs
from lexitally.operators.lookups import find_hot_keys
from lexitally.storage.scratch import materialize, estimate_task_count

# Stored weights take some twenty times their size while they are summed.
_BYTES_PER_TASK = 8 << 20


def compute_idf(doc_counts: DataFrame, one_doc_in: int | None = None) -> DataFrame:
    """``word`` and ``idf``, which is ``ln(1 + documents / doc_cnt)``, from stored counts.

    With ``one_doc_in``, only words found in at least one in that many documents are kept.
    """
    docs = count_docs(doc_counts)
    frequencies = doc_frequencies(doc_counts)
    if one_doc_in is not None:
        frequencies = frequencies.where(one_doc_in * col("doc_cnt") >= docs)
    return frequencies.select("word", log1p(docs / col("doc_cnt")).alias("idf"))


def reliability_weight(docs: int, half_share: float = 0.1) -> Column:
    """A weight between 0 and 1 for a word that ``doc_cnt`` of so many ``docs`` have.

    Words of few documents are mostly the names and subjects of single works, which are repeated
    far more than any theme explains. They are damped smoothly instead of being cut off.
    """
    return F.pow(col("doc_cnt") / (col("doc_cnt") + half_share * docs), 2)


def build_sparse_vectors(
    entries: DataFrame, item: str, index: Column, value: Column
) -> DataFrame:
    """Each ``item`` with its non-null ``indices``, ascending, and their ``values``.

    Indices must come from a vocabulary of bounded size; that is what bounds a row.
    """
    entry = struct(
        index.cast("int").alias("index"), value.cast("double").alias("value")
    )
    collected = sort_array(collect_list(when(index.isNotNull(), entry)))
    return (
        entries.groupBy(item)
        .agg(collected.alias("entries"))
        .selectExpr(item, "entries.index AS indices", "entries.value AS `values`")
    )


def hashed_index(word: Column | str, width: int) -> Column:
    """The word's place among ``width`` features, which it may share with other words."""
    return pmod(xxhash64(word), lit(width)).cast("int")


def build_hashed_vectors(weights: DataFrame, width: int) -> DataFrame:
    """Each ``doc`` as :func:`sparse_rows` of every ``word``'s ``weight`` at its hashed index.

    Every word counts, yet no row is longer than ``width``, however large the document. Large
    documents are first reduced to that width in parallel; all others are shuffled only once.
    """

    def summed(entries: DataFrame) -> DataFrame:
        return entries.groupBy("doc", "index").agg(F.sum("weight").alias("weight"))

    weights = materialize(weights)
    indexed = weights.select(
        "doc", hashed_index("word", width).alias("index"), "weight"
    )
    large = broadcast(find_hot_keys(weights, "doc"))
    reduced = summed(indexed.join(large, "doc", "left_semi"))
    entries = indexed.join(large, "doc", "left_anti").unionByName(reduced)
    gathered = entries.repartition(estimate_task_count(weights, _BYTES_PER_TASK), "doc")
    return build_sparse_vectors(summed(gathered), "doc", col("index"), col("weight"))
