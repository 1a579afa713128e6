"""Deterministic, size-bounded sampling of labelled rows for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, shiftrightunsigned, xxhash64


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the smallest hashes, ordered by hash.

    A first pass estimates a hash threshold. Rows are filtered by it before the shuffle, so the
    amount of data shuffled and collected does not grow with the input size or partition count.
    """
    row_hash = shiftrightunsigned(xxhash64(*df.columns), 1)
    distinct_count = df.agg(approx_count_distinct(row_hash, 0.02)).first()[0]
    fraction = (1.2 * max_rows + 100) / max(distinct_count, 1)
    return (
        df.where(row_hash <= fraction * 2.0**63)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )
