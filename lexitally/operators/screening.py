"""Row validation: separating valid rows from rows to quarantine."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when


class ValidationResult(NamedTuple):
    """Every input row, split into accepted and rejected. ``rejected`` has a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def split_valid_rejected(df: DataFrame, reason: Column) -> ValidationResult:
    """Reject the rows for which ``reason`` is not null."""
    rejected = df.withColumn("reason", reason).where(col("reason").isNotNull())
    return ValidationResult(df.where(reason.isNull()), rejected)


def validate_doc_counts(counts: DataFrame) -> ValidationResult:
    """Reject stored counts that lack a field or are not positive (e.g. after 32-bit overflow)."""
    reason = (
        when(col("doc").isNull(), "missing doc")
        .when(col("word").isNull() | (col("word") == ""), "missing word")
        .when(col("cnt").isNull(), "missing count")
        .when(col("cnt") < 1, "count below 1")
    )
    return split_valid_rejected(counts, reason)
