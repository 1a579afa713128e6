"""Distributed aggregation of fixed-size matrices, for models with few parameters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_MATRIX_ROWS_SCHEMA = "row int, sums array<double>"


def sum_batch_matrices(
    df: DataFrame,
    batch_fn: Callable[[pd.DataFrame], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``batch_fn`` to every batch of ``df`` and sum the resulting matrices.

    Per-partition matrices are summed row by row in a shuffle, so only the final matrix is
    collected to the driver.
    """

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matrix = sum(map(batch_fn, batches), np.zeros(shape))
        yield pd.DataFrame({"row": range(len(matrix)), "sums": list(matrix)})

    def sum_row(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {"row": [group["row"].iloc[0]], "sums": [group["sums"].sum()]}
        )

    partials = df.mapInPandas(sum_partition, _MATRIX_ROWS_SCHEMA)
    total = np.zeros(shape)
    for row, sums in (
        partials.groupBy("row").applyInPandas(sum_row, _MATRIX_ROWS_SCHEMA).collect()
    ):
        total[row] = sums
    return total
