"""Running vectorised code over a text column, a few megabytes of whole texts at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lexitally.llm.arrays import slice_by_size
from lexitally.session import add_package_to_worker_path

Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]

# Working arrays take some tens of times the space of the text that they describe.
SLICE_BYTES = 2 << 20

# Counting each row as this much text more also bounds the number of rows in a slice.
_ROW_OVERHEAD_BYTES = 256


def text_or_empty(column: str) -> Column:
    """The text as valid UTF-8, with null read as the empty text."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def _slice_texts(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return slice_by_size(sizes + _ROW_OVERHEAD_BYTES, slice_bytes)


def slice_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of bounded size by their ``text`` column. No text is ever cut."""
    for batch in batches:
        place = batch.schema.get_field_index("text")
        for part in _slice_texts(batch["text"], slice_bytes):
            yield batch[part].set_column(
                place, "text", batch["text"][part].cast(pa.string())
            )


def _to_struct_array(columns: Columns, kind: pa.StructType) -> pa.StructArray:
    def typed(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        return pa.array(values, field.type)

    return pa.StructArray.from_arrays(
        [typed(field) for field in kind], fields=list(kind)
    )


def make_temp_column_name() -> str:
    """A name for a helper column that no input has."""
    return f"helper_{uuid.uuid4().int}"


def expand_struct(rows: DataFrame, struct: Column, names: Iterable[str]) -> DataFrame:
    """Add the fields of ``struct`` as columns, in place of any columns of the same names."""
    held = make_temp_column_name()
    fields = {name: col(held)[name] for name in names}
    return rows.withColumn(held, struct).withColumns(fields).drop(held)


def annotate(
    rows: DataFrame,
    measure: Callable[..., Columns],
    schema: str,
    text_column: str,
    *more: Column,
) -> DataFrame:
    """Add the columns of ``schema``, which ``measure`` computes from a slice of texts.

    Only the text and the ``more`` columns, which become further arguments, leave the JVM.
    """
    add_package_to_worker_path(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    kind = to_arrow_type(fields)

    def measure_texts(*columns: pa.Array) -> pa.Array:
        texts, *others = columns
        parts = [
            _to_struct_array(
                measure(texts[part].cast(pa.string()), *(x[part] for x in others)), kind
            )
            for part in _slice_texts(texts, SLICE_BYTES)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    # The flag only keeps the optimizer from running the function a second time inside a filter.
    function = arrow_udf(measure_texts, fields).asNondeterministic()
    return expand_struct(
        rows, function(text_or_empty(text_column), *more), fields.names
    )


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Turn each partition's batches into any number of rows, which ``work`` yields by column."""
    add_package_to_worker_path(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    large = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    kind = to_arrow_type(fields, prefers_large_types=large)

    def run(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.RecordBatch.from_struct_array(_to_struct_array(columns, kind))
        # The worker lives on, and would otherwise keep this memory while the JVM needs it.
        pa.default_memory_pool().release_unused()

    run.__name__ = getattr(work, "func", work).__name__
    return rows.mapInArrow(run, fields)
