"""Shared plumbing: reading the corpus tables and adding columns computed from text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each slice.

    A longer single text makes a slice of its own; texts are never cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def add_columns(
    df: DataFrame, column: str, fields: T.StructType, make: Callable[[], Callable[[pa.Array], list[pa.Array]]]
) -> DataFrame:
    """``df`` with ``fields`` computed in Python from the text or binary ``column``.

    ``make`` is called once per task and returns the function that turns a slice of
    the column into one array per field.  Columns of ``df`` that already carry one of
    the new names are replaced.
    """
    base = df.drop(*fields.names)
    schema = T.StructType(base.schema.fields + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for part in text_slices(batches, column):
            yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(column))], names=schema.names)

    return base.mapInArrow(run, schema)


def strings(column: pa.Array) -> list[str]:
    """The column's texts, nulls as empty ones."""
    return [x or "" for x in column.to_pylist()]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of ``counts`` elements for each start, in a row."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column whose values lie one after another in ``data`` (lengths in bytes)."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())]
    )
