"""Vectors as whole numbers in tasks: reading them from Arrow batches, and sums over all of them whose size is fixed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.common import staged

#: Entries of larger size would not stay exact when they are squared and summed.
LARGEST_ENTRY = 1 << 28


def _packed(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as a binary value."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.strides[0] if len(rows) else 0)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(rows)])


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The binary values of a column as the rows of a matrix of whole numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, width)


def whole_vectors(vectors: DataFrame, scale: int, keep: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """The vectors with every component ``c`` as ``floor(scale * c)``, written once, and their length (0 if there are none).

    Rows have ``vec_id``, the columns of ``keep`` and ``entries``, 64-bit numbers in one binary value. Vectors that are null
    or hold a null or non-finite component are left out. All others must have one length and components within reach of
    exact arithmetic; anything else is an error."""
    columns = ["vec_id", *keep]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("embedding").is_valid())
            lists = batch.column("embedding")
            if not len(lists):
                continue
            lengths = np.diff(lists.offsets.to_numpy())
            if lengths.min() != lengths.max():
                raise ValueError(f"vectors of {lengths.min()} and of {lengths.max()} components in one table")
            # Null components become NaN.
            values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(lists), -1)
            finite = np.isfinite(values).all(axis=1)
            entries = np.floor(values[finite] * scale)
            if entries.size and np.abs(entries).max() > LARGEST_ENTRY:
                raise ValueError("vector components too large for exact arithmetic")
            kept = batch.filter(pa.array(finite))
            yield pa.RecordBatch.from_arrays([*map(kept.column, columns), _packed(entries.astype(np.int64))], [*columns, "entries"])

    kept = vectors.select(*columns, F.col("embedding").cast("array<double>").alias("embedding"))
    schema = ", ".join(f"`{name}` {kept.schema[name].dataType.simpleString()}" for name in columns)
    rows = staged(kept.mapInArrow(convert, f"{schema}, entries binary"), "whole-vectors")
    least, most = rows.agg(F.min(F.octet_length("entries")), F.max(F.octet_length("entries"))).first()
    if least != most:
        raise ValueError(f"vectors of {least // 8} and of {most // 8} components in one table")
    return rows, (most or 0) // 8


def summed(rows: DataFrame, width: int, start: Callable[[], Callable[[np.ndarray], np.ndarray]], columns: int, kind: str) -> np.ndarray:
    """The sum over all rows of a matrix computed from them, with so many columns of ``long`` or ``double`` values.

    ``start`` is called once per task; what it returns turns a batch of vectors into a matrix whose size does not depend on
    the batch. Each task sends one such matrix, and these are added cell by cell on the cluster."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, total = start(), 0
        for batch in batches:
            if len(batch):
                total = total + work(matrix(batch.column(0), width))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total.tolist())], ["line", "values"])

    parts = rows.select("entries").mapInArrow(add, f"line int, values array<{kind}>")
    cells = parts.select("line", F.posexplode("values").alias("column", "value")).groupBy("line", "column").agg(F.sum("value"))
    return np.array([cell[2] for cell in sorted(cells.collect())], np.int64 if kind == "long" else np.float64).reshape(-1, columns)
