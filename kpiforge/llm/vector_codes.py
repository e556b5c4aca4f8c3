"""Compressing vectors to short codes: each part of a vector is replaced by the nearest entry of that part's codebook.

Finding the nearest entry is shortened by a grid. All points in one coarse cell share the entries that can be nearest to some
point of its box: those whose least distance to the box is no more than the smallest of all entries' greatest distances. This
list is found once per cell and kept; only its entries are compared exactly. All arithmetic is in whole numbers, so codes,
codebooks and errors are the same however the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.common import staged, table
from kpiforge.llm.hashing import mix
from kpiforge.llm.vectors import matrix, summed, whole_vectors

#: Vector components are taken in steps of 1 / STEPS.
STEPS = 4096
#: A task keeps the entries of at most so many cells per part; further cells are worked out when they are met.
MOST_CELLS = 50_000


class Grid:
    """The entries of one codebook that can be nearest to a point, by the coarse cell the point lies in."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # A cell's diagonal is about a quarter of the usual distance between entries.
        apart = np.sqrt(((entries - entries.mean(axis=0)) ** 2).sum(axis=1).mean() * 2)
        self.shift = int(np.log2(max(1.0, apart / 4 / np.sqrt(max(1, entries.shape[1])))))
        self.keys = np.empty(0, np.uint64)
        self.cells = np.empty((0, entries.shape[1]), np.int64)
        self.near = np.empty((0, len(entries)), bool)

    def _near(self, cells: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to a point of each cell."""
        low = (cells << self.shift)[:, None, :]
        below, above = low - self.entries, self.entries - (low + (1 << self.shift) - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.minimum(below, above) ** 2).sum(axis=2)
        return least <= most.min(axis=1)[:, None]

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Which entries to compare with each point."""
        cells = points >> self.shift
        keys = np.zeros(len(cells), np.uint64)
        for column in cells.T:
            keys = mix(keys + column.astype(np.uint64))
        keys, first, of_point = np.unique(keys, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        near, held = np.empty((len(keys), len(self.entries)), bool), cells[first]
        near[known], held[known] = self.near[at[known]], self.cells[at[known]]
        near[~known] = self._near(held[~known])
        if (room := MOST_CELLS - len(self.keys)) > 0 and not known.all():
            new = np.flatnonzero(~known)[:room]
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged)
            self.keys = merged[order]
            self.cells = np.concatenate([self.cells, held[new]])[order]
            self.near = np.concatenate([self.near, near[new]])[order]
        out = near[of_point]
        # Should two cells ever have one hash, the points of the second are compared with every entry.
        out[(held[of_point] != cells).any(axis=1)] = True
        return out

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the entry nearest to each point, the first of equally near ones, and its squared distance."""
        point, entry = np.nonzero(self.candidates(points))
        distance = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.diff(point, prepend=-1))
        least = np.minimum.reduceat(distance, starts)
        best = np.flatnonzero(distance == least[point])
        best = best[np.diff(point[best], prepend=-1) > 0]
        return entry[best], least


def _parts(x: np.ndarray, parts: int) -> np.ndarray:
    """Vectors cut into equal parts, by part."""
    return x.reshape(len(x), parts, -1).swapaxes(0, 1)


def learn_codebooks(rows: DataFrame, width: int, books: np.ndarray, rounds: int) -> np.ndarray:
    """Move every entry of the codebooks to the mean, rounded down, of the parts nearest to it, so many times. Entries that
    no part is nearest to stay. ``books`` holds whole numbers by part, entry and position."""
    parts, entries, size = books.shape
    for _ in range(rounds):

        def start(books=books):
            grids = [Grid(book) for book in books]

            def work(x: np.ndarray) -> np.ndarray:
                out = np.zeros((parts, entries, size + 1), np.int64)
                for total, grid, points in zip(out, grids, _parts(x, parts)):
                    code, _ = grid.nearest(points)
                    for k in range(entries):
                        mine = points[code == k]
                        total[k, 0], total[k, 1:] = len(mine), mine.sum(axis=0)
                return out.reshape(-1, size + 1)

            return work

        total = summed(rows, width, start, size + 1, "long").reshape(parts, entries, size + 1)
        count = total[..., :1]
        books = np.where(count > 0, total[..., 1:] // np.maximum(count, 1), books)
    return books


def encode(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Learn the codebooks of a table of vectors and return the code of each: ``vec_id, label, code, error,
    codebooks_sha256``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; null vectors and those with null or non-finite components are
    left out. The codebooks start as the parts of the vectors with the smallest ids (null last, equal ids by vector); with
    fewer vectors they have fewer entries. ``code`` has two hex digits a part, ``error`` is the squared distance between the
    vector and its entries in steps of 1/4096, and ``codebooks_sha256`` is the hash of all entries as decimal numbers.
    Repeated rows count and are returned each. The length of the vectors must be a multiple of ``parts``.
    """
    rows, width = whole_vectors(vectors, STEPS, keep=["label"])
    label = vectors.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, code string, error long, codebooks_sha256 string"
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    if width % parts:
        raise ValueError(f"vectors of {width} components do not divide into {parts} equal parts")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "entries").limit(entries).select("entries").collect()
    books = _parts(np.frombuffer(b"".join(bytes(r[0]) for r in first), np.int64).reshape(-1, width), parts)
    books = learn_codebooks(rows, width, books, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(book) for book in books]
        for batch in batches:
            if len(batch):
                found = [grid.nearest(points) for grid, points in zip(grids, _parts(matrix(batch.column("entries"), width), parts))]
                codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id"), batch.column("label"), pa.array([code.tobytes().hex() for code in codes]),
                    pa.array(sum(error for _, error in found)), pa.array([digest] * len(batch)),
                ], ["vec_id", "label", "code", "error", "codebooks_sha256"])

    return rows.mapInArrow(assign, schema)


def encoded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every vector, with its error and the error of all vectors of its label."""
    codes = staged(encode(table(spark, tables_dir, "embeddings")), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256"
    )
