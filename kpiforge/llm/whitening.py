"""Whitening vectors by the leading principal axes of all of them.

The axes are found without forming the covariance matrix. A block of directions is multiplied by the covariance in passes
over the table, each task summing ``XᵀXQ`` over its centred rows. A Chebyshev polynomial of the covariance, evaluated by its
recurrence, damps the unwanted part of the spectrum; the block is then made orthonormal and turned to the best axes it
holds. This repeats until the residuals certify the wanted axes. A block that converges slowly is widened, up to the whole
space, in which its axes are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kpiforge.llm.common import table
from kpiforge.llm.vectors import matrix, summed, whole_vectors

#: Vector components are taken in steps of 1 / STEPS and moved by SHIFT.
STEPS, SHIFT = 64, 1_000_000
#: Axes are certified when their residuals are below this share of the largest variance. The same share separates
#: directions with variance from those without.
PRECISION = 1e-12
#: The strongest direction is raised by at most this factor over the unwanted ones at a time, so that rounding errors in it
#: do not drown the weakest wanted direction.
MOST_GAIN = 1e9

Product = Callable[[np.ndarray], np.ndarray]


def _least_variance(multiply: Product, width: int, passes: int = 8) -> float:
    """A lower bound of the spectrum from a few Lanczos steps: the smallest value found less the remaining residual."""
    before, now = np.zeros(width), np.random.default_rng(1).normal(size=width)
    now /= np.linalg.norm(now)
    main, side = [], []
    for _ in range(min(passes, width)):
        rest = multiply(now[:, None])[:, 0]
        main.append(now @ rest)
        rest -= main[-1] * now + (side[-1] * before if side else 0)
        side.append(np.linalg.norm(rest))
        if side[-1] <= PRECISION * max(main):
            break
        before, now = now, rest / side[-1]
    found = np.diag(main) + np.diag(side[: len(main) - 1], 1) + np.diag(side[: len(main) - 1], -1)
    return max(0.0, np.linalg.eigvalsh(found)[0] - side[-1])


def _filtered(multiply: Product, block: np.ndarray, image: np.ndarray, low: float, high: float, top: float, most: int = 10) -> np.ndarray:
    """The Chebyshev polynomial that stays small between ``low`` and ``high``, applied to a block whose ``image`` under the
    covariance is known."""
    middle, half = (high + low) / 2, max((high - low) / 2, PRECISION * top)
    degree = int(np.clip(np.log(MOST_GAIN) / np.arccosh(max(1 + 1e-6, (top - middle) / half)), 1, most))
    before, now = block, (image - middle * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (multiply(now) - middle * now) / half - before
    return now


def leading_axes(multiply: Product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of the matrix that ``multiply`` applies, falling, and their unit eigenvectors as columns."""
    draw = np.random.default_rng(0)
    size = min(width, wanted + max(8, wanted // 2))
    low = _least_variance(multiply, width) if size < width else 0.0
    block, last = np.linalg.qr(draw.normal(size=(width, size)))[0], np.inf
    while True:
        image = multiply(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        error = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        if error <= PRECISION * values[0] or size == width:
            return values[:wanted], block[:, :wanted]
        if error > last / 4:
            size = min(width, 2 * size)
            more = draw.normal(size=(width, size - block.shape[1]))
            block, last = np.linalg.qr(np.hstack([block, more]))[0], np.inf
            continue
        block, last = np.linalg.qr(_filtered(multiply, block, image, min(low, values[-1]), values[-1], values[0]))[0], error


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector along the leading principal axes of all vectors, with variance 1 on each.

    ``vectors`` has ``vec_id`` and ``embedding``; null vectors and those with null or non-finite components are left out.
    Components are taken as whole steps of 1/64. Returns per vector and axis ``vec_id, component`` (from 1, by falling
    variance), ``n`` (the number of vectors), ``deviation`` (the vector's exact squared distance from the mean, times n²;
    null if no long holds it), ``whitened``, ``explained`` (the axis' share of all variance) and ``identity_error`` (by how
    much the covariance of the result differs from the identity, at most). Axes without variance are left out, so equal
    vectors, or a single one, give no rows. Repeated rows count and are returned each.
    """
    rows, width = whole_vectors(vectors, STEPS)
    if not width:
        return vectors.sparkSession.createDataFrame([], RESULT)
    first = summed(rows, width, lambda: lambda x: np.append(len(x), (x + SHIFT).sum(axis=0))[None, :], width + 1, "long")[0]
    n, sums = int(first[0]), first[1:]
    # The difference from the mean is taken before any multiplication, in whole numbers.
    spread = lambda x: n * (x + SHIFT) - sums
    centred = lambda x: spread(x) / n

    def multiply(block: np.ndarray) -> np.ndarray:
        return summed(rows, width, lambda: lambda x: centred(x).T @ (centred(x) @ block), block.shape[1], "double") / n

    total = summed(rows, width, lambda: lambda x: (centred(x) ** 2).sum(axis=0)[None, :], width, "double").sum() / n
    values, axes = leading_axes(multiply, width, min(components, width)) if total else (np.zeros(0), np.zeros((width, 0)))
    found = int((values > PRECISION * total).sum())
    if not found:
        return vectors.sparkSession.createDataFrame([], RESULT)
    values, scaled = values[:found], axes[:, :found] / np.sqrt(values[:found])
    whitened = lambda x: centred(x) @ scaled
    own = summed(rows, width, lambda: lambda x: whitened(x).T @ whitened(x), found, "double") / n
    identity_error = float(np.abs(own - np.eye(found)).max())
    explained = values / total

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("entries"), width)
            far = (spread(x).astype(np.float64) ** 2).sum(axis=1) > 9e18
            deviation = pa.array((spread(x) ** 2).sum(axis=1), mask=far)
            each = np.repeat(np.arange(len(x)), found)
            lines = len(each)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(lines, n)), deviation.take(pa.array(each)), pa.array(whitened(x).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(lines, identity_error)),
            ], [name.split()[0] for name in RESULT.split(", ")])

    return rows.mapInArrow(write, RESULT)


RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors along the 32 leading principal axes of the table."""
    return whiten(table(spark, tables_dir, "embeddings"))
