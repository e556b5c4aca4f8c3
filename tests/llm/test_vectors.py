"""Whitening and compression of vectors against plain computations over all rows."""

import hashlib

import numpy as np
import pytest

from kpiforge.llm.vector_codes import Grid, encode
from kpiforge.llm.whitening import leading_axes, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, entries string, n long, code string"
ODD = [None, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[0.0] * 15]]


@pytest.fixture
def vectors_of(spark):
    def build(ids, vectors):
        rows = [(i, None if v is None else [None if c is None else float(c) for c in v], None if i is None else i % 3, "e", 1, "c")
                for i, v in zip(ids, vectors)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


def drawn(n, width=16, seed=1):
    draw = np.random.default_rng(seed)
    out = (draw.normal(size=(n, width)) @ draw.normal(size=(width, width))).astype(np.float32).astype(float)
    out[: n // 3] = out[0]
    return out


def test_whitened_vectors_equal_a_plain_decomposition(vectors_of):
    vectors = drawn(900, 40)
    rows = whiten(vectors_of([None, *range(1, 900), 7, 8], [*vectors, [None] * 40, None]), components=5).collect()
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    wanted = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = sorted(rows, key=lambda r: (r["vec_id"] or 0, r["component"]))
    got = np.array([r["whitened"] for r in found]).reshape(n, 5)
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-9)
    assert [r["deviation"] for r in found[::5]] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose([r["explained"] for r in found[:5]], values[::-1][:5] / values.sum(), rtol=1e-9)
    assert {r["n"] for r in found} == {n} and found[0]["identity_error"] < 1e-9


def test_whitening_without_variance_or_rows(vectors_of):
    assert whiten(vectors_of([], [])).count() == 0
    assert whiten(vectors_of(range(4), ODD)).count() == 0
    assert whiten(vectors_of(range(5), [[1, 2]] * 5)).count() == 0
    # One direction has variance, the other none.
    assert whiten(vectors_of([1, 1], [[1, 2], [3, 2]])).count() == 2


@pytest.mark.parametrize("values", [
    np.linspace(60, 50, 60), np.r_[1e8, np.linspace(3, 2, 59)], np.ones(60), np.r_[np.ones(30), np.zeros(30)], 2.0 ** -np.arange(60),
])
def test_axes_for_flat_steep_and_equal_spectra(values):
    """Certified axes whatever the spectrum: nearly flat, dominated by one direction, repeated or falling fast."""
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(60, 60)))[0]
    whole = turn * values @ turn.T
    found, axes = leading_axes(lambda block: whole @ block, 60, 8)
    assert np.allclose(found, values[:8], rtol=1e-9, atol=1e-9 * values[0])
    assert np.allclose(axes.T @ axes, np.eye(8), atol=1e-9)
    assert np.abs(whole @ axes - axes * found).max() <= 1e-10 * values[0]


def plain_codes(x, parts, entries, rounds):
    cut = x.reshape(len(x), parts, -1)
    books = cut[:entries].copy()
    nearest = lambda: np.stack([((cut[:, p, None] - books[None, :, p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(parts)], axis=1)
    for _ in range(rounds):
        code = nearest()
        for p in range(parts):
            for k in range(len(books)):
                if (mine := cut[code[:, p] == k, p]).size:
                    books[k, p] = mine.sum(axis=0) // len(mine)
    code = nearest()
    error = sum(((cut[:, p] - books[code[:, p], p]) ** 2).sum(axis=1) for p in range(parts))
    digest = hashlib.sha256(",".join(map(str, books.swapaxes(0, 1).ravel())).encode()).hexdigest()
    return [bytes(c).hex() for c in code.astype(np.uint8)], error.tolist(), digest


@pytest.mark.parametrize("n", [3, 900])
def test_codes_equal_a_plain_computation(vectors_of, n):
    """With fewer vectors than entries, and with a third of all vectors equal."""
    vectors = drawn(n)
    order = np.random.default_rng(3).permutation(n).tolist()
    rows = encode(vectors_of([*order, *[-1] * 4], [*vectors[order], *ODD])).orderBy("vec_id").collect()
    codes, errors, digest = plain_codes(np.floor(4096 * vectors).astype(np.int64), 8, 16, 6)
    assert [r["code"] for r in rows] == codes and [r["error"] for r in rows] == errors
    assert {r["codebooks_sha256"] for r in rows} == {digest}


def test_codes_without_rows(vectors_of):
    assert encode(vectors_of([], [])).count() == 0


def test_grid_keeps_every_nearest_entry():
    """Small cells leave few entries to compare, yet the first of the nearest ones is always among them."""
    draw = np.random.default_rng(4)
    entries, points = draw.integers(-900, 900, (16, 3)), draw.integers(-1200, 1200, (5000, 3))
    entries[5] = entries[2]
    grid = Grid(entries)
    distance = ((points[:, None] - entries) ** 2).sum(axis=2)
    for part in np.array_split(np.arange(5000), 5):
        code, least = grid.nearest(points[part])
        assert (code == distance[part].argmin(axis=1)).all() and (least == distance[part].min(axis=1)).all()
    assert grid.candidates(points).sum(axis=1).mean() < 5
