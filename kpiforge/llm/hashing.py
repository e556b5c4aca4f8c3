"""Vectorised 64-bit hashes of windows over long sequences: words of a text, runs of words, character n-grams.

The hash of a window is a polynomial in a fixed odd base modulo 2**64, taken from prefix sums, so all windows
of a sequence cost a few array operations whatever their length. ``mix`` scrambles the result.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)
_BYTE_SPACE = np.zeros(256, bool)
_BYTE_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _power_tables(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, at least ``n`` of each; grown by doubling and kept."""
    global _powers
    if _powers.shape[1] < n:
        size = 1 << (n - 1).bit_length()
        rows = np.full((2, size), 1, np.uint64)
        rows[0, 1:], rows[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(rows, axis=1)
    return _powers


class WindowHasher:
    """Hashes of windows ``[start, end)`` over a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        powers, self.inverse = _power_tables(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def windows(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def fixed(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` values, by start; empty if the sequence is shorter."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.inverse[:n] if n > 0 else np.empty(0, np.uint64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of all texts, in order, and the bounds of each text in them."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = np.empty(len(data) + 1, bool)
    space[0], space[1:] = True, _BYTE_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    hashes = mix(WindowHasher(_BYTE_VALUE[data]).windows(start, end))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate([[0], np.searchsorted(start, ends)])
