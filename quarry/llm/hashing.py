"""Vectorised hashes of words and of ranges of a sequence.

A range hash is a polynomial over 64-bit arithmetic, read from prefix sums, so
the hash of any range costs the same. ``mix`` spreads its bits afterwards.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)  # one random code per byte
SEPARATOR = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)  # A-Z only; other bytes stay


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            steps = np.full((2, size), BASE, np.uint64)
            steps[1] = pow(BASE, -1, 2**64)
            steps[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(steps, axis=1)
        return self.up, self.down


POWERS = _Powers()


class RangeHashes:
    """Hashes of ranges of one sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        up, self.down = POWERS.upto(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """One hash per word; words are runs without ASCII white space.

    With ``lower`` the letters A-Z count as a-z.
    """
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~SEPARATOR[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, np.uint64)
    return RangeHashes(CODES[LOWER[data] if lower else data]).of(start, end) ^ (end - start).astype(np.uint64)
