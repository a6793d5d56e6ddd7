"""Vantage-point trees over 64-bit fingerprints compared by Hamming distance.

A node splits fingerprints by their distance to a vantage point. By the triangle
bound, two fingerprints within ``radius`` of each other differ at most by that in
their distances to it. So each fingerprint has one home leaf, and those near a
boundary are also guests of the leaf on its inner side, where they meet the homes.

The fewer bits are looked at, the fewer may differ: of two fingerprints that differ
in ``radius`` bits, one half differs in at most half of them. A forest therefore has
a tree for each half, whose boundaries are narrower. Where a half says too little
to split a node, its tree goes on with all bits.
"""

from __future__ import annotations

import numpy as np

ALL_BITS = 2**64 - 1
HALVES = (2**32 - 1, ALL_BITS ^ (2**32 - 1))
VANTAGE_POINTS = 8  # tried per node


def _best_split(prints: np.ndarray, choices: list[tuple[int, int]]) -> tuple[float, tuple]:
    """The largest child's share of the prints, and the (point, mask, radius, bound) that give it."""
    best = (1.0, ())
    for point in prints[::-(-len(prints) // VANTAGE_POINTS)]:
        for mask, radius in choices:
            near = np.bitwise_count((prints ^ point) & np.uint64(mask))
            upto = np.cumsum(np.bincount(near, minlength=65 + radius)) / len(prints)
            larger = np.maximum(upto[radius:], 1 - upto[:len(upto) - radius])  # by bound; guests count too
            bound = int(np.argmin(larger))
            if larger[bound] < best[0]:
                best = (float(larger[bound]), (point, mask, radius, bound))
    return best


class VantageTree:
    """One tree of a forest, grown over ``sample`` until leaves hold ``leaf_size`` of it."""

    def __init__(self, sample: np.ndarray, leaf_size: int, radius: int, half: int):
        self.leaves = 0
        self.choices = [(half, radius // 2), (ALL_BITS, radius)]
        self.root = self._grow(sample, leaf_size)

    def _grow(self, sample: np.ndarray, leaf_size: int) -> int | tuple:
        share, split = _best_split(sample, self.choices) if len(sample) > leaf_size else (1.0, ())
        if share > 0.9:  # small enough, or too alike to be told apart
            self.leaves += 1
            return self.leaves - 1
        point, mask, _, bound = split
        inner = np.bitwise_count((sample ^ point) & np.uint64(mask)) <= bound
        return (*split, self._grow(sample[inner], leaf_size), self._grow(sample[~inner], leaf_size))

    def places(self, home: np.ndarray, guests: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """The leaves with the homes and guests that fall into each."""
        found, todo = [], [(self.root, home, guests)]
        while todo:
            node, home, guests = todo.pop()
            if not len(home) and not len(guests):
                continue
            if isinstance(node, int):
                found.append((node, home, guests))
                continue
            point, mask, radius, bound, inner, outer = node
            near, far = (np.bitwise_count((p ^ point) & np.uint64(mask)).astype(np.int64) for p in (home, guests))
            crossing = home[(near > bound) & (near <= bound + radius)]
            todo.append((inner, home[near <= bound], np.concatenate([crossing, guests[far <= bound + radius]])))
            todo.append((outer, home[near > bound], guests[far > bound - radius]))
        return found


def forest(sample: np.ndarray, leaf_size: int, radius: int) -> list[VantageTree]:
    """A tree per half of the bits; every pair within ``radius`` meets in a leaf of one of them."""
    return [VantageTree(sample, leaf_size, radius, half) for half in HALVES]


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after giving the places ``a`` and ``b`` of each link one label, the least."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        up = np.arange(len(labels))
        np.minimum.at(up, np.maximum(x, y), np.minimum(x, y))
        while (up[up] != up).any():
            up = up[up]
        labels = up[labels]


def linked(home: np.ndarray, guests: np.ndarray, radius: int, leaf_size: int = 1024,
           block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``radius`` of a home, at most one per fingerprint.

    Each links a fingerprint to the first one of its group, so a group of any size
    gives no more links than it has members. Homes are distinct, and so are guests.
    """
    everyone = np.unique(np.concatenate([home, guests]))
    labels = np.arange(len(everyone))
    for tree in forest(home, leaf_size, radius):
        for _, here, visiting in tree.places(home, guests):
            others = np.concatenate([here, visiting])
            for start in range(0, len(here), block):
                part = here[start:start + block]
                row, column = np.nonzero(np.bitwise_count(part[:, None] ^ others[None, :]) <= radius)
                labels = join_labels(labels, np.searchsorted(everyone, part[row]),
                                     np.searchsorted(everyone, others[column]))
    moved = labels != np.arange(len(everyone))
    return everyone[moved], everyone[labels[moved]]
