"""The interval tree of common prefixes over a sorted list of sequences."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def common_prefix(a: Sequence, b: Sequence) -> int:
    """Length of the common prefix of two byte strings or two lists."""
    n = min(len(a), len(b))
    if isinstance(a, bytes):  # the highest differing bit of both as numbers
        differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
        return n - (differ.bit_length() + 7) // 8
    return next((i for i in range(n) if a[i] != b[i]), n)


def prefix_intervals(ordered: list[Sequence]) -> Iterator[tuple[int, int, int, int]]:
    """Nodes of the tree as (first, last, depth, depth of the parent).

    ``ordered`` is sorted. All sequences from ``first`` to ``last`` share their
    first ``depth`` elements and no sequence outside does. Leaves are nodes too;
    a leaf as deep as its parent is left out.
    """
    lcp = [0, *(common_prefix(a, b) for a, b in zip(ordered, ordered[1:])), 0]
    stack: list[tuple[int, int]] = [(0, 0)]  # (first, depth) of the open nodes
    for i, sequence in enumerate(ordered):
        above = max(lcp[i], lcp[i + 1])
        if len(sequence) > above:
            yield i, i, len(sequence), above
        first = i
        while stack[-1][1] > lcp[i + 1]:
            first, depth = stack.pop()
            yield first, i, depth, max(lcp[i + 1], stack[-1][1])
        if stack[-1][1] < lcp[i + 1]:
            stack.append((first, lcp[i + 1]))
