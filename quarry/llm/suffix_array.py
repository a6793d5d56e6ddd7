"""Repeated strings of bytes or words from suffix arrays with common-prefix intervals.

Around each anchor (see ``repeats``) the suffixes that start at it are sorted
and a stack scan over their common prefixes gives the interval tree. Inside an
interval the occurrences are compared by what stands before them: where that
differs the repeat is maximal, where it agrees the repeat extends to the left.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import set_aside
from quarry.llm.intervals import common_prefix, prefix_intervals
from quarry.llm.repeats import Measure, Segment, repeated_spans, without_spans


def left_extensions(lefts: list[Sequence], rows: list[int]) -> list[int]:
    """For each occurrence, how much of its (reversed) left context another one shares."""
    order = sorted(range(len(lefts)), key=lefts.__getitem__)
    best = [len(left) if n > 1 else -1 for left, n in zip(lefts, rows)]
    for a, b in zip(order, order[1:]):
        shared = common_prefix(lefts[a], lefts[b])
        best[a], best[b] = max(best[a], shared), max(best[b], shared)
    return best


def repeated_windows(group: list[Segment], window: int) -> Iterator[tuple[Segment, int, int, int]]:
    """Runs of windows of each segment that occur more than once in the group."""
    group = sorted(group, key=lambda s: s.units[s.before:])
    for first, last, depth, above in prefix_intervals([s.units[s.before:] for s in group]):
        # Windows that reach this depth but not the parent's start `low` to `high` before the anchor.
        low, high = max(window - depth, 0), window - above - 1
        members = [s for s in group[first:last + 1] if s.before >= low]
        if low > high or not members or (len(members) == 1 and members[0].rows == 1):
            continue
        extensions = left_extensions([s.units[:s.before][::-1] for s in members], [s.rows for s in members])
        for segment, extension in zip(members, extensions):
            top = min(extension, high, segment.before)
            if top >= low:
                yield segment, segment.before - top, min(segment.before - low, segment.windows - 1), segment.first


def covered_runs(runs: Iterator[tuple[Segment, int, int, int]]) -> Iterator[tuple[Segment, int, int, int]]:
    """The same windows as few runs per segment. One number per segment holds a bit for
    each of its windows, so a large group takes no more memory than its segments."""
    covered: dict[int, tuple[Segment, int]] = {}
    for segment, low, high, _ in runs:
        _, bits = covered.get(id(segment), (segment, 0))
        covered[id(segment)] = segment, bits | ((1 << (high - low + 1)) - 1) << low
    for segment, bits in covered.values():
        low = 0
        while bits:
            skipped = (bits & -bits).bit_length() - 1
            bits >>= skipped
            length = (~bits & (bits + 1)).bit_length() - 1
            yield segment, low + skipped, low + skipped + length - 1, segment.first
            bits >>= length
            low += skipped + length


def remove_repeated_bytes(docs: DataFrame, length: int = 400, max_group: int = 50_000,
                          id_col: str = "doc_id", text_col: str = "text",
                          words: int | None = None, characters: bool = False) -> DataFrame:
    """``docs`` with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte inside a string of ``length`` bytes that also starts elsewhere, in
    the same or another document, is removed; all occurrences go, and overlapping
    ones count. ``kept`` holds the remaining bytes, which may begin or end inside a
    character. Strings are judged on the input. A null text is empty; rows that
    repeat are copies of each other. Columns with the new names are replaced.

    With ``words``, runs of that many words that also start elsewhere go too,
    however few bytes they take. With ``characters``, a character of which a byte
    is removed goes as a whole, so ``kept`` is text again.
    """
    measure = Measure(words=False, window=length, gram=length // 4)
    docs, given = set_aside(docs.drop("kept", "n_bytes", "n_removed", "n_spans"), id_col, text_col)
    spans = repeated_spans(docs, measure, lambda group: covered_runs(repeated_windows(group, length)), False,
                           max_group, id_col, text_col)
    passages = None
    if words:
        passages = repeated_spans(docs, Measure(words=True, window=words, gram=max(words // 4, 1)),
                                  lambda group: covered_runs(repeated_windows(group, words)), False,
                                  max_group, id_col, text_col)
    return (without_spans(docs, spans, measure, id_col, text_col, passages, characters)
            .select(*given, F.col("cut.kept").alias("kept"), F.col("cut.n_units").alias("n_bytes"),
                    F.col("cut.n_removed").alias("n_removed"), F.col("cut.n_spans").alias("n_spans")))
