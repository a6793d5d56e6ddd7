"""Passages that earlier documents already have, from suffix trees split by prefix.

Suffixes start at anchors (see ``repeats``) and are grouped by the words of the
anchor, their common prefix. A group too large for one task gets the whole window
as its prefix instead. In each group's tree, the nodes deep enough to complete a
window give the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import set_aside
from quarry.llm.intervals import prefix_intervals
from quarry.llm.repeats import Measure, Segment, repeated_spans, without_spans


def windows_seen_before(group: list[Segment], window: int) -> Iterator[tuple[Segment, int, int, int]]:
    """Windows of each segment that occur in a smaller document id, with the least such id."""
    group = sorted(group, key=lambda s: s.units[s.before:])
    for first, last, depth, above in prefix_intervals([s.units[s.before:] for s in group]):
        members = group[first:last + 1]
        if min(s.first for s in members) == max(s.last for s in members):
            continue
        # Windows completed at this node, not above it, start this many words before the anchor.
        for back in range(max(window - depth, 0), window - above):
            least: dict[tuple, int] = {}
            reaching = [s for s in members if 0 <= s.before - back < s.windows]
            lefts = [tuple(s.units[s.before - back:s.before]) for s in reaching]
            for segment, left in zip(reaching, lefts):
                least[left] = min(segment.first, least.get(left, segment.first))
            for segment, left in zip(reaching, lefts):
                if least[left] < segment.last:
                    yield segment, segment.before - back, segment.before - back, least[left]


def joined_runs(runs: Iterator[tuple[Segment, int, int, int]]) -> Iterator[tuple[Segment, int, int, int]]:
    """Neighbouring windows of a segment with the same least id, as one run."""
    ordered = sorted(runs, key=lambda r: (r[0].digest, r[3], r[1]))
    open_run = None
    for segment, lo, hi, least in ordered:
        if open_run and open_run[0] is segment and open_run[3] == least and open_run[2] + 1 == lo:
            open_run = (segment, open_run[1], hi, least)
            continue
        if open_run:
            yield open_run
        open_run = (segment, lo, hi, least)
    if open_run:
        yield open_run


def remove_repeated_passages(docs: DataFrame, words: int = 50, max_group: int = 2000,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept``, ``n_words``, ``n_removed`` and ``n_spans``.

    Every word inside a run of ``words`` words that also starts in a document with
    a smaller id is removed, so the first document keeps it. ``kept`` holds the
    remaining words joined by one space. Words are runs without ASCII white space,
    unchanged. Passages are judged on the input. A null text has no words; a null id
    counts as larger than all others. Columns with the new names are replaced.
    """
    measure = Measure(words=True, window=words, gram=max(words // 4, 1))
    docs, given = set_aside(docs.drop("kept", "n_words", "n_removed", "n_spans"), id_col, text_col)
    spans = repeated_spans(docs, measure, lambda group: joined_runs(windows_seen_before(group, words)), True,
                           max_group, id_col, text_col)
    return (without_spans(docs, spans, measure, id_col, text_col)
            .select(*given, F.col("cut.kept").cast("string").alias("kept"),
                    F.col("cut.n_units").alias("n_words"),
                    F.col("cut.n_removed").alias("n_removed"), F.col("cut.n_spans").alias("n_spans")))
