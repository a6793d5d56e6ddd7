"""Exact stream deduplication of broker messages with small state.

A message is identified by ``(topic, partition, offset)`` and offsets within a
partition are (nearly) contiguous. Instead of keeping every id seen, each
topic partition keeps the *ranges* of offsets already passed on, so its state
grows with the number of gaps, not with the number of messages. Each
micro-batch drops the rows whose offset lies in a known range (a vectorised
binary search) and merges its own offsets into the ranges.

The work per group is one partition's share of one micro-batch, which the
source's intake cap bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK = 10_000
RANGES_SCHEMA = "ranges ARRAY<STRUCT<lo: BIGINT, hi: BIGINT>>"


def _covered(offsets: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """True where an offset lies in one of the sorted, disjoint ``[lo, hi]`` ranges."""
    if len(lo) == 0:
        return np.zeros(len(offsets), dtype=bool)
    i = np.searchsorted(lo, offsets, side="right") - 1
    return (i >= 0) & (offsets <= hi[np.clip(i, 0, None)])


def merge_ranges(lo: np.ndarray, hi: np.ndarray, offsets: np.ndarray):
    """The sorted, disjoint ranges covering the old ranges and the new offsets;
    adjacent ranges are joined."""
    pts = np.unique(offsets)
    if len(pts):
        breaks = np.flatnonzero(np.diff(pts) != 1)
        starts = np.concatenate(([pts[0]], pts[breaks + 1]))
        ends = np.concatenate((pts[breaks], [pts[-1]]))
        lo, hi = np.concatenate((lo, starts)), np.concatenate((hi, ends))
    if len(lo) == 0:
        return lo, hi
    order = np.argsort(lo, kind="stable")
    lo, hi = lo[order], hi[order]
    out_lo, out_hi = [lo[0]], [hi[0]]
    for a, b in zip(lo[1:], hi[1:]):
        if a <= out_hi[-1] + 1:
            out_hi[-1] = max(out_hi[-1], b)
        else:
            out_lo.append(a)
            out_hi.append(b)
    return np.array(out_lo, dtype=np.int64), np.array(out_hi, dtype=np.int64)


def _dedupe_group(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        ranges = state.get[0]
        lo = np.array([r["lo"] for r in ranges], dtype=np.int64)
        hi = np.array([r["hi"] for r in ranges], dtype=np.int64)
    else:
        lo = hi = np.array([], dtype=np.int64)
    for pdf in batches:
        pdf = pdf.drop_duplicates(subset=["offset"])
        offsets = pdf["offset"].to_numpy(dtype=np.int64)
        fresh = pdf[~_covered(offsets, lo, hi)]
        lo, hi = merge_ranges(lo, hi, fresh["offset"].to_numpy(dtype=np.int64))
        if len(fresh):
            yield fresh
    state.update(([{"lo": int(a), "hi": int(b)} for a, b in zip(lo, hi)],))


def dedupe_offset_ranges(messages: DataFrame) -> DataFrame:
    """Each message of a stream once, per ``(topic, partition)`` offset ranges.

    Every ``BLOCK`` offsets of a partition form a group of their own, so one busy
    partition is spread over many tasks; equal offsets still meet in one group.
    """
    blocks = messages.withColumn("_block", F.floor(F.col("offset") / BLOCK))
    return (blocks.groupBy("topic", "partition", "_block")
            .applyInPandasWithState(_dedupe_group, blocks.schema, RANGES_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout).drop("_block"))
