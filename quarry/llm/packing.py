"""Packing of tokenized documents into sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. The histogram of piece
lengths decides how often each combination of a few lengths is used: repeat
counts come from non-negative least squares, are rounded down, and what is left
is packed greedily. Only the histogram and the plan, both bounded by the
sequence length, pass through the driver.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.encoders import IdEncoder, load_encoder, text_groups
from quarry.session import fresh_dir

Combination = tuple[int, ...]
GROUP_CHARS = 1_000_000  # of texts that are encoded together
PIECE = ["id", "start", "length", "ids_crc32", "doc_tokens", "ids"]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``window`` token ids: ``id``, ``start``, ``length``,
    ``ids_crc32`` (little-endian unsigned 32-bit ids), ``doc_tokens`` and, if wanted, ``ids``.

    A document is its ids followed by ``end_id``; a null text is empty.
    """
    with open(tokenizer, "rb") as file:
        name, model = os.path.basename(tokenizer), file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = IdEncoder(load_encoder(name, model))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            first = 0
            for group in text_groups(batch.column(1).to_pylist(), GROUP_CHARS):
                rows, parts = [], []
                for row, ids in enumerate(encoder.encode([t or "" for t in group]), first):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        part = ids[4 * start:4 * (start + window)]
                        rows.append((row, start, len(part) // 4, zlib.crc32(part), total))
                        if with_ids:
                            parts.append(part)
                first += len(group)
                row, *rest = zip(*rows)
                columns = [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(c, pa.int64()) for c in rest)]
                if with_ids:
                    stops = pa.array(np.cumsum([0, *rest[1]]), pa.int32())
                    columns.append(pa.ListArray.from_arrays(stops, pa.array(np.frombuffer(b"".join(parts), np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=PIECE[:len(columns)])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        cut, f"id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
        + ", ids array<int>" * with_ids)


def _combinations(counts: np.ndarray, window: int, common: int = 48) -> np.ndarray:
    """Pairs and triples of present lengths that fill at least 98% of a window.

    Each row ends with the longest present length that still fits. Triples start
    from the commonest lengths; zeros fill the third place of pairs.
    """
    present = np.flatnonzero(counts[:window])
    fitting = np.zeros(window + 1, np.int64)  # the longest present length up to each size
    fitting[present] = present
    fitting = np.maximum.accumulate(fitting)
    pairs = np.stack([present, fitting[window - present], 0 * present], 1)
    often = present[np.argsort(-counts[present], kind="stable")[:common]]
    first, second = (x.ravel() for x in np.meshgrid(often, present))
    fits = first + second < window
    first, second = first[fits], second[fits]
    found = np.concatenate([pairs, np.stack([first, second, fitting[window - first - second]], 1)])
    found = np.unique(-np.sort(-found, axis=1), axis=0)
    return found[found.sum(1) >= 0.98 * window]


def _repeat_counts(combos: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeats whose lengths come closest to ``counts`` in least squares
    (accelerated projected gradient)."""
    use = (combos > 0).astype(float)

    def lengths(x: np.ndarray) -> np.ndarray:
        return np.bincount(combos.ravel(), (use * x[:, None]).ravel(), len(counts))

    def gradient(y: np.ndarray) -> np.ndarray:
        return (y[combos] * use).sum(1)

    v = np.ones(len(combos))
    for _ in range(20):  # power iteration for the largest step that converges
        v = gradient(lengths(v))
        norm = np.linalg.norm(v)
        v /= norm
    x = z = np.zeros(len(combos))
    t = 1.0
    for _ in range(steps):
        nxt = np.maximum(z - gradient(lengths(z) - counts) / norm, 0)
        t2 = (1 + (1 + 4 * t * t) ** 0.5) / 2
        z, x, t = nxt + (t - 1) / t2 * (nxt - x), nxt, t2
    return x


def packing_plan(histogram: dict[int, int], window: int) -> list[tuple[Combination, int]]:
    """Combinations of piece lengths, each with its number of sequences.

    Together they use every piece of ``histogram`` (length to count) exactly once.
    """
    left = np.zeros(window + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan: list[tuple[Combination, int]] = []

    def take(combo: Combination, at_most: int | None = None) -> None:
        need = Counter(combo)
        times = min(int(left[n]) // m for n, m in need.items())
        times = times if at_most is None else min(times, at_most)
        if times > 0:
            for n, m in need.items():
                left[n] -= times * m
            plan.append((combo, times))

    if left[window]:
        take((window,))
    combos = _combinations(left, window)
    if len(combos):
        repeats = np.floor(_repeat_counts(combos, left.astype(float)) + 1e-6).astype(int)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 1:
                break
            take(tuple(int(n) for n in combos[i] if n), int(repeats[i]))
    sizes = [int(n) for n in np.flatnonzero(left)]
    while sizes:  # the longest piece left, then always the longest that still fits
        combo: list[int] = []
        room, top = window, len(sizes)
        while (top := bisect_right(sizes, room, hi=top)) > 0:
            size = sizes[top - 1]
            again = min(room // size, int(left[size]))
            combo += [size] * again
            room -= size * again
            top -= 1
        take(tuple(combo))
        sizes = [n for n in sizes if left[n]]
    return plan


def _slots(plan: list[tuple[Combination, int]]) -> np.ndarray:
    """Per piece length, which of its pieces go where: rows of
    (length, first rank, first sequence, offset, pieces per sequence)."""
    rows, used, sequence = [], Counter(), 0
    for combo, times in plan:
        offset = 0
        for length, per in sorted(Counter(combo).items(), reverse=True):
            rows.append((length, used[length], sequence, offset, per))
            used[length] += per * times
            offset += per * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048,
                   block_rows: int = 10_000, id_col: str = "doc_id", text_col: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """Place every token id of ``docs`` in sequences of at most ``window`` ids.

    Returns one row per piece: the document's id, ``start``, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``, with ``with_ids``
    also the piece's ``ids`` themselves. Offsets in a sequence leave no gap. Each row of ``docs`` is a document of its own, also when
    ids repeat or are null; a null or empty text is just ``end_id``.
    """
    folder = f"{fresh_dir(docs.sparkSession, 'pieces')}/pieces"
    token_pieces(docs, tokenizer, end_id, window, id_col, text_col, with_ids).write.parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder)
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(packing_plan(histogram, window))
    blocks = 1 + sum(histogram.values()) // block_rows

    # Pieces of one length are numbered in blocks, so a frequent length is spread over tasks.
    placed = pieces.withColumn("block", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(blocks)))
    sizes = placed.groupBy("length", "block").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("length", "block").orderBy("id", "start", "ids_crc32")
    ranked = (placed.withColumn("nth", F.row_number().over(inside) - 1).join(firsts, ["length", "block"])
              .select("id", "start", "length", "ids_crc32", "doc_tokens",
                      (F.col("first") + F.col("nth")).alias("rank"), *["ids"] * with_ids))

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        slot = slots[np.searchsorted(slots[:, 0] << 48 | slots[:, 1], length << 48 | rank, side="right") - 1]
        nth = rank - slot[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(slot[:, 2] + nth // slot[:, 4]), pa.array(slot[:, 3] + nth % slot[:, 4] * length)],
            names=["sequence_id", "offset"])

    # Only two numbers of each piece go through Python.
    spot = F.arrow_udf(place, "sequence_id bigint, offset bigint")("length", "rank")
    return (ranked.withColumn("spot", spot)
            .select(F.col("id").alias(id_col), *PIECE[1:5], "spot.sequence_id", "spot.offset", *["ids"] * with_ids))
