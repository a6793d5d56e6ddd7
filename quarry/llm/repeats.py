"""Search for strings of a fixed length that occur more than once in a corpus.

A document is a sequence of units (bytes or words). Every window of ``window``
units is assigned to its anchor: the ``gram``-unit string inside it with the
least hash. Equal windows have equal anchors at the same distance, so they meet
when documents are grouped by anchor, and neighbouring windows share an anchor,
so a document is described by one short segment per anchor. Only segments whose
anchor occurs elsewhere have their text fetched and compared.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import CODES, RangeHashes, word_hashes
from quarry.session import fresh_dir

CHUNK = 1 << 20  # units hashed at once
INDEX_BITS = 21
WORD = re.compile(rb"[^\t-\r ]+")


@dataclass(frozen=True)
class Measure:
    """What a window is: its unit, its length and the length of its anchor."""
    words: bool
    window: int
    gram: int

    def codes(self, text: bytes) -> np.ndarray:
        return word_hashes(text) if self.words else CODES[np.frombuffer(text, np.uint8)]


@dataclass
class Segment:
    """A distinct stretch of text around one anchor.

    ``units`` are its bytes or its list of words, ``before`` the units in front of
    the anchor, ``windows`` the number of windows that belong to the anchor,
    ``rows`` how often the stretch occurs and ``first``/``last`` the least and
    greatest document id it occurs in.
    """
    key: int
    digest: int
    before: int
    windows: int
    rows: int
    first: int
    last: int
    units: Sequence


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from minima within blocks of that width."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def segments(codes: np.ndarray, measure: Measure) -> np.ndarray:
    """Rows of (start, windows, before, key, digest), one per anchor of a document."""
    width = measure.window - measure.gram + 1
    low_bits = np.uint64((1 << INDEX_BITS) - 1)
    found = [np.zeros((0, 5), np.int64)]
    for base in range(0, len(codes) - measure.window + 1, CHUNK):
        part = codes[base:base + CHUNK + measure.window - 1]
        hashes = RangeHashes(part)
        at = np.arange(len(part) - measure.gram + 1)
        grams = hashes.of(at, at + measure.gram)
        # The leftmost least gram: hash in the high bits, position in the low ones.
        least = _sliding_minimum((grams & ~low_bits) | at.astype(np.uint64), width) & low_bits
        start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        end = np.r_[start[1:], len(least)]
        anchor = least[start].astype(np.int64)
        digest = hashes.of(start, end - 1 + measure.window)
        found.append(np.stack([start + base, end - start, anchor - start,
                               grams[anchor].view(np.int64), digest.view(np.int64)], 1))
    return np.concatenate(found)


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_row``, a hash that tells rows apart even if ids repeat or are null."""
    return docs.withColumn("_row", F.xxhash64(id_col, text_col))


def _scan(docs: DataFrame, measure: Measure, id_col: str, text_col: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [segments(measure.codes(t or b""), measure) for t in batch.column(2).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            table = np.concatenate([np.zeros((0, 5), np.int64), *found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                 *(pa.array(np.ascontiguousarray(c)) for c in table.T)],
                names=["id", "row", "start", "windows", "before", "key", "digest"])

    # An id that is null or no number counts as larger than all others.
    source = with_row_key(docs, id_col, text_col).select(
        F.coalesce(F.col(id_col).try_cast("bigint"), F.lit(2**63 - 1)).alias("id"),
        F.col("_row").alias("row"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(scan, "id bigint, row bigint, start bigint, windows bigint, "
                                   "before bigint, key bigint, digest bigint")


def _fetch(docs: DataFrame, distinct: DataFrame, measure: Measure, id_col: str, text_col: str) -> DataFrame:
    """``distinct`` segments with their text, cut from one document that holds each."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                units = text.split() if measure.words else text
                for s in wanted:
                    part = units[s["start"]:s["start"] + s["windows"] - 1 + measure.window]
                    rows.append((s["key"], s["digest"], s["before"], s["windows"], s["rows"], s["first"],
                                 s["last"], b" ".join(part) if measure.words else part))
            *numbers, texts = zip(*rows) if rows else [()] * 8
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in numbers), pa.array(texts, pa.binary())],
                names=["key", "digest", "before", "windows", "rows", "first", "last", "text"])

    wanted = (distinct.select(F.col("at.row").alias("_wanted"), F.struct(
        "key", "digest", "rows", "first", "last", "at.start", "at.windows", "at.before").alias("segment"))
        .groupBy("_wanted").agg(F.collect_list("segment").alias("segments")))
    texts = (with_row_key(docs, id_col, text_col).where(F.col(text_col).isNotNull())
             .select("_row", F.col(text_col).cast("binary").alias("text")))
    # Equal rows share a key; each distinct segment must still come back once.
    return (texts.join(wanted, F.col("_row") == F.col("_wanted")).select("text", "segments")
            .mapInArrow(cut, "key bigint, digest bigint, before bigint, windows bigint, rows bigint, "
                             "first bigint, last bigint, text binary"))


def _by_key(batches: Iterator[pa.RecordBatch], words: bool) -> Iterator[list[Segment]]:
    """Groups of segments with one key, from batches sorted by key and digest."""
    group: list[Segment] = []
    for batch in batches:
        for *numbers, text in zip(*(c.to_pylist() for c in batch.columns)):
            if group and numbers[0] != group[0].key:
                yield group
                group = []
            if not group or numbers[1] != group[-1].digest:
                key, digest, before, windows, rows, first, last = numbers
                group.append(Segment(key, digest, before, windows, rows, first, last,
                                     text.split(b" ") if words else text))
    if group:
        yield group


Compare = Callable[[list[Segment]], Iterator[tuple[Segment, int, int, int]]]


def repeated_spans(docs: DataFrame, measure: Measure, compare: Compare, across_ids: bool,
                   max_group: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Windows that occur elsewhere, as ``_row`` and an array ``spans`` of (from, to) units.

    ``compare`` gets all distinct segments of one anchor and yields, for runs of
    repeated windows, (segment, first window, last window, least id that has them).
    With ``across_ids`` a window counts for a document only if a smaller id has it,
    otherwise any second occurrence counts. Anchors with more than ``max_group``
    distinct segments are not gathered: their windows are hashed one by one and
    counted, which combines on every task before the shuffle.
    """
    spark = docs.sparkSession
    found = _scan(docs, measure, id_col, text_col)
    several = F.min("id") < F.max("id") if across_ids else F.count("*") > 1
    folder = fresh_dir(spark, "segments")
    # Stored, so that the join can split an anchor that very many documents share.
    found.groupBy("key").agg(several.alias("several")).where("several").select("key").write.parquet(f"{folder}/keys")
    found.join(spark.read.parquet(f"{folder}/keys"), "key", "left_semi").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    distinct = shared.groupBy("key", "digest").agg(
        F.count("*").alias("rows"), F.min("id").alias("first"), F.max("id").alias("last"),
        F.min(F.struct("row", "start", "windows", "before")).alias("at"))
    _fetch(docs, distinct, measure, id_col, text_col).write.parquet(f"{folder}/distinct")
    texts = spark.read.parquet(f"{folder}/distinct")
    hot = texts.groupBy("key").agg(F.count("*").alias("kinds")).where(F.col("kinds") > max_group).select("key")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _by_key(batches, measure.words):
            runs = [(s.key, s.digest, lo, hi, least) for s, lo, hi, least in compare(group)]
            if runs:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*runs)],
                                                 names=["key", "digest", "lo", "hi", "least"])

    schema = "key bigint, digest bigint, lo bigint, hi bigint, least bigint"
    runs = (texts.join(hot, "key", "left_anti").repartition("key").sortWithinPartitions("key", "digest")
            .mapInArrow(compared, schema))
    runs = runs.unionByName(_hot_windows(texts.join(hot, "key", "left_semi"), measure, across_ids))
    counts = F.col("least") < F.col("id") if across_ids else F.lit(True)
    return (shared.join(runs, ["key", "digest"]).where(counts)
            .groupBy(F.col("row").alias("_found"))
            .agg(F.collect_list(F.struct(
                (F.col("start") + F.col("lo")).alias("a"),
                (F.col("start") + F.col("hi") + measure.window).alias("b"))).alias("spans")))


def _hot_windows(texts: DataFrame, measure: Measure, across_ids: bool) -> DataFrame:
    """The repeated windows of segments whose anchor is too frequent to gather."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = np.arange(row["windows"])
                hashes = RangeHashes(measure.codes(row["text"])).of(at, at + measure.window)
                same = [pa.array(np.full(len(at), row[c])) for c in ("key", "digest", "rows", "first", "last")]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(at), pa.array(hashes.view(np.int64))],
                    names=["key", "digest", "rows", "first", "last", "lo", "hash"])

    each = texts.mapInArrow(windows, "key bigint, digest bigint, rows bigint, first bigint, last bigint, "
                                     "lo bigint, hash bigint").dropDuplicates(["key", "digest", "lo"])
    several = F.min("first") < F.max("last") if across_ids else F.sum("rows") > 1
    again = each.groupBy("hash").agg(several.alias("several"), F.min("first").alias("least")).where("several")
    return each.join(again, "hash").select("key", "digest", "lo", F.col("lo").alias("hi"), "least")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans joined where they overlap or touch, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["a"], s["b"]) for s in spans or ()):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def bytes_of_words(text: bytes, spans: list[dict]) -> list[dict]:
    """Spans of words as spans of bytes, from the first word's start to the last one's end."""
    words = [m.span() for m in WORD.finditer(text)]
    return [{"a": words[s["a"]][0], "b": words[s["b"] - 1][1]} for s in spans]


def whole_characters(text: bytes, spans: list[dict]) -> list[dict]:
    """Spans of bytes, widened to the UTF-8 characters that they touch."""
    wide = []
    for a, b in ((s["a"], s["b"]) for s in spans):
        while a and text[a] & 0xC0 == 0x80:
            a -= 1
        while b < len(text) and text[b] & 0xC0 == 0x80:
            b += 1
        wide.append({"a": a, "b": b})
    return wide


def without_spans(docs: DataFrame, spans: DataFrame, measure: Measure, id_col: str, text_col: str,
                  passages: DataFrame | None = None, characters: bool = False) -> DataFrame:
    """``docs`` with the struct ``cut``: ``kept`` (bytes), ``n_units``, ``n_removed`` and ``n_spans``.

    Words that stay are joined by one space. If the units are bytes, ``passages``
    may hold further spans, counted in words; the white space around them stays.
    With ``characters``, a character goes as a whole if any byte of it does.
    """
    def cut(texts: pa.Array, spans: pa.Array, passages: pa.Array) -> pa.Array:
        rows = []
        for text, found, more in zip(texts.to_pylist(), spans.to_pylist(), passages.to_pylist()):
            units = (text or b"").split() if measure.words else text or b""
            if characters and found:
                found = whole_characters(text, found)
            at, kept, gone = 0, [], merged([*(found or ()), *(bytes_of_words(text, more) if more else ())])
            for a, b in gone:
                kept.append(units[at:a])
                at = b
            kept.append(units[at:])
            left = b" ".join(w for part in kept for w in part) if measure.words else b"".join(kept)
            rows.append((left, len(units), sum(b - a for a, b in gone), len(gone)))
        kept, *numbers = zip(*rows) if rows else [()] * 4
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), *(pa.array(n, pa.int64()) for n in numbers)],
            names=["kept", "n_units", "n_removed", "n_spans"])

    udf = F.arrow_udf(cut, "kept binary, n_units bigint, n_removed bigint, n_spans bigint")
    text: Column = F.col(text_col).cast("binary")
    found = with_row_key(docs, id_col, text_col).join(spans, F.col("_row") == F.col("_found"), "left")
    if passages is None:
        found = found.withColumn("_passages", F.lit(None).cast("array<struct<a: bigint, b: bigint>>"))
    else:
        passages = passages.select(F.col("_found").alias("_holder"), F.col("spans").alias("_passages"))
        found = found.join(passages, F.col("_row") == F.col("_holder"), "left").drop("_holder")
    return (found.withColumn("cut", udf(text, F.col("spans"), F.col("_passages")))
            .drop("_row", "_found", "spans", "_passages"))
