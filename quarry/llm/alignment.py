"""Which tokens of two tokenizers stand for the same stretch of text.

Both token sequences of a text cover the same bytes. Every token points to the
farthest-right token of the other sequence that overlaps it, and pointers are
doubled until each has reached the token that ends its group: the next place where
tokens of both sequences end together. All texts of a chunk are followed at once.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.encoders import Memo, PieceEncoder, load_encoder
from quarry.session import fresh_dir

CHUNK_BYTES = 2 << 20  # texts aligned together; id pairs are counted per chunk before they are shuffled
KNOWN_BYTES = 80_000_000  # of words and their ids that each tokenizer remembers in a task
MEMO_BYTES = 1 << 20  # texts whose new words are encoded together


class Vocabulary:
    """A tokenizer with the bytes of its tokens. It encodes a space and the text."""

    def __init__(self, name: str, model: bytes):
        encoder = load_encoder(name, model, plain=True)
        self.lead = "" if isinstance(encoder, PieceEncoder) else " "  # piece models put the space themselves
        self.memo = Memo(encoder, lambda ids: array("i", ids).tobytes(), limit=KNOWN_BYTES)
        self.tokens = pa.array(encoder.token_bytes(), pa.binary())
        self.width = pc.binary_length(self.tokens).to_numpy().astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        found, group, size = [], [], 0
        for n, text in enumerate(texts, 1):
            group.append(self.lead + text)
            size += len(text)
            if size >= MEMO_BYTES or n == len(texts):
                found += map(b"".join, self.memo.values_of(group))
                group, size = [], 0
        return np.frombuffer(b"".join(found), np.int32).astype(np.int64), np.array([*map(len, found)], np.int64) // 4

    def spells(self, ids: np.ndarray, count: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Whether each text's tokens joined are its bytes."""
        stops = pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(stops, self.tokens.take(pa.array(ids))), b"")
        return pc.equal(joined, texts).to_numpy(zero_copy_only=False)


def common_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of two sequences that cover the same bytes, given where tokens end."""
    to_b, to_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    own = len(a_ends) + np.arange(len(b_ends))
    ends_group = a_ends[to_a] == b_ends
    follows = np.concatenate([len(a_ends) + to_b, np.where(ends_group, own, to_a)])
    while True:
        farther = follows[follows]
        if np.array_equal(farther, follows):
            break
        follows = farther
    group = np.searchsorted(own[ends_group], follows)
    return group[:len(a_ends)], group[len(a_ends):]


@dataclass
class Aligned:
    """The tokens of a chunk: ids, text and group of each, for both tokenizers."""
    ids: list[np.ndarray]
    text: list[np.ndarray]
    group: list[np.ndarray]


def align(texts: list[str | None], vocabularies: list[Vocabulary]) -> Aligned:
    """Align a chunk of texts. Texts that are empty or not spelt exactly by the tokens of both have none."""
    there = [n for n, t in enumerate(texts) if t]
    spelt = pa.array([b" " + texts[n].encode() for n in there], pa.binary())
    encoded = [v.encode([texts[n] for n in there]) for v in vocabularies]
    whole = np.logical_and(*(v.spells(*e, spelt) for v, e in zip(vocabularies, encoded)))
    ids = [i[np.repeat(whole, count)] for i, count in encoded]
    text = [np.repeat(np.array(there, np.int64)[whole], count[whole]) for _, count in encoded]
    ends = [np.cumsum(v.width[i]) for v, i in zip(vocabularies, ids)]
    return Aligned(ids, text, list(common_groups(*ends)))


def group_texts(aligned: Aligned, count: int) -> list[str]:
    """Per text its groups as ``a1,a2|b1;a3|b2,b3``: ids of the one, then of the other tokenizer."""
    place = np.concatenate([2 * aligned.group[0], 2 * aligned.group[1] + 1])
    order = np.argsort(place, kind="stable")
    place, text = place[order], np.concatenate(aligned.text)[order]
    following = np.append(place[1:], -1)
    mark = np.where(following == place, 0, np.where(following >> 1 == place >> 1, 1, 2))
    mark[np.append(text[1:], -1) != text] = 3  # nothing after the last token of a text
    ids = pc.cast(pa.array(np.concatenate(aligned.ids)[order]), pa.string())
    parts = pc.binary_join_element_wise(ids, pa.array([",", "|", ";", ""]).take(pa.array(mark)), "")
    stops = np.searchsorted(text, np.arange(count + 1))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(stops, pa.int32()), parts), "").to_pylist()


def linked_pairs(aligned: Aligned, sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text and pair of ids that share a group: the text, the pair and how many links it has.

    A pair is numbered ``a * sizes[1] + b``. Ids that repeat in a group are multiplied, not paired.
    """
    keys, times = zip(*(np.unique(g * size + i, return_counts=True)
                        for g, i, size in zip(aligned.group, aligned.ids, sizes)))
    (a_group, a), (b_group, b) = (np.divmod(k, size) for k, size in zip(keys, sizes))
    first, last = np.searchsorted(b_group, a_group), np.searchsorted(b_group, a_group, side="right")
    partners = last - first
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners - first, partners)
    text = aligned.text[0][np.searchsorted(aligned.group[0], a_group)][left]
    pair = text * (sizes[0] * sizes[1]) + a[left] * sizes[1] + b[right]
    order = np.argsort(pair)
    pair, links = pair[order], (times[0][left] * times[1][right])[order]
    new = np.flatnonzero(np.diff(pair, prepend=-1))
    text, pair = np.divmod(pair[new], sizes[0] * sizes[1])
    return text, pair, np.add.reduceat(links, new) if len(new) else links


def _file(path: str) -> tuple[str, bytes]:
    with open(path, "rb") as file:
        return os.path.basename(path), file.read()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Rows in groups whose texts (the last column) hold about ``CHUNK_BYTES``, never across batches."""
    for batch in batches:
        texts = batch.columns[-1].to_pylist()
        start = size = 0
        for stop, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= CHUNK_BYTES or stop == len(texts):
                yield batch.slice(start, stop - start), texts[start:stop]
                start, size = stop, 0


def alignment_counts(docs: DataFrame, tokenizer_a: str, tokenizer_b: str,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.

    A space and the text are encoded by both tokenizer files (``.json`` byte-level or
    ``.model``); strings of special tokens are plain text. A link is a token of each
    that share a group. A pair of ids counts once for each row that links it:
    ``count_sum`` adds these counts over the row's links, and ``n_best`` tells how many
    links have the highest count that their first id has with any other.
    ``groups_sha256`` is the digest of the groups as ``group_texts`` writes them.

    A text that is null, empty or not spelt exactly by the tokens of both has zeros and
    an empty digest. Repeated rows count each. Other columns of ``docs`` are ignored.
    """
    files = [_file(tokenizer_a), _file(tokenizer_b)]
    sizes = [len(Vocabulary(*file).tokens) for file in files]
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    columns = ["n_a", "n_b", "n_groups", "n_links"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = [Vocabulary(*file) for file in files]
        for rows, texts in _chunks(batches):
            found, count = align(texts, vocabularies), len(texts)
            text, pair, times = linked_pairs(found, sizes)
            pairs, first, slot, holders = np.unique(pair, return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(first)  # pairs are numbered as they appear, and stored with the text that has them first
            slot = np.argsort(order)[slot]
            starts = np.flatnonzero(np.diff(found.group[0], prepend=-1))
            links = np.concatenate([[0], np.cumsum(times)])
            stops = np.searchsorted(text, np.arange(count + 1))
            new_stops = np.searchsorted(text[first[order]], np.arange(count + 1))
            numbers = [*(np.bincount(t, minlength=count) for t in (*found.text, found.text[0][starts])),
                       np.diff(links[stops])]
            digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in group_texts(found, count)]
            lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values)) for at, values in (
                (stops, slot.astype(np.int32)), (stops, times), (new_stops, pairs[order]), (new_stops, holders[order]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, rows.column(0)[0].as_py())), rows.column(1), *map(pa.array, numbers),
                 pa.array(digests, pa.string()), pa.array(new_stops[:-1]), *lists],
                names=["chunk", "id", *columns, "digest", "new_from", "slot", "times", "pairs", "holders"])

    # Each text has a row of its own: readers hold thousands of rows at once, which whole chunks would make too large.
    folder = fresh_dir(docs.sparkSession, "alignment")
    (docs.select(F.monotonically_increasing_id().alias("chunk"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(scan, f"chunk bigint, id {id_type}, " + "".join(f"{c} bigint, " for c in columns)
                 + "digest string, new_from bigint, slot array<int>, times array<bigint>, "
                   "pairs array<bigint>, holders array<bigint>").write.parquet(f"{folder}/texts"))
    texts = docs.sparkSession.read.parquet(f"{folder}/texts")

    held = (texts.select("chunk", "new_from", F.posexplode(F.arrays_zip("pairs", "holders")).alias("nth", "pair"))
            .select("chunk", (F.col("new_from") + F.col("nth")).alias("at"), "pair.pairs", "pair.holders"))
    counts = held.groupBy("pairs").agg(F.sum("holders").alias("n")).withColumn("a", F.expr(f"pairs div {sizes[1]}"))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))  # no more rows than the first vocabulary has ids
    (counts.join(F.broadcast(highest), "a").select("pairs", "n", (F.col("n") == F.col("highest")).alias("best"))
     .write.parquet(f"{folder}/pairs"))
    counted = held.join(docs.sparkSession.read.parquet(f"{folder}/pairs"), "pairs").select(
        F.col("chunk").alias("of"), "at", "n", "best")

    def finish(rows: pa.Table, counted: pa.Table) -> pa.Table:
        """The rows of a chunk with the counts of its pairs summed over their links."""
        slot, times = (pc.list_flatten(rows[c]).to_numpy() for c in ("slot", "times"))
        at = counted["at"].to_numpy()
        n, best = np.zeros((2, len(at)), np.int64)
        n[at], best[at] = counted["n"].to_numpy(), counted["best"].to_numpy()
        stops = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["slot"]).to_numpy())])
        sums = [np.diff(np.concatenate([[0], np.cumsum(times * x[slot])])[stops]) for x in (best, n)]
        return pa.table([rows["id"], *(rows[c] for c in columns), *map(pa.array, sums), rows["digest"]],
                        names=["id", *columns, "n_best", "count_sum", "groups_sha256"])

    return (texts.drop("new_from", "pairs", "holders").groupBy("chunk").cogroup(counted.groupBy("of")).applyInArrow(
        finish, f"id {id_type}, " + "".join(f"{c} bigint, " for c in [*columns, "n_best", "count_sum"])
        + "groups_sha256 string").withColumnRenamed("id", id_col))


def aligned_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id and ``groups``, as text of the form ``a1,a2|b1;a3|b2,b3``.

    Texts and tokenizers are taken as in ``alignment_counts``; texts without tokens have an empty text.
    """
    files = [_file(tokenizer_a), _file(tokenizer_b)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = [Vocabulary(*file) for file in files]
        for rows, texts in _chunks(batches):
            groups = pa.array(group_texts(align(texts, vocabularies), len(texts)), pa.string())
            yield pa.RecordBatch.from_arrays([rows.column(0), groups], names=[id_col, "groups"])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {id_type}, groups string")
