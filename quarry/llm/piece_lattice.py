"""SentencePiece encoding as a lattice of pieces per distinct word.

Texts are cut into words where no piece can cross. The substrings of all new
words of a batch grow by one character at a time and are joined to the prefixes
of the pieces, so none outlives the longest piece. Those that are pieces are the
edges of the words' lattices, and a fold over the edges picks each word's path:
the model is a byte-pair one, so the best-scored edge over two neighbouring
symbols merges them first. Tasks work on their own texts and shuffle nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.encoders import Memo, PieceEncoder, text_groups

MARK = "▁"
CHARS = 0x110000
GROUP_CHARS = 400_000  # of texts whose words are looked up together
ROUNDS = 256  # so many edges of each word are folded side by side


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


class PieceLattice(PieceEncoder):
    """Encodes words with the pieces and scores of a byte-pair model.

    ``keys`` holds every prefix of a piece as (number of the prefix one character
    shorter, last character), sorted; a prefix's number is its place there plus one.
    ``piece_id`` and ``order`` give the piece that a prefix is, if any, and its rank
    by score. Fails for models whose pieces can cross words or that lack byte pieces.
    """

    def __init__(self, model: bytes):
        super().__init__(model)
        sp = self.model
        self.byte_base = sp.piece_to_id("<0x00>")
        if not self.cuttable or sp.piece_to_id("<0xFF>") != self.byte_base + 255:
            raise ValueError("this model cannot be encoded word by word")
        ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        pieces = {sp.id_to_piece(i): i for i in ids}
        rank = {i: n for n, i in enumerate(sorted(ids, key=lambda i: (-sp.get_score(i), i)))}
        self.longest = max(map(len, pieces))
        # Prefixes are numbered length by length, so that a longer one sorts after its own prefix.
        number, keys = {"": 0}, []
        for size in range(1, self.longest + 1):
            level = {p[:size] for p in pieces if len(p) >= size}
            for key, prefix in sorted((number[p[:-1]] * CHARS + ord(p[-1]), p) for p in level):
                keys.append(key)
                number[prefix] = len(keys)
        self.keys = np.array(keys)
        found = [pieces.get(p, -1) for p in number]
        self.piece_id = np.array(found)
        self.order = np.array([rank.get(i, 0) for i in found], np.min_scalar_type(len(ids)))

    def _grow(self, prefix: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The prefixes one character longer; 0 where no piece begins so."""
        wanted = prefix * CHARS + char
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, at + 1, 0)

    def encode(self, parts: list[str]) -> list[bytes]:
        """The ids of each part as 32-bit integers, ready to be joined."""
        words = [MARK + p.replace(" ", MARK) for p in parts]
        chars = _points("".join(words))
        ends = np.cumsum([len(w) for w in words])
        word_end = np.repeat(ends, np.diff(ends, prepend=0))

        start = np.arange(len(chars))
        prefix = self._grow(np.zeros_like(start), chars)
        ids = self.piece_id[prefix]  # of the symbol that begins at each character
        edges = []
        for size in range(2, self.longest + 1):
            inside = (prefix > 0) & (start + size <= word_end[start])
            start, prefix = start[inside], prefix[inside]
            prefix = self._grow(prefix, chars[start + size - 1])
            whole = self.piece_id[prefix] >= 0
            edges.append((start[whole], np.full(whole.sum(), size), prefix[whole]))
        start, size, prefix = (np.concatenate(x) for x in zip(*edges))
        # Best score first, the leftmost of equal ones; then the n-th edges of all words together.
        edges = np.argsort(self.order[prefix], kind="stable")
        edges = edges[np.argsort(word_end[start[edges]], kind="stable")]
        word = word_end[start[edges]]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        nth = np.arange(len(edges)) - np.repeat(first, np.diff(first, append=len(edges)))
        rounds = np.bincount(nth[nth < ROUNDS])
        edges = edges[np.argsort(np.minimum(nth, ROUNDS).astype(np.uint16), kind="stable")]
        start, stop, found = start[edges], (start + size)[edges], self.piece_id[prefix[edges]]

        # Where the symbol that begins at a character ends; a merged one leads nowhere.
        nowhere = len(chars) + 1
        follows = np.append(np.arange(1, len(chars) + 1), [nowhere, nowhere])
        at = 0
        for count in rounds:
            a, b = start[at:at + count], stop[at:at + count]
            middle = follows[a]
            merges = (middle < b) & (follows[middle] == b)
            a = a[merges]
            follows[a], follows[middle[merges]], ids[a] = b[merges], nowhere, found[at:at + count][merges]
            at += count
        if at < len(start):  # the other edges of very long words, one by one
            follows = follows.tolist()
            for a, b, i in zip(start[at:].tolist(), stop[at:].tolist(), found[at:].tolist()):
                middle = follows[a]
                if middle < b and follows[middle] == b:
                    follows[a], follows[middle], ids[a] = b, nowhere, i
        return self._symbols(chars, np.array(follows[:-2]) < nowhere, ids, ends)

    def _symbols(self, chars: np.ndarray, begins: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Ids per word. Characters that are no piece stand as their UTF-8 bytes."""
        unknown = begins & (ids < 0)
        width = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        count = np.where(unknown, width, begins)
        out = np.repeat(ids, count)
        text = chars[unknown].astype(np.uint32).tobytes().decode("utf-32-le")
        out[np.repeat(unknown, count)] = np.frombuffer(text.encode(), np.uint8).astype(np.int64) + self.byte_base
        stops = (4 * np.cumsum(count)[ends - 1]).tolist()
        flat = out.astype(np.int32).tobytes()
        return [flat[a:b] for a, b in zip([0, *stops], stops)]


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``text`` and the piece ``ids`` of the whole text.

    Equal to the library's encoding without begin or end tokens. A null or empty
    text has no ids. Every row gives one row, also when rows repeat. Other columns
    of ``docs`` are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = Memo(PieceLattice(model), lambda ids: ids, batch_bytes=1 << 17)
        for batch in batches:
            found = []
            for group in text_groups(batch.to_pylist(), GROUP_CHARS):
                values = iter(memo.values_of([t for t in group if t]))
                found += [b"".join(next(values)) if t else b"" for t in group]
            stops = np.cumsum([0, *map(len, found)]) // 4
            ids = np.frombuffer(b"".join(found), np.int32)
            yield pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(ids))

    return docs.select(F.col(id_col), F.col(text_col), F.arrow_udf(encode, "array<int>")(text_col).alias("ids"))


def decode_ids(ids: Column, model_path: str) -> Column:
    """The text of an array of piece ids: the pieces joined, marks as spaces, without the
    space that encoding puts first. Ids that make no valid UTF-8 give U+FFFD there."""
    with open(model_path, "rb") as file:
        sp = sentencepiece.SentencePieceProcessor(model_proto=file.read())

    def text_of(i: int) -> bytes:
        if sp.is_byte(i):
            return bytes([int(sp.id_to_piece(i)[3:-1], 16)])
        return sp.decode([i]).encode() if sp.is_control(i) or sp.is_unknown(i) else (
            sp.id_to_piece(i).replace(MARK, " ").encode())

    texts = [text_of(i) for i in range(sp.get_piece_size())]

    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(texts, pa.binary())
        for batch in batches:
            pieces = pa.ListArray.from_arrays(batch.offsets, table.take(batch.values), mask=batch.is_null())
            yield pc.fill_null(pc.binary_join(pieces, b""), b"")

    joined = F.make_valid_utf8(F.arrow_udf(join, "binary")(ids).cast("string"))
    return F.when(joined.startswith(" "), F.substring(joined, 2, 2**31 - 1)).otherwise(joined)
