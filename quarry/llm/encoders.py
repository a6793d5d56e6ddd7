"""Tokenizers that encode each distinct word once, or whole texts in one go.

Both encoders cut a text where no token can cross, so the tokens of the parts
are the tokens of the whole, and remember the parts they have seen.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

MAX_MEMO = 48_000_000  # bytes of distinct parts and their values remembered per worker, about
ENTRY_BYTES = 200  # what a remembered part takes besides its characters and value
BARE = "\ud800"  # marks a part at the start of a text; never part of valid text

# How byte-level tokenizers split a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Short texts of long-standing characters, which every version of Unicode classes alike:
# Latin, Cyrillic letters, kana, CJK ideographs and Hangul.
COMMON_TEXT = re.compile("[\x00-\u0220\u0410-\u044f\u3041-\u3094\u30a1-\u30fe\u4e00-\u9fa5\uac00-\ud7a3]{1,1000}")
# Texts of any length of these characters, without long runs of visible characters or of spaces.
_SPACE = "[\t-\r \x85\xa0]"
_VISIBLE = ("[\x00-\x08\x0e-\x1f!-\x84\x86-\x9f\xa1-\u0220\u0410-\u044f\u3041-\u3094\u30a1-\u30fe"
            "\u4e00-\u9fa5\uac00-\ud7a3]")
COMMON_WORDS = re.compile(f"{_SPACE}{{0,1000}}+(?:{_VISIBLE}{{1,1000}}+{_SPACE}{{1,1000}}+)*+{_VISIBLE}{{0,1000}}+")


# Printable Latin-1 bytes stand for themselves in byte-level vocabularies, the others for characters from U+0100 on.
_SHOWN = [b for b in range(256) if chr(b).isprintable() and b != 32]
BYTE_OF = ({chr(b): b for b in _SHOWN}
           | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _SHOWN)})


def byte_pair_encoder(plan: dict) -> tuple[tiktoken.Encoding, list[int]] | None:
    """A faster encoder with the merges of a byte-level BPE tokenizer, and the ids of
    its ranks; None if the model has any rule beyond merges.

    Ranks follow the order of the merges. Every merge must make a new token, so that a
    token's rank says which merge it stands for.
    """
    model = plan["model"]
    extras = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if model.get("type") != "BPE" or any(model.get(x) for x in extras):
        return None
    merges = ("".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
    tokens = [*BYTE_OF, *merges]
    if len(set(tokens)) < len(tokens) or not all(t in model["vocab"] for t in tokens):
        return None
    ranks = {bytes(BYTE_OF[c] for c in t): i for i, t in enumerate(tokens)}
    return (tiktoken.Encoding("merges", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}),
            [model["vocab"][t] for t in tokens])


class PieceEncoder:
    """A SentencePiece model. If no piece has a word mark after another character,
    texts are cut before each space that follows a character other than a space."""

    cut = re.compile(r"(?s)(?<=[^ ▁]) (?=.)")
    odd_spaces = re.compile(r"  |^ | $|▁")

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        plain = self.model.encode(" a  b ") == self.model.encode(" a") + self.model.encode(" b ")
        self.cuttable = plain and not any(re.search("[^▁]▁", p) for p in pieces)

    def parts(self, text: str) -> list[str]:
        if not self.cuttable:
            return [text]
        return self.cut.split(text) if self.odd_spaces.search(text) else text.split(" ")

    def encode(self, parts: list[str]) -> list[list[int]]:
        return self.model.encode(parts, num_threads=1)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for; word marks are spaces."""
        sp = self.model
        pieces = map(sp.id_to_piece, range(sp.get_piece_size()))
        return [bytes([int(p[3:-1], 16)]) if sp.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(pieces)]


class ByteLevelEncoder:
    """A tokenizer of the ``tokenizers`` library. If it splits words at the byte level,
    texts are cut before each space that a visible character follows. With ``plain``,
    the strings of special tokens in a text are text like any other."""

    cut = re.compile(r" (?=\S)")
    odd_spaces = re.compile(r" (?:\s|$)")

    def __init__(self, model: bytes, plain: bool = False):
        self.source, self.plain = model, plain
        plan = json.loads(model)
        first = plan.get("pre_tokenizer") or {}
        self.cuttable = (first.get("type") == "ByteLevel" and first.get("use_regex", True)
                         and not first.get("add_prefix_space") and not plan.get("normalizer"))
        added = [re.escape(t["content"]) for t in plan.get("added_tokens", []) if not (plain and t["special"])]
        self.special = re.compile("|".join(added) or r"(?!)")
        self.fast = byte_pair_encoder(plan) if self.cuttable else None

    @cached_property
    def model(self) -> Tokenizer:
        """The library's tokenizer, loaded once a text needs it."""
        model = Tokenizer.from_buffer(self.source)
        model.no_padding()
        model.no_truncation()
        model.encode_special_tokens = self.plain
        return model

    def parts(self, text: str) -> list[str]:
        if not self.cuttable or self.special.search(text):
            return [BARE + text]
        parts = self.cut.split(text) if self.odd_spaces.search(text) else text.split(" ")
        parts[0] = BARE + parts[0]
        return parts

    def encode(self, parts: list[str]) -> list[list[int]]:
        texts = [p[1:] if p[:1] == BARE else " " + p for p in parts]
        found = [self._fast_ids(t) for t in texts]
        rest = [i for i, ids in enumerate(found) if ids is None]
        if rest:
            encoded = self.model.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)
            for i, e in zip(rest, encoded):
                found[i] = e.ids
        return found

    @cached_property
    def id_of_rank(self) -> np.ndarray:
        return np.array(self.fast[1], "<u4")

    def whole_ids(self, text: str) -> np.ndarray | None:
        """The ids of a text in one go; None if it has to be encoded in parts."""
        if not self.fast or not COMMON_WORDS.fullmatch(text) or self.special.search(text):
            return None
        return self.id_of_rank[self.fast[0].encode_to_numpy(text, disallowed_special=())]

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for; ids without a token have none."""
        tokens = (self.model.id_to_token(i) or "" for i in range(self.model.get_vocab_size()))
        return [bytes(BYTE_OF[c] for c in t) if all(c in BYTE_OF for c in t) else t.encode() for t in tokens]

    def _fast_ids(self, text: str) -> list[int] | None:
        if not self.fast or not COMMON_TEXT.fullmatch(text) or self.special.search(text):
            return None
        merges, ids = self.fast
        return [ids[rank] for rank in merges.encode_ordinary(text)]


def load_encoder(name: str, model: bytes, plain: bool = False) -> PieceEncoder | ByteLevelEncoder:
    """The encoder for the content of a ``.model`` or ``.json`` tokenizer file. With
    ``plain`` no string in a text counts as a special token."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
    return PieceEncoder(model) if name.endswith(".model") else ByteLevelEncoder(model, plain)


class Memo:
    """Maps texts to one value per part, encoding only the parts not seen before."""

    def __init__(self, encoder: PieceEncoder | ByteLevelEncoder, value: Callable[[list[int]], object],
                 batch_bytes: int = 1 << 20, limit: int = MAX_MEMO):
        self.encoder, self.value, self.batch_bytes = encoder, value, batch_bytes
        self.seen: dict[str, object] = {}
        self.held, self.limit = 0, limit

    def values(self, text: str) -> list:
        return self.values_of([text])[0]

    def values_of(self, texts: list[str]) -> list[list]:
        """The values of several texts, whose new parts are encoded together."""
        split = [self.encoder.parts(t) for t in texts]
        seen = self.seen
        new = [p for p in dict.fromkeys(chain.from_iterable(split)) if p not in seen]
        if self.held > self.limit:
            seen.clear()
            self.held = 0
            new = list(dict.fromkeys(chain.from_iterable(split)))
        self._learn(new)
        return [[seen[p] for p in parts] for parts in split]

    def _learn(self, parts: list[str]) -> None:
        start = size = 0
        for end, part in enumerate(parts, 1):
            size += len(part)
            if size >= self.batch_bytes or end == len(parts):
                batch = parts[start:end]
                values = list(map(self.value, self.encoder.encode(batch)))
                self.seen.update(zip(batch, values))
                self.held += size + sum(map(sys.getsizeof, values)) + ENTRY_BYTES * len(batch)
                start, size = end, 0


class IdEncoder:
    """Texts to ids, as little-endian unsigned 32-bit numbers.

    Where the encoder can take a text as a whole, nothing of it is remembered.
    """

    def __init__(self, encoder: PieceEncoder | ByteLevelEncoder):
        self.whole = getattr(encoder, "whole_ids", lambda text: None)
        self.memo = Memo(encoder, lambda ids: np.array(ids, "<u4").tobytes())

    def encode(self, texts: list[str]) -> list[bytes]:
        found = [None if (ids := self.whole(t)) is None else ids.tobytes() for t in texts]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, values in zip(rest, self.memo.values_of([texts[i] for i in rest])):
            found[i] = b"".join(values)
        return found


def text_groups(texts: list[str | None], size: int) -> Iterator[list[str | None]]:
    """The texts in order, in groups that end once they hold ``size`` characters."""
    start = held = 0
    for stop, text in enumerate(texts, 1):
        held += len(text or "")
        if held >= size or stop == len(texts):
            yield texts[start:stop]
            start, held = stop, 0
