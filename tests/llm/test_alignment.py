"""Aligned tokens against a plain walk over the token ends of each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import alignment
from tests.llm.helpers import ODD_TEXTS, documents, prose

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def library_tokens(text: str | None) -> list[list[tuple[int, int]]]:
    """(id, end) of the tokens of both libraries; none if they do not spell the text."""
    if not text:
        return [[], []]
    bytewise, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    bytewise.encode_special_tokens = True
    shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
    shown = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    out = []
    for ids, spell in ((bytewise.encode(" " + text, add_special_tokens=False).ids,
                        lambda i: bytes(shown[c] for c in bytewise.id_to_token(i))),
                       (pieces.encode(text), lambda i: bytes([int(pieces.id_to_piece(i)[3:-1], 16)])
                        if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())):
        tokens = [spell(i) for i in ids]
        if b"".join(tokens) != b" " + text.encode():
            return [[], []]
        out.append(list(zip(ids, np.cumsum([len(t) for t in tokens]).tolist())))
    return out


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    a, b = library_tokens(text)
    shared = sorted({end for _, end in a} & {end for _, end in b})
    return [([i for i, e in a if low < e <= high], [i for i, e in b if low < e <= high])
            for low, high in zip([0, *shared], shared)]


def as_text(groups: list) -> str:
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_alignment_matches_a_plain_walk(spark):
    texts = [*ODD_TEXTS, "a<|endoftext|>b", "▁", "a▁b", "=" * 700 + " x", "🙂🙃 ﬁ é", "a  b   c ", "same text", "same text",
             *(prose(i, 20 + i, vocabulary=30) for i in range(40)), prose(99, 3000), "zażółć gęślą jaźń " * 30]
    groups = {i: plain_groups(t) for i, t in enumerate(texts, 1)}
    held = Counter(p for found in groups.values() for p in {(x, y) for a, b in found for x in a for y in b})
    highest = Counter()
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    rows = alignment.alignment_counts(documents(spark, texts).repartition(3), *FILES).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = groups[r.doc_id]
        links = [held[x, y] for a, b in found for x in a for y in b]
        best = sum(held[x, y] == highest[x] for a, b in found for x in a for y in b)
        digest = hashlib.sha256(as_text(found).encode()).hexdigest() if found else ""
        assert tuple(r)[1:] == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found),
                                len(links), best, sum(links), digest), texts[r.doc_id - 1]
    written = alignment.aligned_tokens(documents(spark, texts), *FILES).collect()
    assert {r.doc_id: r.groups for r in written} == {i: as_text(found) for i, found in groups.items()}


def test_no_rows_and_small_chunks(spark):
    assert alignment.alignment_counts(documents(spark, []), *FILES).count() == 0
    texts = [prose(i, 40, vocabulary=9) for i in range(9)]
    vocabularies = [alignment.Vocabulary(*alignment._file(f)) for f in FILES]
    together = alignment.group_texts(alignment.align(texts, vocabularies), len(texts))
    assert together == [alignment.group_texts(alignment.align([t], vocabularies), 1)[0] for t in texts]


def test_stored_rows_hold_one_text_each(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "fresh_dir", lambda *_: str(tmp_path))
    alignment.alignment_counts(documents(spark, [prose(i, 40) for i in range(50)]), *FILES).collect()
    tables = [spark.read.parquet(str(folder)) for folder in tmp_path.iterdir()]
    assert [t.count() for t in tables if "slot" in t.columns] == [50]
