"""Removal of repeated byte strings and passages against a search over all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quarry.llm.intervals import common_prefix, prefix_intervals
from quarry.llm.suffix_array import remove_repeated_bytes
from quarry.llm.suffix_trees import remove_repeated_passages
from tests.llm.helpers import ODD_TEXTS, documents, prose


def corpus() -> list[str | None]:
    """Made-up documents with copies, edited copies, shared passages and periodic text."""
    rng = random.Random(4)
    base = [prose(i, rng.randrange(5, 260)) for i in range(40)]
    passage, long = prose(900, 70), prose(901, 400)
    edited = []
    for k in range(30):
        words = long.split()
        for _ in range(1 + k % 4):
            words[rng.randrange(len(words))] = f"edit{k}"
        edited.append(" ".join(words))
    around = [f"{prose(1000 + k, k)} {passage}\n{prose(2000 + k, 30 - k)}" for k in range(30)]
    return [*base, *ODD_TEXTS, *edited, *around, base[3], base[3], base[7] + " tail", "ß" * 500, "xyz" * 300,
            prose(5, 90) + " " + prose(5, 90), None, ""]


def spans_of(flags: list[bool]) -> int:
    return sum(f and not g for f, g in zip(flags, [False, *flags]))


def plain_removal(texts: list, window: int, smaller_ids_only: bool) -> list[tuple]:
    """(units, flags of removed units) from a table of every window of every text."""
    where: dict = {}
    count = Counter()
    for i, units in enumerate(texts):
        for p in range(len(units) - window + 1):
            w = tuple(units[p:p + window]) if isinstance(units, list) else units[p:p + window]
            where.setdefault(w, i)
            count[w] += 1
    out = []
    for i, units in enumerate(texts):
        gone = [False] * len(units)
        for p in range(len(units) - window + 1):
            w = tuple(units[p:p + window]) if isinstance(units, list) else units[p:p + window]
            if where[w] < i if smaller_ids_only else count[w] > 1:
                gone[p:p + window] = [True] * window
        out.append((units, gone))
    return out


@pytest.mark.parametrize("max_group", [2000, 3])
def test_repeated_bytes(spark, max_group):
    texts = corpus()
    rows = {r.doc_id: r for r in remove_repeated_bytes(documents(spark, texts), 400, max_group).collect()}
    assert len(rows) == len(texts)
    want = plain_removal([(t or "").encode() for t in texts], 400, False)
    for i, (units, gone) in enumerate(want, 1):
        kept = bytes(b for b, g in zip(units, gone) if not g)
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == (
            len(units), sum(gone), spans_of(gone), kept), i


@pytest.mark.parametrize("max_group", [2000, 3])
def test_repeated_bytes_or_words(spark, max_group):
    short = " ".join(f"{chr(97 + i % 26)}{i % 7}" for i in range(51))
    texts = [*corpus(), f"one\n\n{short}  two\tthree", f"{prose(70, 30)}\n{short}", f"{short[:140]} other end"]
    rows = {r.doc_id: r for r in remove_repeated_bytes(documents(spark, texts), 400, max_group, words=50).collect()}
    by_bytes = plain_removal([(t or "").encode() for t in texts], 400, False)
    by_words = plain_removal([(t or "").encode().split() for t in texts], 50, False)
    for i, ((units, gone), (_, words_gone)) in enumerate(zip(by_bytes, by_words), 1):
        places = [m.span() for m in re.finditer(rb"[^ \t\n\r\x0b\x0c]+", units)]
        for k, (a, b) in enumerate(places):
            if words_gone[k]:
                a = places[k - 1][1] if k and words_gone[k - 1] else a
                gone[a:b] = [True] * (b - a)
        assert bytes(rows[i].kept) == bytes(b for b, g in zip(units, gone) if not g), i
    assert bytes(rows[len(texts) - 2].kept) == b"one\n\n  two\tthree"


@pytest.mark.parametrize("max_group", [2000, 3])
def test_repeated_passages(spark, max_group):
    texts = corpus()
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts), 50, max_group).collect()}
    assert len(rows) == len(texts)
    want = plain_removal([(t or "").encode().split() for t in texts], 50, True)
    for i, (units, gone) in enumerate(want, 1):
        kept = b" ".join(w for w, g in zip(units, gone) if not g).decode()
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept) == (len(units), sum(gone), kept), i


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [prose(1, 200), "short"])
    assert {r.n_removed for r in remove_repeated_bytes(docs.union(docs)).where("doc_id = 1").collect()} == {
        len(prose(1, 200))}
    assert [r.n_removed for r in remove_repeated_passages(docs.union(docs)).collect()] == [0] * 4
    assert remove_repeated_bytes(docs.limit(0)).count() == remove_repeated_passages(docs.limit(0)).count() == 0


def test_prefix_intervals_match_all_pairs():
    rng = random.Random(2)
    for _ in range(300):
        items = sorted(bytes(rng.choice(b"ab") for _ in range(rng.randrange(1, 7))) for _ in range(rng.randrange(1, 9)))
        nodes = list(prefix_intervals(items))
        for depth in range(1, 7):
            for prefix in {s[:depth] for s in items if len(s) >= depth}:
                inside = [i for i, s in enumerate(items) if s[:depth] == prefix]
                hits = [n for n in nodes if n[3] < depth <= n[2] and n[0] <= inside[0] <= n[1]]
                assert [(n[0], n[1]) for n in hits] == [(inside[0], inside[-1])]
    assert common_prefix(b"abc", b"abd") == 2 and common_prefix([1, 2], [1, 2, 3]) == 2
