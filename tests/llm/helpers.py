"""Small document tables for the tests; all texts are made up here."""

from __future__ import annotations

import random

WORDS = ["alder", "brook", "cairn", "dune", "ember", "fjord", "grove", "heath", "inlet", "knoll",
         "ledge", "marsh", "notch", "orchard", "prairie", "quay", "ridge", "scree", "tarn", "vale"]


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Text of ``words`` words that hardly ever repeats a longer passage."""
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(vocabulary)}" for _ in range(words))


ODD_TEXTS = [None, "", " ", "\n\n", "word", "two  words ", " lead", "Ünïcode ß 日本語 ▁ x", "tab\there\r\nline\x0b\x0c",
             "<s> </s> <|endoftext|> end", "a" * 3000, "ab " * 900, "\x1c\x85 odd　spaces"]


def documents(spark, texts: list[str | None], **extra):
    """A ``documents`` table with ids 1, 2, ... and columns whose names clash with outputs."""
    rows = [(i, t, "x", i, None) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, digest string, id bigint, rows string")
