"""Keeping a caller's columns apart from those that an operator adds on its way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with the ``used`` columns and all others in one, and what selects them again."""
    used = tuple(dict.fromkeys(used))
    others = [c for c in docs.columns if c not in used]
    held = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(None)
    back = [(F.col(f"`{c}`") if c in used else F.col("_others")[c]).alias(c) for c in docs.columns]
    return docs.select(*used, held.alias("_others")), back
