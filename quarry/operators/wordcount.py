"""Word counts over line DataFrames, with the two classic tokenizations.

* Single-space split (``split(" ")`` on the JVM): trailing empty tokens are
  dropped, inner empty tokens are the word ``''``, nothing is trimmed.
* Whitespace runs: maximal runs of non-whitespace, never empty.

Counting is a plain grouped count, which Spark pre-aggregates in every task
before the shuffle, so frequent words cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import split_drop_trailing, trim_control, whitespace_words
from quarry.operators.ranking import global_rank, top_k


def space_words(line: str = "line", trim: bool = False):
    """Words of a line split on U+0020 (see module docs); optionally trimmed first."""
    c = F.col(line)
    if trim:
        c = trim_control(c)
    return split_drop_trailing(c, " ")


def word_count_space(lines: DataFrame, line: str = "line", trim: bool = False) -> DataFrame:
    """``word, count`` with single-space splitting."""
    return (lines.select(F.explode(space_words(line, trim)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, count`` over whitespace-run tokens; case-sensitive."""
    return (lines.select(F.explode(whitespace_words(F.col(line))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count_by_source(lines: DataFrame, source: str = "path", line: str = "line",
                         all_label: str = "ALL") -> DataFrame:
    """Counts per (source, word) plus overall counts per word labelled ``all_label``.

    Both levels come from one grouping-sets aggregate over a single scan, so
    the overall count is by construction the sum of the per-source counts.
    """
    words = lines.select(F.col(source).alias("_src"),
                         F.explode(space_words(line)).alias("word"))
    counted = (words.groupingSets([["_src", "word"], ["word"]], "_src", "word")
               .agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_g")))
    return counted.select(
        F.when(F.col("_g") == 0, F.col("_src")).otherwise(F.lit(all_label)).alias("source"),
        "word", "count")


def top_words(lines: DataFrame, k: int = 3, line: str = "line") -> DataFrame:
    """``rank, word, count`` of the ``k`` most frequent words (trimmed lines,
    single-space split), ties by word."""
    counts = word_count_space(lines, line, trim=True)
    return top_k(counts, [F.desc("count"), F.asc("word")], k).select("rank", "word", "count")


def word_counts_sorted(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every word with its count and gapless rank, most frequent first, ties by word."""
    counts = word_count_space(lines, line, trim=True)
    return global_rank(counts, [F.desc("count"), F.asc("word")]).select("word", "count", "rank")
