"""Parsers for landed text lines: ``key score`` pairs and tab-separated ratings.

All parsers are column expressions over a ``line`` column and work the same on
batch and streaming DataFrames. Invalid lines are filtered out, never raised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import (double_or_null, int_or_null, split_drop_trailing,
                                   split_whitespace, trim_control)


def landed(lines: DataFrame, prefix: str, path_col: str = "path") -> DataFrame:
    """Lines of the landed files whose path starts with ``prefix``."""
    return lines.where(F.col(path_col).startswith(prefix))


def parse_pairs(lines: DataFrame, line: str = "line") -> DataFrame:
    """``key score`` lines: trimmed, whitespace-split, exactly two fields and an
    INT score. Returns ``key STRING, score INT``."""
    f = split_whitespace(trim_control(F.col(line)))
    return (lines.select(f.alias("f"))
            .where(F.size("f") == 2)
            .select(F.get(F.col("f"), 0).alias("key"),
                    int_or_null(F.get(F.col("f"), 1), "int").alias("score"))
            .where(F.col("score").isNotNull()))


def parse_ratings(lines: DataFrame, line: str = "line", keep=("path", "line_no")) -> DataFrame:
    """Tab-separated ``userId itemId rating timestamp`` lines to typed columns.

    Lines are trimmed of U+0000-U+0020 and split on tabs with trailing empty
    fields dropped; only lines with exactly four fields that parse as INT,
    INT, a decimal number and BIGINT survive, which drops header lines.
    """
    f = F.col("_f")
    parsed = lines.select(*keep, split_drop_trailing(trim_control(F.col(line)), "\t").alias("_f"))
    typed = parsed.where(F.size("_f") == 4).select(
        *keep,
        int_or_null(F.get(f, 0), "int").alias("userId"),
        int_or_null(F.get(f, 1), "int").alias("itemId"),
        double_or_null(F.get(f, 2)).alias("rating"),
        int_or_null(F.get(f, 3), "bigint").alias("timestamp"))
    return typed.where(F.col("userId").isNotNull() & F.col("itemId").isNotNull()
                       & F.col("rating").isNotNull() & F.col("timestamp").isNotNull())


def files_with_header(lines: DataFrame, header: str, path_col: str = "path",
                      line_no_col: str = "line_no", line: str = "line") -> DataFrame:
    """Lines after line 1 of the files whose first line equals ``header`` exactly.

    The header test is a semi join against the (one-per-file) first lines.
    """
    headed = (lines.where((F.col(line_no_col) == 1) & (F.col(line) == header))
              .select(path_col).distinct())
    return lines.join(headed, path_col, "left_semi").where(F.col(line_no_col) > 1)


COLUMN_TYPES = ["INT", "BIGINT", "DOUBLE", "STRING"]  # each also fits what those before it fit


def column_types(lines: DataFrame, columns: Sequence[str], sep: str = "\t") -> DataFrame:
    """``path, column, inferred_type, misfits`` for every column of every delimited file.

    ``lines`` holds ``path``, ``line`` and ``place``, the order of a file's lines. The
    inferred type is the first of ``COLUMN_TYPES`` that all values fit, ``misfits``
    counts those that aren't INT. A file's first line is a header if it holds just the
    column names, none of which may be a number. Missing and empty fields are no values.

    All columns are first parsed as INT; only records that Spark reports as corrupt are
    looked at field by field. The counts of a file add up, so parts of it are read apart.
    """
    text = trim_control("line")
    record = F.from_csv(text, ", ".join(f"c{i} INT" for i in range(len(columns))) + ", corrupt STRING",
                        {"sep": sep, "quote": "", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "corrupt"})
    fields = F.split(text, sep)
    parsed = lines.select("path", "place", (F.col("line") == sep.join(columns)).alias("names"),
                          (F.octet_length(text) == F.length(text)).alias("ascii"),
                          record.alias("r"), fields.alias("f"))
    clean = F.col("ascii") & F.col("r.corrupt").isNull()  # the parser also takes digits of other scripts

    def kind(i: int) -> Column:
        value = F.get("f", F.lit(i))
        return (F.when(clean, F.when(F.col(f"r.c{i}").isNotNull(), 0))
                .when(value != "", F.when(int_or_null(value).isNotNull(), 0)
                      .when(int_or_null(value, "bigint").isNotNull(), 1)
                      .when(double_or_null(value).isNotNull(), 2).otherwise(3)))

    typed = parsed.select("path", "place", "names", *(kind(i).alias(f"k{i}") for i in range(len(columns))))
    counts = typed.groupBy("path").agg(
        F.min_by("names", "place").cast("int").alias("header"),
        *(F.array(*(F.count_if(F.col(f"k{i}") == k) for k in range(4))).alias(f"n{i}") for i in range(len(columns))))

    def result(i: int, name: str) -> Column:
        whole, long, real, other = (F.get(f"n{i}", F.lit(k)) for k in range(4))
        other = other - F.col("header")
        best = F.when(other > 0, 3).when(real > 0, 2).when(long > 0, 1).when(whole > 0, 0).otherwise(3)
        return F.struct(F.lit(name).alias("column"), F.get(F.lit(COLUMN_TYPES), best).alias("inferred_type"),
                        (long + real + other).alias("misfits"))

    return (counts.select("path", F.explode(F.array(*(result(i, c) for i, c in enumerate(columns)))).alias("r"))
            .select("path", "r.*"))
