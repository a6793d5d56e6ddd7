"""General table operators: typed parsing of delimited lines, projection with
a SQL filter, duplicate removal and sorting of counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from quarry.functions.text import split_drop_trailing, trim_control


def lines_to_table(lines: DataFrame, sep: str, schema: StructType | str, line: str = "line",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Delimited lines to a typed table.

    Lines are trimmed of U+0000-U+0020 and split on the one-character
    ``sep`` with trailing empty fields dropped; a line must have exactly as
    many fields as the schema has columns, and every field must convert to
    its column type (``try_cast``), else the line is dropped.
    """
    st = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    f = F.col("_f")
    typed = lines.select(*keep, split_drop_trailing(trim_control(F.col(line)), sep).alias("_f")
                         ).where(F.size(f) == len(st.fields)).select(
        *keep, *[F.get(f, i).try_cast(fld.dataType).alias(fld.name)
                 for i, fld in enumerate(st.fields)])
    ok = F.lit(True)
    for fld in st.fields:
        ok = ok & F.col(fld.name).isNotNull()
    return typed.where(ok)


def project_filter(df: DataFrame, columns: Sequence[str], predicate: str | Column) -> DataFrame:
    """Select columns and keep the rows matching a SQL predicate; both reach the scan."""
    return df.select(*columns).where(predicate)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (all columns by default)."""
    return (df.select(*columns) if columns else df).distinct()


def sort_counts(counts: DataFrame, by: str = "count", ascending: bool = False,
                tie: str = "word") -> DataFrame:
    """A total order of counts: by ``by`` in the given direction, ties by ``tie``."""
    first = F.asc(by) if ascending else F.desc(by)
    return counts.orderBy(first, F.asc(tie))
