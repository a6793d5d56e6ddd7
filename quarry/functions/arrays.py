"""Array and map column helpers built on Spark's higher-order functions.

They work on any array or map column inside one row, so they run in
generated code with no Python; grouping rows into arrays is left to the
caller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_summary(c: Column) -> Column:
    """``struct(sorted, evens_x10, total, min, max)`` of a numeric array: the
    sorted array, its whole even elements times 10, and its sum, minimum and
    maximum (nulls skipped)."""
    present = F.filter(c, lambda x: x.isNotNull())
    evens = F.transform(F.filter(present, lambda x: (x == F.floor(x)) & (F.pmod(x, F.lit(2)) == 0)),
                        lambda x: x * 10)
    total = F.aggregate(present, F.lit(0).cast("double"), lambda acc, x: acc + x)
    return F.struct(F.array_sort(present).alias("sorted"), evens.alias("evens_x10"),
                    F.when(F.size(present) > 0, total).alias("total"),
                    F.array_min(present).alias("min"), F.array_max(present).alias("max"))


def array_reshape(c: Column, first, last, inserted, position: int = 2, sep: str = ",") -> Column:
    """``struct(head, tail, with_ends, inserted, without_head, text)``: the first
    element, the rest, ``first`` prepended and ``last`` appended, ``inserted``
    placed at 1-based ``position``, every copy of the head removed, and the
    elements joined to text with ``sep``."""
    head = F.element_at(c, 1)
    return F.struct(
        head.alias("head"),
        F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))).alias("tail"),
        F.array_append(F.array_prepend(c, first), last).alias("with_ends"),
        F.array_insert(c, position, F.lit(inserted)).alias("inserted"),
        F.array_remove(c, head).alias("without_head"),
        F.array_join(c, sep).alias("text"))


def zip_padded(a: Column, b: Column, left: str = "left", right: str = "right") -> Column:
    """Pairs of two arrays by position, the shorter one padded with null."""
    return F.zip_with(a, b, lambda x, y: F.struct(x.alias(left), y.alias(right)))


def map_put(m: Column, key, value) -> Column:
    """The map with ``key`` set to ``value``, replacing an existing entry
    (``map_concat`` alone fails on a repeated key)."""
    return F.map_concat(F.map_filter(m, lambda k, v: k != F.lit(key)),
                        F.create_map(F.lit(key), F.lit(value)))


def map_get_or(m: Column, key, default) -> Column:
    """The value of ``key``, or ``default`` when the key is absent or its value is null."""
    return F.coalesce(F.try_element_at(m, F.lit(key)), F.lit(default))
