"""Per-key arrays and maps built with Spark's higher-order functions.

Each order's line quantities are gathered once and then filtered, mapped,
reshaped, paired and turned into maps inside the row, with no Python code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.arrays import map_get_or, map_put, zip_padded


def order_lines(lineitem: DataFrame) -> DataFrame:
    """One row per order: ``rows``, its distinct (line number, quantity) pairs with
    their number of occurrences ``n``.

    Lines are counted per (order, line number, quantity) before they are
    gathered, so the shuffle carries distinct pairs, not line items, however
    many lines one order has.
    """
    pairs = (lineitem.groupBy("l_orderkey", "l_linenumber", "l_quantity")
             .agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("l_orderkey")
            .agg(F.collect_list(F.struct(F.col("l_linenumber").alias("ln"),
                                         F.col("l_quantity").alias("q"),
                                         F.col("n").cast("int").alias("n"))).alias("rows")))


def _sorted_non_null(rows, field: str):
    """The ``field`` of every line (repeats restored from the counts), non-null, sorted."""
    present = F.filter(rows, lambda r: r[field].isNotNull())
    return F.sort_array(F.flatten(F.transform(present, lambda r: F.array_repeat(r[field], r["n"]))))


def _counted_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key, values``: every non-null value of the key, repeats kept, sorted; built
    from per-(key, value) counts so the shuffle carries distinct pairs."""
    counted = (df.where(F.col(value).isNotNull()).groupBy(key, value)
               .agg(F.count(F.lit(1)).alias("_n")))
    return (counted.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"),
                                                       F.col("_n").alias("n")))).alias("_vc"),
                 F.sum(F.col(value) * F.col("_n")).alias("total"),
                 F.min(value).alias("min_q"), F.max(value).alias("max_q"))
            .select(key, F.flatten(F.transform("_vc", lambda x: F.array_repeat(
                x["v"], x["n"].cast("int")))).alias("values"), "total", "min_q", "max_q"))


def quantity_stats(lineitem: DataFrame) -> DataFrame:
    """Sorted non-null quantities per order with even whole values x10, sum, min, max."""
    q = _counted_values(lineitem, "l_orderkey", "l_quantity").withColumnRenamed(
        "values", "quantities")
    evens = F.transform(
        F.filter("quantities", lambda x: (x == F.floor(x)) & (F.pmod(x, F.lit(2.0)) == 0)),
        lambda x: x * 10)
    return q.select("l_orderkey", "quantities", evens.alias("evens_x10"),
                    "total", "min_q", "max_q")


def quantity_reshape(stats: DataFrame) -> DataFrame:
    """Head, tail, both ends extended with 0 and 100, -1 inserted second, and the
    array without any element equal to its head."""
    q = F.col("quantities")
    head = F.element_at(q, 1)
    return stats.select(
        "l_orderkey", head.alias("head"),
        F.slice(q, 2, F.greatest(F.size(q) - 1, F.lit(0))).alias("tail"),
        F.concat(F.array(F.lit(0.0)), q, F.array(F.lit(100.0))).alias("with_ends"),
        F.array_insert(q, 2, F.lit(-1.0)).alias("inserted"),
        F.array_remove(q, head).alias("without_head"))


def line_quantity_pairs(lineitem: DataFrame) -> DataFrame:
    """Line numbers paired with quantities (both sorted, the shorter side padded
    with null) and the map line number -> greatest quantity."""
    rows = F.col("rows")
    nums = _sorted_non_null(rows, "ln")
    qs = _sorted_non_null(rows, "q")
    keys = F.array_distinct(nums)
    best = F.transform(keys, lambda k: F.array_max(
        F.transform(F.filter(rows, lambda r: r["ln"] == k), lambda r: r["q"])))
    return order_lines(lineitem).select(
        "l_orderkey",
        zip_padded(nums.cast("array<int>"), qs.cast("array<double>"), "num", "qty").alias("pairs"),
        F.map_from_arrays(keys.cast("array<int>"), best.cast("array<double>")).alias("line_qty"))


def map_edit(pairs: DataFrame) -> DataFrame:
    """Keys, lookup of key 1 with default 0, put of key 0 -> 0.0 (overwriting)
    and the entries above 25."""
    m = F.col("line_qty")
    return pairs.select(
        "l_orderkey",
        F.sort_array(F.map_keys(m)).alias("keys"),
        map_get_or(m, 1, 0.0).alias("qty_line1"),
        map_put(m, 0, 0.0).alias("with_put"),
        F.map_filter(m, lambda k, v: v > 25).alias("large"))
