"""Wide-column tables stored as cells: ``row_key, family, qualifier, value, version``.

Every stored row is one version of one cell. The current table keeps, per
``(row_key, family, qualifier)``, the highest version, ties going to the
greatest value as unsigned bytes; exact repeats collapse. That rule is the
maximum of ``struct(version, value)``, a built-in aggregate that Spark
pre-aggregates per task, so a very frequently edited row costs one partial
row per task before the shuffle. Row keys compare bytewise (Spark compares
strings as UTF-8 bytes), so scans and key filters are plain column
predicates that reach the Parquet scan.

Tables are folders of Parquet files. A table stored in key ranges has one folder per
range, and a put rewrites only the ranges that it touches; a bulk load adds
range-sorted files.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import int32_big_endian, int32_to_bytes
from quarry.functions.text import (split_drop_trailing, trim_control, utf8_bytes, utf8_lossy,
                                   utf8_or_null)

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["value", "version"]
CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value BINARY, version BIGINT"


def empty_cells(spark: SparkSession) -> DataFrame:
    """A cell table with no cells (what a table that does not exist yet holds)."""
    return spark.createDataFrame([], CELL_SCHEMA)


def current_cells(cells: DataFrame) -> DataFrame:
    """One row per cell with its current value and version."""
    return (cells.groupBy(*CELL_KEY)
            .agg(F.max(F.struct("version", "value")).alias("_c"))
            .select(*CELL_KEY, F.col("_c.value").alias("value"),
                    F.col("_c.version").alias("version")))


def put_cells(table: DataFrame, puts: DataFrame) -> DataFrame:
    """The current table after applying ``puts`` (full cell rows).

    The highest version of a cell wins, whatever its value; of equal versions the
    greatest value does. Repeating a batch of puts therefore changes nothing.
    """
    columns = [*CELL_KEY, "value", "version"]
    return current_cells(table.select(*columns).unionByName(puts.select(*columns)))


def stamp(cells: DataFrame, version: int) -> DataFrame:
    """Give cells without a version one shared version (a put's timestamp)."""
    return cells.withColumn("version", F.lit(version).cast("bigint"))


def cells_from_rows(df: DataFrame, key: Column, family: str,
                    fields: dict[str, Column]) -> DataFrame:
    """One cell per non-null field of each record: ``row_key, family, qualifier, value``.

    ``fields`` maps qualifier to a column holding the value as text; the
    stored value is its UTF-8 bytes.
    """
    entries = F.array(*[F.struct(F.lit(q).alias("q"), c.cast("string").alias("v"))
                        for q, c in fields.items()])
    return (df.select(key.alias("row_key"), F.explode(entries).alias("e"))
            .where(F.col("e.v").isNotNull())
            .select("row_key", F.lit(family).alias("family"), F.col("e.q").alias("qualifier"),
                    utf8_bytes(F.col("e.v")).alias("value")))


def get_row(current: DataFrame, row_key: str, column: tuple[str, str] | None = None) -> DataFrame:
    """The cells of one row, or one cell ``(family, qualifier)`` of it."""
    out = current.where(F.col("row_key") == row_key)
    if column:
        out = out.where((F.col("family") == column[0]) & (F.col("qualifier") == column[1]))
    return out


def multi_get(current: DataFrame, keys: Sequence[str] | DataFrame) -> DataFrame:
    """The cells of the listed rows. A short literal list becomes an ``IN``
    filter pushed to the scan; a DataFrame of keys becomes a semi join."""
    if isinstance(keys, DataFrame):
        return current.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    return current.where(F.col("row_key").isin(sorted(set(keys))))


def range_scan(current: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Cells with ``start <= row_key < stop``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    return current.where(cond)


_COMPARE = {
    "less": lambda c, v: c < v,
    "less_or_equal": lambda c, v: c <= v,
    "equal": lambda c, v: c == v,
    "not_equal": lambda c, v: c != v,
    "greater_or_equal": lambda c, v: c >= v,
    "greater": lambda c, v: c > v,
}


def row_filter(current: DataFrame, op: str, key: str) -> DataFrame:
    """Cells whose row key compares to ``key`` by ``op`` (one of six comparisons)."""
    return current.where(_COMPARE[op](F.col("row_key"), F.lit(key)))


def family_filter(current: DataFrame, text: str) -> DataFrame:
    """Cells whose family contains ``text``, ignoring case."""
    return current.where(F.lower("family").contains(text.lower()))


def value_contains(text: str) -> Column:
    """True when a cell's value, read as UTF-8 (invalid bytes as U+FFFD), contains
    ``text`` ignoring case."""
    return F.lower(utf8_lossy(F.col("value"))).contains(text.lower())


def value_filter(current: DataFrame, text: str) -> DataFrame:
    """Only the cells (not whole rows) whose value contains ``text``, ignoring case."""
    return current.where(value_contains(text))


def failing_rows(current: DataFrame, family: str, qualifier: str, op: str,
                 value: bytes) -> DataFrame:
    """Row keys whose current ``family:qualifier`` cell fails the comparison."""
    return (current.where((F.col("family") == family) & (F.col("qualifier") == qualifier)
                          & ~_COMPARE[op](F.col("value"), F.lit(bytearray(value))))
            .select("row_key"))


def column_filter(current: DataFrame, family: str, qualifier: str, op: str, value: bytes,
                  filter_if_missing: bool = False, drop_tested: bool = True) -> DataFrame:
    """Whole rows whose ``family:qualifier`` cell passes the comparison.

    Rows without that cell pass unless ``filter_if_missing``. With
    ``drop_tested`` the tested cell itself is left out of the result.
    """
    out = current.join(failing_rows(current, family, qualifier, op, value), "row_key", "left_anti")
    if filter_if_missing:
        having = current.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
        out = out.join(having.select("row_key"), "row_key", "left_semi")
    if drop_tested:
        out = out.where(~((F.col("family") == family) & (F.col("qualifier") == qualifier)))
    return out


def filter_all(current: DataFrame, row_op: str, row_key: str, family: str, qualifier: str,
               op: str, value: bytes, text: str) -> DataFrame:
    """AND of a row-key filter, a single-column filter (missing column passes)
    and a value filter. Row tests see the row's cells before any is dropped."""
    rows = row_filter(current, row_op, row_key)
    rows = rows.join(failing_rows(rows, family, qualifier, op, value), "row_key", "left_anti")
    return rows.where(value_contains(text))


def row_count(cells: DataFrame) -> DataFrame:
    """Number of distinct row keys."""
    return cells.agg(F.count_distinct("row_key").alias("rows"))


# How the people table's columns are stored: family, qualifier, and whether the
# value is a 4-byte integer ("int") or UTF-8 text ("text").
PEOPLE_LAYOUT = [
    ("id", "f1", "id", "int"),
    ("name", "f1", "name", "text"),
    ("age", "f1", "age", "int"),
    ("sex", "f2", "sex", "text"),
    ("address", "f2", "address", "text"),
    ("phone", "f2", "phone", "text"),
    ("say", "f2", "say", "text"),
]


def cells_to_rows(cells: DataFrame, layout=PEOPLE_LAYOUT) -> DataFrame:
    """One typed record per row key, decoding each column by ``layout``.

    Works on the raw versioned cells: one aggregation per row key takes, for
    every column, the maximum ``struct(version, value)``, i.e. the current
    value, so the pivot and the version resolution share one shuffle.
    """
    aggs = []
    for name, fam, qual, _ in layout:
        hit = (F.col("family") == fam) & (F.col("qualifier") == qual)
        aggs.append(F.max(F.when(hit, F.struct("version", "value"))).alias(f"_{name}"))
    wide = cells.groupBy("row_key").agg(*aggs)
    cols = [F.col("row_key")]
    for name, _, _, kind in layout:
        v = F.col(f"_{name}.value")
        cols.append((int32_big_endian(v) if kind == "int" else utf8_or_null(v)).alias(name))
    return wide.select(*cols)


def rows_to_cells(df: DataFrame, key: str = "row_key", layout=PEOPLE_LAYOUT) -> DataFrame:
    """Typed records to cells by ``layout``: integers as 4-byte big-endian
    values, text as UTF-8; null fields give no cell. The inverse of
    :func:`cells_to_rows`."""
    entries = F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                 (int32_to_bytes(F.col(name)) if kind == "int"
                  else utf8_bytes(F.col(name).cast("string"))).alias("value"))
        for name, fam, qual, kind in layout])
    return (df.select(F.col(key).alias("row_key"), F.explode(entries).alias("e"))
            .where(F.col("e.value").isNotNull())
            .select("row_key", "e.family", "e.qualifier", "e.value"))


def import_lines(lines: DataFrame, family: str = "f1", line: str = "line") -> DataFrame:
    """``rowkey,name,age`` lines as cells ``family:name`` and ``family:age``.

    Identical lines count once; lines are trimmed and must have exactly three
    comma fields. Values are UTF-8 text; when distinct lines give a cell
    different values, the greatest value (unsigned bytes) wins.
    """
    f = split_drop_trailing(trim_control(F.col(line)), ",")
    parsed = (lines.select(line).distinct().select(f.alias("f")).where(F.size("f") == 3))
    entries = F.array(F.struct(F.lit("name").alias("q"), F.get(F.col("f"), 1).alias("v")),
                      F.struct(F.lit("age").alias("q"), F.get(F.col("f"), 2).alias("v")))
    return (parsed.select(F.get(F.col("f"), 0).alias("row_key"), F.explode(entries).alias("e"))
            .groupBy("row_key", F.col("e.q").alias("qualifier"))
            .agg(F.max(utf8_bytes(F.col("e.v"))).alias("value"))
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))


def write_sorted_ranges(cells: DataFrame, path: str, files: int | None = None,
                        mode: str = "append") -> None:
    """Write cells as files sorted by key, each covering one contiguous key range.

    ``repartitionByRange`` samples the keys to pick split points, so every
    file holds a disjoint key interval and its Parquet min/max statistics let
    key filters skip whole files. Without ``files`` the range count is the
    shuffle-partition setting, which adaptive execution merges toward its
    advisory partition size, so the number of files follows the data volume.
    """
    ranged = (cells.repartitionByRange(files, "row_key") if files
              else cells.repartitionByRange("row_key"))
    ranged.sortWithinPartitions(*CELL_KEY).write.mode(mode).parquet(path)


def write_ranges(cells: DataFrame, folder: str, ranges: int | None = None) -> None:
    """Store current cells in a new table with one folder per key range.

    The first key of each range is kept beside them, as the ranges stay when the
    table grows. Without ``ranges`` their number follows from the amount of data.
    """
    spark = cells.sparkSession
    sized = cells.repartitionByRange(ranges, "row_key") if ranges else cells.repartitionByRange("row_key")
    (sized.withColumn("range", F.spark_partition_id()).sortWithinPartitions("range", *CELL_KEY)
     .write.partitionBy("range").parquet(folder))
    starts = read_ranges(spark, folder).groupBy("range").agg(F.min("row_key").alias("start"))
    starts.coalesce(1).write.parquet(f"{folder}/_starts")


def read_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The cells of a table stored in key ranges, with their ``range``."""
    return spark.read.schema(f"{CELL_SCHEMA}, range INT").parquet(folder)


def put_in_ranges(spark: SparkSession, folder: str, puts: DataFrame, target: str | None = None) -> DataFrame:
    """Apply ``puts`` to a table stored in key ranges and return the table after them.

    Only the ranges that hold a key of ``puts`` are read and written. They replace
    those of the table or, with ``target``, a new folder, go there while the table stays.
    If the driver is lost while ranges are being replaced, their new files may still be
    in the hidden staging folder inside the table.
    """
    # One row per range, so the driver holds as many as the table has folders.
    starts = sorted((r.start, r.range) for r in spark.read.parquet(f"{folder}/_starts").collect())
    keys, numbers = [s for s, _ in starts], [n for _, n in starts] or [0]

    def range_of(row_keys: pa.Array) -> pa.Array:
        return pa.array([numbers[max(bisect_right(keys, k) - 1, 0)] for k in row_keys.to_pylist()], pa.int32())

    placed = puts.select(*CELL_COLUMNS).withColumn("range", F.arrow_udf(range_of, "int")("row_key"))
    touched = [r.range for r in placed.select("range").distinct().collect()]
    table = read_ranges(spark, folder)
    merged = (table.where(F.col("range").isin(touched)).unionByName(placed).groupBy("range", *CELL_KEY)
              .agg(F.max(F.struct("version", "value")).alias("_c"))
              .select(*CELL_KEY, "_c.value", "_c.version", "range"))
    (merged.repartitionByRange("range", "row_key").sortWithinPartitions("range", *CELL_KEY)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("range").parquet(target or folder))
    if target is None:
        return read_ranges(spark, folder)
    return table.where(~F.col("range").isin(touched)).unionByName(read_ranges(spark, target))


def name_index(current: DataFrame, family: str = "f1", qualifier: str = "name") -> DataFrame:
    """``name, row_key`` for every row whose current name cell is valid UTF-8."""
    return (current.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
            .select(utf8_or_null(F.col("value")).alias("name"), "row_key")
            .where(F.col("name").isNotNull()))


def people_names(before: DataFrame, after: DataFrame) -> DataFrame:
    """``row_key, name, age, old_name`` of every row of ``after``, an update of
    ``before``: current ``f1`` values, and the name the row had before."""
    both = (before.select(*CELL_COLUMNS, F.lit(True).alias("old"))
            .unionByName(after.select(*CELL_COLUMNS, F.lit(False).alias("old"))))

    def value(qualifier: str, old: bool) -> Column:
        cell = (F.col("family") == "f1") & (F.col("qualifier") == qualifier) & (F.col("old") == old)
        return F.max(F.when(cell, F.struct("version", "value")))["value"]

    rows = both.groupBy("row_key").agg(
        value("name", False).alias("name"), value("age", False).alias("age"), value("name", True).alias("old_name"))
    return rows.select("row_key", utf8_or_null(F.col("name")).alias("name"), "age",
                       utf8_or_null(F.col("old_name")).alias("old_name"))


def refresh_name_index(index: DataFrame, current: DataFrame, puts: DataFrame,
                       family: str = "f1", qualifier: str = "name") -> DataFrame:
    """The index after a batch of puts: entries of rows whose name was put are
    replaced by the rows' current names, so replaced names leave no entry."""
    touched = (puts.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
               .select("row_key").distinct())
    kept = index.join(touched, "row_key", "left_anti").select("name", "row_key")
    fresh = name_index(current.join(touched, "row_key", "left_semi"), family, qualifier)
    return kept.unionByName(fresh)
