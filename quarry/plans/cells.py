"""Jobs over the wide-column cell table ``wide_cells`` and the people-import lines."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import double_text
from quarry.operators import cells as C
from quarry.operators.lines import landed
from quarry.session import fresh_dir, read_table, stored_once, table_path

IMPORT_PREFIX = "landing/people_import/"
# File count of written cell tables: None lets the data volume decide.
DEFAULT_FILES = None


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_cells")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.current_cells(_raw(spark, data_dir))


def _now_ms() -> int:
    return int(time.time() * 1000)


def _write_table(spark: SparkSession, cells: DataFrame, name: str,
                 files: int | None = DEFAULT_FILES) -> str:
    path = f"{fresh_dir(spark, name)}/table"
    C.write_sorted_ranges(cells.select(*C.CELL_COLUMNS), path, files, mode="errorifexists")
    return path


def new_table(spark: SparkSession, puts: DataFrame, name: str, files: int | None = DEFAULT_FILES) -> DataFrame:
    """The current values of ``puts`` as a new table of range-sorted files, read back."""
    return spark.read.parquet(_write_table(spark, C.current_cells(puts), name, files))


def _stored_cells(spark: SparkSession, data_dir: str) -> str:
    """The folder of the current cell table, stored in key ranges."""
    return stored_once(spark, table_path(data_dir, "wide_cells"), "cells",
                       lambda folder: C.write_ranges(_current(spark, data_dir), folder))


def put_beside(spark: SparkSession, table: str, puts: DataFrame, name: str) -> DataFrame:
    """The stored ``table`` after ``puts``. The key ranges that they touch are written to
    a folder of this run, so the table can serve other jobs as it is."""
    return C.put_in_ranges(spark, table, puts, f"{fresh_dir(spark, name)}/ranges").drop("range")


def cells_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell table resolved to current values, written as a new table."""
    return new_table(spark, _raw(spark, data_dir), "cells-current")


def cells_get_row(spark: SparkSession, data_dir: str, row_key: str = "0000000001") -> DataFrame:
    """The current cells of one row."""
    return C.get_row(_current(spark, data_dir), row_key)


MULTI_GET_KEYS = ["0000000000", "0000000001", "0000000002", "0000000003", "0000000004",
                  "9999999999"]


def cells_multi_get(spark: SparkSession, data_dir: str, keys=None) -> DataFrame:
    """The current cells of several rows."""
    return C.multi_get(_current(spark, data_dir), keys or MULTI_GET_KEYS)


def cells_range_scan(spark: SparkSession, data_dir: str, start: str = "0000000100",
                     stop: str = "0000001000") -> DataFrame:
    """Current cells with row keys in ``[start, stop)``."""
    return C.range_scan(_current(spark, data_dir), start, stop)


def cells_row_filter_less(spark: SparkSession, data_dir: str, key: str = "0000005000") -> DataFrame:
    """Current cells whose row key is bytewise below ``key``."""
    return C.row_filter(_current(spark, data_dir), "less", key)


def cells_family_filter(spark: SparkSession, data_dir: str, text: str = "f1") -> DataFrame:
    """Current cells whose family contains ``text``, ignoring case."""
    return C.family_filter(_current(spark, data_dir), text)


def cells_value_filter(spark: SparkSession, data_dir: str, text: str = "Ren") -> DataFrame:
    """Current cells whose value contains ``text``, ignoring case."""
    return C.value_filter(_current(spark, data_dir), text)


def cells_column_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose ``f2:sex`` is ``1`` (or missing), without that column."""
    return C.column_filter(_current(spark, data_dir), "f2", "sex", "equal", b"1")


def cells_filter_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row key below 0000005000 AND ``f2:sex`` = 1 (or missing) AND value containing 'ren'."""
    return C.filter_all(_current(spark, data_dir), "less", "0000005000",
                        "f2", "sex", "equal", b"1", "ren")


def cells_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of the cell table."""
    return C.row_count(_raw(spark, data_dir))


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed people records decoded from the current cells."""
    return C.cells_to_rows(_raw(spark, data_dir))


def cells_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scanned (current) cell copied, versions kept, into a new table."""
    return new_table(spark, _current(spark, data_dir), "cells-copy")


def cells_secondary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name -> row key index over current ``f1:name`` cells."""
    return C.name_index(_current(spark, data_dir))


def _import_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.import_lines(landed(read_table(spark, data_dir, "landing_lines"), IMPORT_PREFIX))


def _newer_puts(table: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells stamped as one batch of puts, newer than all that the table holds."""
    newest = table.agg(F.max("version")).first()[0]
    return C.stamp(cells, max(_now_ms(), (newest or 0) + 1))


def _loaded(table: DataFrame, puts: DataFrame) -> DataFrame:
    """The current cells of a table that a batch of puts has set."""
    return (C.current_cells(table).join(puts.select(*C.CELL_KEY).distinct(), C.CELL_KEY, "left_semi")
            .select("row_key", "family", "qualifier", "value"))


def cells_import_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rowkey,name,age`` lines put as ``f1`` cells into the cell table; returns the
    cells they set."""
    table = _stored_cells(spark, data_dir)
    puts = _newer_puts(C.read_ranges(spark, table), _import_cells(spark, data_dir))
    return _loaded(put_beside(spark, table, puts, "cells-import"), puts)


def cells_bulk_load(spark: SparkSession, data_dir: str, files: int | None = DEFAULT_FILES) -> DataFrame:
    """The same import as range-sorted files that join those of the cell table; returns
    the cells loaded."""
    before = C.read_ranges(spark, _stored_cells(spark, data_dir)).drop("range")
    puts = _newer_puts(before, _import_cells(spark, data_dir))
    added = spark.read.parquet(_write_table(spark, puts, "cells-bulk", files))
    return _loaded(before.unionByName(added), puts)


def put_with_index(spark: SparkSession, table: str, index: DataFrame,
                   puts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply puts to a stored cell table and its name index; what changes is written to
    new folders and both are returned read back."""
    after = put_beside(spark, table, puts, "cells-put")
    folder = f"{fresh_dir(spark, 'name-index')}/index"
    C.refresh_name_index(index, after, puts).write.parquet(folder)
    return after, spark.read.parquet(folder)


def people_import_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the people lines into the existing cell table, newer than all it holds, and
    bring its name index up to date; returns each row's name, age and former name."""
    table = _stored_cells(spark, data_dir)
    before = C.read_ranges(spark, table)
    puts = _newer_puts(before, _import_cells(spark, data_dir))
    folder = f"{fresh_dir(spark, 'name-index')}/index"
    C.name_index(before).write.parquet(folder)
    after, _ = put_with_index(spark, table, spark.read.parquet(folder), puts)
    return C.people_names(before, after)


def staff_cells(staff: DataFrame) -> DataFrame:
    """Employees as ``f1`` cells keyed by the 20-digit zero-padded employee number."""
    return C.cells_from_rows(
        staff, F.lpad(F.col("empno").cast("string"), 20, "0"), "f1",
        {"ename": F.col("ename"), "job": F.col("job"),
         "salary": double_text(F.col("salary")), "deptno": F.col("deptno").cast("string")})


def staff_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee records put as cells into the cell table; returns the cells they set."""
    table = _stored_cells(spark, data_dir)
    puts = _newer_puts(C.read_ranges(spark, table), staff_cells(read_table(spark, data_dir, "staff")))
    return _loaded(put_beside(spark, table, puts, "staff-cells"), puts)


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_CURRENT = """
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, value DESC) AS rn
  FROM wide_cells) WHERE rn = 1
"""
_TEXT = "lower(CAST(value AS VARCHAR))"

CELLS_CURRENT_SQL = _CURRENT
CELLS_COPY_SQL = _CURRENT
CELLS_GET_ROW_SQL = f"SELECT * FROM ({_CURRENT}) WHERE row_key = '0000000001'"
CELLS_MULTI_GET_SQL = f"""
SELECT * FROM ({_CURRENT}) WHERE row_key IN
  ('0000000000', '0000000001', '0000000002', '0000000003', '0000000004', '9999999999')
"""
CELLS_RANGE_SCAN_SQL = f"""
SELECT * FROM ({_CURRENT}) WHERE row_key >= '0000000100' AND row_key < '0000001000'
"""
CELLS_ROW_FILTER_LESS_SQL = f"SELECT * FROM ({_CURRENT}) WHERE row_key < '0000005000'"
CELLS_FAMILY_FILTER_SQL = f"SELECT * FROM ({_CURRENT}) WHERE contains(lower(family), 'f1')"
CELLS_VALUE_FILTER_SQL = f"SELECT * FROM ({_CURRENT}) WHERE contains({_TEXT}, 'ren')"
CELLS_COLUMN_FILTER_SQL = f"""
WITH c AS ({_CURRENT})
SELECT * FROM c WHERE row_key NOT IN (
  SELECT row_key FROM c WHERE family = 'f2' AND qualifier = 'sex' AND value <> '1'::BLOB)
AND NOT (family = 'f2' AND qualifier = 'sex')
"""
CELLS_FILTER_ALL_SQL = f"""
WITH c AS ({_CURRENT})
SELECT * FROM c WHERE row_key < '0000005000' AND row_key NOT IN (
  SELECT row_key FROM c WHERE family = 'f2' AND qualifier = 'sex' AND value <> '1'::BLOB)
AND contains({_TEXT}, 'ren')
"""
CELLS_ROW_COUNT_SQL = "SELECT count(DISTINCT row_key) AS rows FROM wide_cells"

_INT = ("CASE WHEN octet_length({v}) = 4 THEN CAST(CASE WHEN ('0x' || hex({v}))::BIGINT >= 2147483648 "
        "THEN ('0x' || hex({v}))::BIGINT - 4294967296 ELSE ('0x' || hex({v}))::BIGINT END AS INTEGER) END")
_STR = "try(decode({v}))"


def _cell(fam: str, qual: str) -> str:
    return f"max(CASE WHEN family = '{fam}' AND qualifier = '{qual}' THEN value END)"


CELLS_TO_ROWS_SQL = f"""
WITH w AS (
  SELECT row_key, {_cell('f1', 'id')} AS id, {_cell('f1', 'name')} AS name,
         {_cell('f1', 'age')} AS age, {_cell('f2', 'sex')} AS sex,
         {_cell('f2', 'address')} AS address, {_cell('f2', 'phone')} AS phone,
         {_cell('f2', 'say')} AS say
  FROM ({_CURRENT}) GROUP BY row_key)
SELECT row_key, {_INT.format(v='id')} AS id, {_STR.format(v='name')} AS name,
       {_INT.format(v='age')} AS age, {_STR.format(v='sex')} AS sex,
       {_STR.format(v='address')} AS address, {_STR.format(v='phone')} AS phone,
       {_STR.format(v='say')} AS say
FROM w
"""

CELLS_SECONDARY_INDEX_SQL = f"""
SELECT try(decode(value)) AS name, row_key FROM ({_CURRENT})
WHERE family = 'f1' AND qualifier = 'name' AND try(decode(value)) IS NOT NULL
"""

_IMPORT = """
WITH l AS (SELECT DISTINCT line FROM landing_lines WHERE starts_with(path, 'landing/people_import/')),
t AS (SELECT regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t FROM l),
f AS (SELECT CASE WHEN rtrim(t, ',') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(t, ','), ',') END AS f FROM t),
c AS (SELECT f[1] AS row_key, 'name' AS qualifier, encode(f[2]) AS value FROM f WHERE len(f) = 3
      UNION ALL
      SELECT f[1], 'age', encode(f[3]) FROM f WHERE len(f) = 3)
SELECT row_key, 'f1' AS family, qualifier, max(value) AS value FROM c GROUP BY row_key, qualifier
"""
CELLS_IMPORT_CSV_SQL = _IMPORT
CELLS_BULK_LOAD_SQL = _IMPORT

PEOPLE_IMPORT_WITH_INDEX_SQL = f"""
WITH o AS (SELECT row_key, qualifier, family, value FROM ({_CURRENT})),
i AS (SELECT * FROM ({_IMPORT})),
n AS (SELECT coalesce(i.row_key, o.row_key) AS row_key, coalesce(i.family, o.family) AS family,
             coalesce(i.qualifier, o.qualifier) AS qualifier, coalesce(i.value, o.value) AS value,
             o.value AS old
      FROM o FULL JOIN i ON o.row_key = i.row_key AND o.family = i.family AND o.qualifier = i.qualifier)
SELECT row_key, max(try(decode(value))) FILTER (WHERE family = 'f1' AND qualifier = 'name') AS name,
       max(value) FILTER (WHERE family = 'f1' AND qualifier = 'age') AS age,
       max(try(decode(old))) FILTER (WHERE family = 'f1' AND qualifier = 'name') AS old_name
FROM n GROUP BY row_key
"""

STAFF_TO_CELLS_SQL = """
WITH s AS (SELECT lpad(CAST(empno AS VARCHAR), 20, '0') AS row_key, ename, job,
                  CAST(salary AS VARCHAR) AS salary, CAST(deptno AS VARCHAR) AS deptno FROM staff)
SELECT row_key, 'f1' AS family, 'ename' AS qualifier, encode(ename) AS value FROM s WHERE ename IS NOT NULL
UNION ALL SELECT row_key, 'f1', 'job', encode(job) FROM s WHERE job IS NOT NULL
UNION ALL SELECT row_key, 'f1', 'salary', encode(salary) FROM s WHERE salary IS NOT NULL
UNION ALL SELECT row_key, 'f1', 'deptno', encode(deptno) FROM s WHERE deptno IS NOT NULL
"""
