"""Employees table: a SQL-callable mean aggregate and a lower-case function.

``low`` is a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN lower(s)``):
registered under a name for SQL and the DataFrame API alike, yet evaluated in
the JVM with Unicode case mapping, with no Python worker. Nulls pass through.

``avg_sal`` is registered as a pandas aggregate that merges partial
``(total, count)`` pairs. Called on raw rows as ``avg_sal(salary, 1)`` it is a
plain mean; the department job calls it on salted partial sums, so each call
sees at most ``salt_buckets`` rows however large a department is, and the heavy
lifting is Spark's built-in partial aggregation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


@F.pandas_udf(DoubleType())
def _merge_mean(total: pd.Series, count: pd.Series) -> float:
    present = total.notna() & count.notna()
    n = count[present].sum()
    return float(total[present].sum() / n) if n > 0 else None


def register_avg_sal(spark: SparkSession, name: str = "avg_sal"):
    """Register the mean-from-partials aggregate for SQL as ``name(total, count)``."""
    return spark.udf.register(name, _merge_mean)


def register_lower(spark: SparkSession, name: str = "low") -> str:
    """Register Unicode lower-casing as the SQL function ``name``; returns the name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
              "RETURN lower(s)")
    return name


def lower_udf(c: Column | str, name: str = "low") -> Column:
    """Call the registered function from the DataFrame API."""
    return F.call_function(name, F.col(c) if isinstance(c, str) else c)


AVG_SALARY_SQL = """
WITH partials AS (
  SELECT deptno, sum(salary) AS total, count(salary) AS n
  FROM {table}
  GROUP BY deptno, pmod(xxhash64(empno), {salt_buckets})
)
SELECT deptno, {fn}(total, n) AS avg_sal
FROM partials
GROUP BY deptno
"""


def avg_salary_by_dept(spark: SparkSession, table: str, salt_buckets: int = 32,
                       fn: str = "avg_sal") -> DataFrame:
    """Mean non-null salary per department (null department its own group),
    computed in SQL with the registered aggregate."""
    register_avg_sal(spark, fn)
    return spark.sql(AVG_SALARY_SQL.format(table=table, salt_buckets=salt_buckets, fn=fn))


def lower_names_sql(spark: SparkSession, table: str, fn: str = "low") -> DataFrame:
    """``empno, ename_lower`` through the SQL-registered function."""
    register_lower(spark, fn)
    return spark.sql(f"SELECT empno, {fn}(ename) AS ename_lower FROM {table}")


def lower_names_df(staff: DataFrame, fn: str = "low") -> DataFrame:
    """``empno, ename_lower`` through the DataFrame API."""
    register_lower(staff.sparkSession, fn)
    return staff.select("empno", lower_udf("ename", fn).alias("ename_lower"))
