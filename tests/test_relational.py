"""General operators and file readers on small made-up inputs."""

from __future__ import annotations

import gzip
import os
import tempfile

from quarry.operators import relational as R
from quarry.streaming.jobs import event_bodies


def test_lines_to_table_types_and_drops_bad_lines(spark):
    lines = spark.createDataFrame(
        [("1\t2\t3.5\t100",), ("userId\tmovieId\trating\ttimestamp",), ("1\t2\t3.5",),
         ("  4\t5\t1\t7\t\t\r",), ("x\t2\t3\t4",)], "line STRING")
    out = R.lines_to_table(lines, "\t", "userId INT, itemId INT, rating DOUBLE, ts BIGINT")
    assert sorted(map(tuple, out.collect())) == [(1, 2, 3.5, 100), (4, 5, 1.0, 7)]


def test_project_filter_distinct_and_sort(spark):
    df = spark.createDataFrame([("a", 2), ("b", 2), ("a", 2), ("c", 5)], "word STRING, count BIGINT")
    assert R.project_filter(df, ["word"], "count > 2").collect()[0].word == "c"
    assert R.distinct_rows(df).count() == 3
    assert [r.word for r in R.sort_counts(R.distinct_rows(df)).collect()] == ["c", "a", "b"]
    assert [r.word for r in R.sort_counts(R.distinct_rows(df), ascending=True).collect()] == ["a", "b", "c"]


def test_event_bodies_decode_bytes(spark):
    # Made-up agent events, one with an invalid byte.
    ev = spark.createDataFrame([({"h": "1"}, bytearray(b"hello")), ({}, bytearray(b"a\xffb"))],
                               "headers MAP<STRING,STRING>, body BINARY")
    assert [r.line for r in event_bodies(ev).collect()] == ["hello", "a�b"]
