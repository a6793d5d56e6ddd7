"""Parsers on small inputs full of odd rows.

Every row here is made up for the tests, the deliberately broken ones included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import lines, messages, weblog
from quarry.operators.messages import MESSAGE_SCHEMA
from quarry.streaming import jobs as J


def _lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "line STRING")


def test_access_log_parser_keeps_only_lines_with_a_referrer(spark):
    ok = '1.2.3.4 - - [03/Mar/2025:08:06:32 +0800] "GET /a HTTP/1.1" 200 5 "-" "curl"'
    texts = [ok, "\t " + ok + "\r", ok[:40], "",
             '5.6.7.8 - - [03/Mar/2025:08:06:32 +0800] "POST /b HTTP/1.1" 200 5 "http://r x" "ua"']
    got = [tuple(r) for r in weblog.parse_access_log(_lines(spark, texts)).drop("time_field").collect()]
    assert got == [("1.2.3.4", "GET", "/a", '"-"'), ("1.2.3.4", "GET", "/a", '"-"'),
                   ("5.6.7.8", "POST", "/b", '"http://r')]


def test_order_parser_sets_aside_bad_messages(spark):
    ts = dt.datetime(2025, 3, 3)
    values = [b"o1,7,12.50", b"  o2 , 3 , 4.5 \r\n", b"o3,7,12.5,extra", b"o4,x,1", b"o5,7,",
              b"o6,,1", b"o7,99999999999,1", b"o8,1,1e400", b"o9,2,3\xff", b"o1,7,12.50"]
    rows = [(None, bytearray(v), "orders", 0, i, ts, 0) for i, v in enumerate(values)]
    rows.append(rows[0])  # a redelivered copy of offset 0
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    ok = sorted((r.offset, r.order_id, r.province_id, r.order_price)
                for r in messages.parse_orders(messages.dedupe_messages(df)).collect())
    assert ok == [(0, "o1", 7, 12.5), (1, "o2", 3, 4.5), (9, "o1", 7, 12.5)]
    bad = sorted(r.offset for r in messages.order_rejects(messages.dedupe_messages(df)).collect())
    assert bad == [2, 3, 4, 5, 6, 7, 8]


def test_pairs_and_ratings_parsers(spark):
    pairs = lines.parse_pairs(_lines(spark, ["a 1", " a\t-2 \r", "a 1 2", "b x", "b 3000000000", "c +4", ""]))
    assert sorted(map(tuple, pairs.collect())) == [("a", -2), ("a", 1), ("c", 4)]
    rl = spark.createDataFrame([("p", 1, "userId\titemId\trating\ttimestamp"), ("p", 2, "1\t2\t3.5\t100\r"),
                                ("p", 3, "1\t2\t3"), ("p", 4, "1\t2\tx\t4"), ("p", 5, "1\t2\t3\t4\t\t")],
                               "path STRING, line_no BIGINT, line STRING")
    got = sorted(tuple(r) for r in lines.parse_ratings(rl).collect())
    assert got == [("p", 2, 1, 2, 3.5, 100), ("p", 5, 1, 2, 3.0, 4)]


def test_console_report_prints_batch_time_and_rows(spark, capsys):
    df = spark.createDataFrame([(1, 2.0)], "province_id INT, total DOUBLE")
    J.console_report(df, 7)
    J.console_report(df.where(F.lit(False)), 8)
    out = capsys.readouterr().out
    assert "batch 7" in out and "province_id" in out
    assert "batch 8" in out and out.count("province_id") == 1


def test_per_batch_word_counts_do_not_carry_over(spark):
    b1 = J.batch_word_counts(_lines(spark, ["a b", "a"]), 0)
    b2 = J.batch_word_counts(_lines(spark, ["a"]), 1)
    got = sorted(tuple(r) for r in b1.unionByName(b2).collect())
    assert got == [("a", 1, 1), ("a", 2, 0), ("b", 1, 0)]


def test_local_hour_ignores_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = _lines(spark, ["[09/Mar/2025:02:30:15", "[31/Feb/2025:01:00:00", "[x]", "[10/Mar/2025:23:59:59"])
        got = [r.h for r in df.select(weblog.local_hour(F.col("line")).alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(2025, 3, 9, 2), None, None, dt.datetime(2025, 3, 10, 23)]
