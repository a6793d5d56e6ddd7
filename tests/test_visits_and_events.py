import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators.cells import name_index, stamp, write_ranges
from quarry.operators.messages import escape_breaks, unescape_breaks
from quarry.operators.weblog import MONTH_ABBREVIATIONS, visits
from quarry.plans import cells, streams
from quarry.session import read_table
from tests.conftest import bag


def expected_visits(lines):
    """Visits found line by line."""
    per_ip = defaultdict(list)
    for line in lines:
        f = line.strip("".join(map(chr, range(33)))).encode().split()
        if len(f) < 11:
            continue
        try:
            day, month, rest = f[3].decode()[1:].split("/")
            text = f"{day}/{MONTH_ABBREVIATIONS.index(month) + 1}/{rest} {f[4].decode()[:-1]}"
            at = dt.datetime.strptime(text, "%d/%m/%Y:%H:%M:%S %z").astimezone(dt.timezone.utc)
        except ValueError:
            continue
        per_ip[f[0].decode()].append((at, f[10].decode()))
    out = []
    for ip, hits in per_ip.items():
        visit = None
        for at, referrer in sorted(hits):
            if visit is None or at - visit[2] > dt.timedelta(minutes=30):
                visit = [ip, at, at, 0, referrer]
                out.append(visit)
            visit[2] = at
            visit[3] += 1
    return out


def test_a_visit_goes_on_over_midnight_and_for_exactly_half_an_hour(spark):
    line = '1.1.1.1 - - [{}/Mar/2025:{} +0000] "GET / HTTP/1.1" 200 1 "{}"'
    times = [("01", "23:50:00", "b"), ("01", "23:50:00", "a"), ("02", "00:20:00", "c"), ("02", "00:50:01", "d"),
             ("31", "24:00:00", "x")]
    df = spark.createDataFrame([(line.format(*t),) for t in times], "line string")
    got = [(r.page_views, r.entry_referrer) for r in visits(df).orderBy("started").collect()]
    assert got == [(3, '"a"'), (1, '"d"')]


def test_lines_without_a_valid_time_belong_to_no_visit(spark):
    # Made-up lines: a month that does not exist, a day that does not, text behind the time, no offset, a short line.
    line = '1.1.1.1 - - [{} "GET / HTTP/1.1" 200 1 "-"'
    times = ["01/Foo/2025:10:00:00 +0000]", "31/Feb/2025:10:00:00 +0000]", "01/Mar/2025:10:00:00x +0000]",
             "01/Mar/2025:10:00:00 ]", "01/Mar/2025:10:00:00"]
    broken = [line.format(t) for t in times]
    df = spark.createDataFrame([(x,) for x in [*broken, None, "", line.format("01/Mar/2025:10:00:00 +0000]")]],
                               "line string")
    assert [(r.ip, r.page_views) for r in visits(df).collect()] == [("1.1.1.1", 1)]
    assert visits(df.where(F.col("line").isin(broken))).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_event_lines_keep_every_event(spark, request, folder):
    data = request.getfixturevalue(folder)
    events = read_table(spark, data, "agent_events").select("received_at", "body").collect()
    want = [(r.received_at, bytes(r.body).decode("utf-8", "replace")) for r in events]
    assert bag(streams.agent_event_lines(spark, data).collect()) == bag(want)


def test_line_breaks_survive_one_line_of_text(spark):
    texts = ["a\nb\r\nc", "100%", "%0A", "%250D\r", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("e", escape_breaks(F.col("t")))
    rows = df.select("e", unescape_breaks(F.col("e")).alias("back")).collect()
    assert [r.back for r in rows] == texts
    assert not any(c in r.e for r in rows for c in "\r\n")


def test_puts_replace_names_in_table_and_index(spark, tmp_path):
    schema = "row_key string, family string, qualifier string, value binary, version bigint"
    table = spark.createDataFrame([("1", "f1", "name", b"ann", 5), ("2", "f1", "name", b"bo", 5)], schema)
    puts = stamp(spark.createDataFrame([("1", "f1", "name", b"cy"), ("3", "f1", "name", b"di")],
                                       "row_key string, family string, qualifier string, value binary"), 6)
    folder = str(tmp_path / "cells")
    write_ranges(table, folder)
    after, index = cells.put_with_index(spark, folder, name_index(table), puts)
    assert after.count() == 3
    assert bag(index.collect()) == bag([("cy", "1"), ("bo", "2"), ("di", "3")])
