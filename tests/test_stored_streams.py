"""Tables that streams keep up to date, over messages and log events made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.operators.messages import MESSAGE_SCHEMA
from quarry.plans import streams
from quarry.session import fresh_dir
from quarry.streaming.jobs import hourly_log_levels
from quarry.streaming.runner import file_stream
from quarry.streaming.stored import current_table_writer, newest_parts, read_current

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def message(order: str, offset: int, minute: int, price: int, partition: int = 0):
    return (None, f"{order},1,{price}".encode(), "orders", partition, offset,
            START + dt.timedelta(minutes=minute), 0)


def land(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_orders_stay_current_over_a_restart(spark):
    root = fresh_dir(spark, "orders-test")

    def run():
        stream = file_stream(spark, f"{root}/in", MESSAGE_SCHEMA, max_files=1)
        table = streams.keep_current_orders(spark, stream, f"{root}/work")
        return {r.order_id: r.order_price for r in table.collect()}

    land(spark, f"{root}/in", [message("a", 1, 5, 10), message("b", 2, 5, 20), message("", 3, 5, 1)])
    land(spark, f"{root}/in", [message("a", 4, 9, 11), message("A", 5, 1, 30)])
    assert run() == {"a": 11, "b": 20, "A": 30}
    assert run() == {"a": 11, "b": 20, "A": 30}
    # An older message that arrives late, a copy, a tie in time, and a new order.
    land(spark, f"{root}/in", [message("a", 6, 8, 99), message("b", 2, 5, 20), message("A", 0, 1, 31, partition=1),
                               message("c", 7, 2, 40)])
    assert run() == {"a": 11, "b": 20, "A": 31, "c": 40}


def test_a_repeated_batch_changes_nothing_and_old_folders_go(spark):
    table = f"{fresh_dir(spark, 'stored-test')}/table"
    write = current_table_writer(table, ["k"], ["at"], parts=4)
    batches = [spark.range(40).select("id", F.lit(n).alias("at"), (F.col("id") % 20).alias("k")) for n in range(4)]

    def rows():
        return sorted(map(tuple, read_current(spark, table, batches[0].schema).select("k", "at", "id").collect()))

    for n, batch in enumerate(batches):
        write(batch, n)
        assert rows() == [(k, n, k + 20) for k in range(20)]
    write(batches[3], 3)
    assert rows() == [(k, 3, k + 20) for k in range(20)]
    assert newest_parts(spark, table) == {p: 3 for p in range(4)}
    assert sorted(os.listdir(table.removeprefix("file:"))) == ["batch=2", "batch=3"]
    # A folder without its success mark is no part of the table.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table}/batch=9/part=0")
    assert rows() == [(k, 3, k + 20) for k in range(20)]


def test_log_entries_per_hour(spark):
    received = START + dt.timedelta(hours=5, minutes=59)

    def event(body, *stamps):
        return received, [("host", "h"), *(("timestamp", s) for s in stamps)], body

    hour = str(int(START.timestamp() * 1000))
    events = [event(b"t INFO shop x", hour), event(b"t INFO shop x", hour), event(b"t INFO shop y\nt ERROR shop", hour),
              event(b" \tt  ERROR\x0bshop", hour, "1"), event(b"t WARN shop \xff", "12", hour), event(b"t WARN shop"),
              event(b"t warn shop"), event(b"t WARN"), event(b""), event(None, hour)]
    schema = "received_at TIMESTAMP, headers ARRAY<STRUCT<name: STRING, value: STRING>>, body BINARY"
    got = (hourly_log_levels(spark.createDataFrame(events, schema))
           .select(F.unix_seconds("hour"), "app", "entries", "warnings", "errors").collect())
    first = int(START.timestamp())
    assert sorted(map(tuple, got)) == [(first, "shop", 3, 0, 1), (first + 5 * 3600, "shop", 2, 2, 0)]
