"""Streams run for real over small made-up files, batch by batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from quarry.operators import messages as M
from quarry.operators.messages import MESSAGE_SCHEMA
from quarry.plans import streams
from quarry.streaming import jobs as J
from quarry.streaming.runner import (batch_folder_writer, file_stream, last_batch, latest_per_key,
                                     read_batches, run_to_end)

WINDOWS = "window_start TIMESTAMP, window_end TIMESTAMP, province_id INT, orders BIGINT"
TOTALS = "province_id INT, total DECIMAL(18,2), orders BIGINT"


def _land(spark, folder, name, rows):
    msgs = [(None, bytearray(v.encode()), "orders", 0, off, ts, 0) for off, v, ts in rows]
    (spark.createDataFrame(msgs, MESSAGE_SCHEMA)
     .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name)))


def _stream(spark, folder):
    return file_stream(spark, folder + "/*", MESSAGE_SCHEMA, max_files=1)


def test_running_totals_emit_all_keys_and_changed_totals_only_changed(spark):
    t0 = dt.datetime(2025, 3, 3)
    root = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(root, "src")
    _land(spark, src, "b1", [(0, "o1,1,10", t0), (1, "o2,2,5", t0)])
    _land(spark, src, "b2", [(2, "o3,1,1", t0), (0, "o1,1,10", t0)])
    for mode in ("complete", "update"):
        out = os.path.join(root, f"out-{mode}")
        run_to_end(J.running_totals(_stream(spark, src)), os.path.join(root, f"ck-{mode}"), mode,
                   foreach_batch=batch_folder_writer(out))
        batches = read_batches(spark, out, TOTALS)
        last = max(r.batch_id for r in batches.select("batch_id").distinct().collect())
        rows = sorted((r.province_id, float(r.total), r.orders)
                      for r in batches.where(f"batch_id = {last}").collect())
        if mode == "complete":
            assert rows == [(1, 11.0, 2), (2, 5.0, 1)]
        else:
            assert rows == [(1, 11.0, 2)]
            final = sorted((r.province_id, float(r.total))
                           for r in latest_per_key(batches, ["province_id"]).collect())
            assert final == [(1, 11.0), (2, 5.0)]


def test_restart_from_checkpoint_counts_nothing_twice(spark):
    t0 = dt.datetime(2025, 3, 3)
    root = tempfile.mkdtemp(prefix="restart-")
    src, ck, out = (os.path.join(root, n) for n in ("src", "ck", "out"))
    _land(spark, src, "p1", [(0, "a,1,1.25", t0), (1, "b,2,2", t0)])
    run_to_end(J.running_totals(_stream(spark, src)), ck, "complete",
               foreach_batch=batch_folder_writer(out))
    _land(spark, src, "p2", [(2, "c,1,3", t0), (1, "b,2,2", t0), (3, "bad", t0)])
    run_to_end(J.running_totals(_stream(spark, src)), ck, "complete",
               foreach_batch=batch_folder_writer(out))
    final = sorted((r.province_id, float(r.total), r.orders)
                   for r in last_batch(read_batches(spark, out, TOTALS)).collect())
    assert final == [(1, 4.25, 2), (2, 2.0, 1)]


def test_sliding_windows_put_a_message_in_one_or_two_windows(spark):
    root = tempfile.mkdtemp(prefix="win-")
    src = os.path.join(root, "src")
    # 00:00:05 lies in [0,6) and [4,10); 00:00:03 only in [0,6).
    _land(spark, src, "b1", [(0, "a,7,1", dt.datetime(2025, 1, 1, 0, 0, 5)),
                             (1, "b,7,1", dt.datetime(2025, 1, 1, 0, 0, 3))])
    out = os.path.join(root, "out")
    run_to_end(J.sliding_counts(_stream(spark, src)), os.path.join(root, "ck"), "update",
               foreach_batch=batch_folder_writer(out))
    rows = sorted((r.window_start.second, r.window_end.second, r.orders)
                  for r in spark.read.parquet(out).collect())
    assert rows == [(0, 6, 2), (4, 10, 1)]


def test_hourly_sales_drop_messages_behind_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="late-")
    src = os.path.join(root, "src")
    h = dt.datetime(2025, 3, 3)
    _land(spark, src, "b1", [(0, "a,1,1", h.replace(hour=10)), (1, "b,1,1", h.replace(hour=13))])
    _land(spark, src, "b2", [(3, "d,1,1", h.replace(hour=12, minute=30))])
    # The watermark is 11:00 after the first batch. With deduplication ahead of the
    # aggregation, late rows are judged by the previous batch's watermark, so a
    # too-late message is dropped from the third batch on.
    _land(spark, src, "b3", [(2, "c,1,1", h.replace(hour=9, minute=30))])
    out = os.path.join(root, "out")
    run_to_end(J.hourly_sales(_stream(spark, src)), os.path.join(root, "ck"), "update",
               foreach_batch=batch_folder_writer(out))
    final = latest_per_key(read_batches(spark, out, WINDOWS), ["window_start", "window_end", "province_id"])
    assert sorted((r.window_start.hour, r.orders) for r in final.collect()) == [(10, 1), (12, 1), (13, 1)]


def test_offset_range_dedupe_is_exact_across_batches(spark):
    import random
    import numpy as np
    from quarry.streaming.dedupe import dedupe_offset_ranges, merge_ranges
    lo, hi = merge_ranges(np.array([0, 10]), np.array([3, 12]), np.array([4, 5, 9, 20, 21, 13]))
    assert list(zip(lo, hi)) == [(0, 5), (9, 13), (20, 21)]
    rng = random.Random(4)
    root = tempfile.mkdtemp(prefix="dedupe-")
    src = os.path.join(root, "src")
    t0 = dt.datetime(2025, 3, 3)
    # Made-up offsets with gaps, redelivered at random in later batches.
    offsets = sorted(rng.sample(range(0, 400), 150))
    seen = []
    for b in range(4):
        fresh = offsets[b * 40:(b + 1) * 40]
        again = rng.sample(seen, min(len(seen), 15)) if seen else []
        seen += fresh
        rows = [(None, bytearray(f"o{o},1,1".encode()), "orders", o % 2, o, t0, 0) for o in fresh + again]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"b{b}"))
    out = os.path.join(root, "out")
    run_to_end(dedupe_offset_ranges(_stream(spark, src)), os.path.join(root, "ck"), "append",
               sink_path=out)
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(out).collect())
    assert got == sorted((o % 2, o) for o in seen)


def test_sliding_windows_with_lateness_drop_windows_behind_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="win-late-")
    src = os.path.join(root, "src")
    t = dt.datetime(2025, 1, 1, 0, 10, 0)
    _land(spark, src, "b1", [(0, "a,7,1", t)])
    _land(spark, src, "b2", [(1, "b,7,1", t + dt.timedelta(seconds=1))])
    # Made up: 40 s older than the newest message, with 10 s of allowed lateness.
    _land(spark, src, "b3", [(2, "c,7,1", t - dt.timedelta(seconds=40))])
    out = os.path.join(root, "out")
    run_to_end(J.sliding_counts(_stream(spark, src), lateness="10 seconds"),
               os.path.join(root, "ck"), "update", foreach_batch=batch_folder_writer(out))
    final = latest_per_key(read_batches(spark, out, WINDOWS), ["window_start", "window_end", "province_id"])
    starts = sorted(r.window_start for r in final.collect())
    assert all(s >= t - dt.timedelta(seconds=10) for s in starts)


def test_intake_cap_changes_batches_not_the_accounting(spark):
    from quarry.operators import messages as M
    root = tempfile.mkdtemp(prefix="cap-")
    src = os.path.join(root, "src")
    t0 = dt.datetime(2025, 3, 3)
    # Made-up messages in three files, with a copy of offset 1 redelivered later.
    _land(spark, src, "f1", [(0, "a,1,1", t0), (1, "b,1,1", t0)])
    _land(spark, src, "f2", [(2, "c,1,1", t0), (1, "b,1,1", t0)])
    _land(spark, src, "f3", [(3, "d,1,1", t0)])
    results = {}
    for cap in (1, None):
        out = os.path.join(root, f"out-{cap}")
        q = run_to_end(M.partition_accounting(M.dedupe_messages(
            file_stream(spark, src + "/*", MESSAGE_SCHEMA, max_files=cap))),
            os.path.join(root, f"ck-{cap}"), "complete", foreach_batch=batch_folder_writer(out))
        batches = len([p for p in q.recentProgress if p["numInputRows"] > 0])
        final = last_batch(read_batches(
            spark, out, "partition INT, messages BIGINT, first_offset BIGINT, last_offset BIGINT"))
        results[cap] = (batches, sorted(map(tuple, final.collect())))
    assert results[1][0] == 3 and results[None][0] == 1
    assert results[1][1] == results[None][1] == [(0, 4, 0, 3)]


def test_archive_keeps_messages_without_a_timestamp(spark, sf001, tmp_path):
    messages = spark.read.parquet(f"{sf001}/order_msgs.parquet").limit(60)
    undated = F.when(F.col("offset") % 3 != 0, F.col("timestamp"))
    messages.withColumn("timestamp", undated).write.parquet(f"{tmp_path}/order_msgs.parquet")
    table = spark.read.parquet(f"{tmp_path}/order_msgs.parquet")
    want = [tuple(r) for r in M.archive_lines(M.dedupe_messages(table)).collect()]
    got = [tuple(r) for r in streams.stream_dated_text_archive(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and None in {day for day, _ in got}


def test_no_batch_exceeds_the_record_cap(spark, tmp_path):
    t0 = dt.datetime(2025, 3, 3)
    # Made-up messages of two partitions, landed in files of ten records.
    rows = [(None, bytearray(b"a,1,1"), "orders", i % 2, i, t0, 0) for i in range(95)]
    folder = str(tmp_path / "files")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(1).write.option("maxRecordsPerFile", 10).parquet(folder)
    got = sorted(map(tuple, streams.capped_ingest(spark, folder, files_per_batch=2).collect()))
    assert got == [(0, 48, 0, 94), (1, 47, 1, 93)]
    query = run_to_end(file_stream(spark, folder, MESSAGE_SCHEMA, max_files=2), str(tmp_path / "ck"),
                       sink_path=str(tmp_path / "out"))
    sizes = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    assert sum(sizes) == 95 and max(sizes) <= 20


@pytest.mark.parametrize("job", [
    streams.stream_province_running_totals, streams.stream_province_changed_totals,
    streams.stream_province_sliding_counts, streams.stream_window_sql, streams.stream_hourly_sales_watermark,
    streams.socket_word_count, streams.stream_dated_text_archive])
def test_streams_without_a_valid_row_give_no_rows(spark, tmp_path, job):
    # A made-up broken message that is no order, and no word file at all.
    bad = [(None, bytearray(b"\xff"), "orders", 0, 1, dt.datetime(2025, 3, 3), 0)]
    spark.createDataFrame(bad, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/order_msgs.parquet")
    spark.createDataFrame([("landing/scores/a", 1, "x 1")], "path STRING, line_no BIGINT, line STRING"
                          ).write.parquet(f"{tmp_path}/landing_lines.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_totals_hold_very_large_amounts_or_fail(spark):
    # Made-up prices: one alone is larger than the column of a total.
    orders = spark.createDataFrame([(1, 9e15), (1, 5.0), (2, 1e17), (2, 5.0)], "province_id INT, order_price DOUBLE")
    assert [str(r.total) for r in M.province_totals(orders.where("province_id = 1")).collect()] == ["9000000000000005.00"]
    with pytest.raises(ArithmeticException):
        M.province_totals(orders).collect()


def test_word_counts_of_files_dealt_to_several_streams(spark, tmp_path):
    # Made-up word files; the third stream has none.
    schema = "path STRING, line STRING"
    for n, stream in ((0, 0), (1, 0), (2, 1)):
        spark.createDataFrame([(f"w{n}", f"a b{n} a"), (f"w{n}", " ")], schema).coalesce(1).write.parquet(
            f"{tmp_path}/{stream}/file={n}")
    found = streams.file_word_counts(spark, *(
        file_stream(spark, f"{tmp_path}/{n}/*", schema, max_files=1) for n in range(3)))
    assert sorted(map(tuple, found.collect())) == sorted(
        row for n in range(3) for row in ((f"w{n}", "a", 2), (f"w{n}", f"b{n}", 1)))
