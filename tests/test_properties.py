"""Properties checked against brute-force Python on generated inputs."""

from __future__ import annotations

import json
import random
import re

from pyspark.sql import functions as F
from quarry.operators import  ranking


def test_global_rank_matches_a_sequential_ranking(spark):
    rng = random.Random(3)
    rows = [(f"w{i}", rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "word STRING, n BIGINT").repartition(7)
    ranked = ranking.global_rank(df, [F.desc("n"), F.asc("word")])
    got = sorted((r.rank, r.word) for r in ranked.collect())
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, w) for i, (w, _) in enumerate(want)]


def test_put_cells_matches_sequential_semantics(spark):
    from quarry.operators import cells as C
    rng = random.Random(5)
    keys = [(f"r{i}", "f", q) for i in range(6) for q in ("a", "b")]
    values = [b"x", b"y", b"\x80", b""]
    table = [(*rng.choice(keys), rng.choice(values), rng.randint(1, 4)) for _ in range(40)]
    puts = [(*rng.choice(keys), rng.choice(values), rng.randint(1, 6)) for _ in range(30)]

    def current(rows):
        best = {}
        for r, f, q, v, ver in rows:
            k = (r, f, q)
            if k not in best or (ver, v) > best[k]:
                best[k] = (ver, v)
        return best

    want = current(table + puts)
    schema = C.CELL_SCHEMA
    tdf = spark.createDataFrame([(r, f, q, bytearray(v), ver) for r, f, q, v, ver in table], schema)
    pdf = spark.createDataFrame([(r, f, q, bytearray(v), ver) for r, f, q, v, ver in puts], schema)
    merged = C.put_cells(tdf, pdf)
    got = {(r.row_key, r.family, r.qualifier): (r.version, bytes(r.value)) for r in merged.collect()}
    assert got == want
    again = C.put_cells(merged, pdf)
    assert {(r.row_key, r.family, r.qualifier): (r.version, bytes(r.value))
            for r in again.collect()} == want


def test_worker_liveness_matches_a_sequential_reading(spark):
    import datetime as dt
    from quarry.operators import workers
    rng = random.Random(9)
    t0 = dt.datetime(2025, 3, 3)
    msgs, mid = [], 0
    # Made-up registrations and heartbeats, including unknown and padded ids.
    for w in range(40):
        wid = f"w{w:02d}"
        for _ in range(rng.randint(0, 2)):
            mid += 1
            msgs.append((mid, t0 + dt.timedelta(seconds=rng.randint(0, 50)), "register", wid,
                         rng.choice([1024, 2048, 4096]), rng.choice([2, 4])))
        for _ in range(rng.randint(0, 4)):
            mid += 1
            msgs.append((mid, t0 + dt.timedelta(seconds=rng.randint(0, 60)), "heartbeat",
                         rng.choice([wid, wid + " ", "ghost"]), None, None))
    mid += 1
    msgs.append((mid, t0 + dt.timedelta(seconds=60), "heartbeat", "w00", None, None))
    mid += 1
    msgs.append((mid, t0 + dt.timedelta(seconds=50), "register", "edge", 8192, 8))
    df = spark.createDataFrame(msgs, "msg_id BIGINT, received_at TIMESTAMP, kind STRING, "
                                     "worker_id STRING, memory INT, cores INT")
    as_of = max(m[1] for m in msgs)
    first = {}
    for m in sorted(msgs, key=lambda m: (m[1], m[0])):
        if m[2] == "register" and m[3] not in first:
            first[m[3]] = m
    want = {}
    for wid, reg in first.items():
        beats = [m[1] for m in msgs if m[2] == "heartbeat" and m[3] == wid]
        last = max([reg[1]] + beats)
        want[wid] = [reg[4], reg[5], last, (as_of - last).total_seconds() <= 10, None]
    living = sorted((w for w in want if want[w][3]), key=lambda w: (-want[w][0], w))
    for i, w in enumerate(living, 1):
        want[w][4] = i
    got = {r.worker_id: [r.memory, r.cores, r.last_seen, r.alive, r.alive_rank]
           for r in workers.worker_liveness(df, 10).collect()}
    assert got == want
    assert want["edge"][3] is True
