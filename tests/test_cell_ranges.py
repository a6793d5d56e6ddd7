"""Cell tables stored in key ranges: what a put reads, writes and leaves alone."""

from __future__ import annotations

import os
import random

from quarry.operators import cells as C
from tests.conftest import bag


def files(folder: str) -> dict[str, int]:
    """Data files of a table with the time of their last change."""
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_puts_rewrite_only_the_ranges_they_touch(spark, tmp_path):
    rng = random.Random(4)
    rows = [(f"{k:06d}", "f1", q, bytearray(b"old"), 5) for k in range(0, 4000, 2) for q in ("a", "b")]
    table, folder = spark.createDataFrame(rows, C.CELL_SCHEMA), str(tmp_path / "cells")
    C.write_ranges(table, folder, ranges=8)
    before = files(folder)
    assert len({os.path.dirname(f) for f in before}) == 9  # with that of the first keys

    keys = [rng.randrange(1000, 1200) for _ in range(30)]
    puts = spark.createDataFrame([(f"{k:06d}", "f1", "a", bytearray(b"new"), 5 + k % 3 - 1) for k in set(keys)],
                                 C.CELL_SCHEMA)
    want = bag(C.put_cells(table, puts).collect())
    beside = C.put_in_ranges(spark, folder, puts, str(tmp_path / "beside"))
    assert bag(beside.select(*C.CELL_COLUMNS).collect()) == want
    assert files(folder) == before

    for _ in range(2):  # repeating a put changes nothing
        after = C.put_in_ranges(spark, folder, puts)
        assert bag(after.select(*C.CELL_COLUMNS).collect()) == want
    kept = set(before.items()) & set(files(folder).items())
    assert len(before) - 2 <= len(kept) < len(before)


def test_puts_outside_all_ranges_and_into_an_empty_table(spark, tmp_path):
    puts = spark.createDataFrame([("", "f", "q", bytearray(b"1"), 1), ("zz", "f", "q", bytearray(b"2"), 1)], C.CELL_SCHEMA)
    for name, rows in (("some", [("m", "f", "q", bytearray(b"0"), 1)]), ("none", [])):
        table = spark.createDataFrame(rows, C.CELL_SCHEMA)
        C.write_ranges(table, str(tmp_path / name))
        after = C.put_in_ranges(spark, str(tmp_path / name), puts)
        assert bag(after.select(*C.CELL_COLUMNS).collect()) == bag(table.union(puts).collect())
