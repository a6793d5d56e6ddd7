"""Checks and reports over text files written for the test, plain and gzipped."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile
from urllib.parse import quote

from pyspark.sql import functions as F

from quarry.functions.text import json_text_at


def land(files: dict[str, str]) -> str:
    """Write made-up files as a partitioned write lays them out; names ending in .gz are gzipped."""
    root = tempfile.mkdtemp(prefix="landed-")
    for path, text in files.items():
        folder = os.path.join(root, f"path={quote(path, safe='')}")
        os.makedirs(folder)
        opener, name = (gzip.open, "part.txt.gz") if path.endswith(".gz") else (open, "part.txt")
        with opener(os.path.join(folder, name), "wb") as file:
            file.write(text.encode())
    return root


HEADER = "a\tb"


def test_json_numbers_keep_their_text(spark):
    lines = ['{"a":{"b":3.50}}', '{"a": {"b" : -1E5 } }', '{"x":"3.50 \\" 4","a":{"b":"7.10"}}', '{"a":{"b":[1.0]}}',
             '{"a":{"b":true}}', '{"9":1.0,"a":{"b":12345678901234567890.10}}', "{}",
             '{"t":"' + 'long \\n text 1.0 ' * 3000 + '","a":{"b":0.0}}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    rows = df.select("i", json_text_at(F.col("line"), "$.a.b").alias("v")).orderBy("i").collect()
    assert [r.v for r in rows] == ["3.50", "-1E5", "7.10", "[1.0]", "true", "12345678901234567890.10", None, "0.0"]
