"""Column helpers against plain Python models, on generated strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from quarry.functions.text import split_drop_trailing, trim_control, whitespace_words

CONTROL = "".join(chr(i) for i in range(0x21))


def java_split(s: str, sep: str) -> list[str]:
    """JVM String.split on a one-character separator: trailing empties dropped."""
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_ip(s: str):
    parts = s.split(".")
    if len(parts) != 4 or not all(re.fullmatch("[0-9]+", p) for p in parts):
        return None
    nums = [int(p) for p in parts]
    if any(n > 255 for n in nums):
        return None
    return (nums[0] << 24) | (nums[1] << 16) | (nums[2] << 8) | nums[3]


texts = st.lists(st.text(alphabet="ab|, \t\r\n\x00é中", max_size=12), min_size=1, max_size=40)
ips = st.lists(st.one_of(
    st.tuples(*[st.integers(0, 300)] * 4).map(lambda t: ".".join(map(str, t))),
    st.text(alphabet="0123456789. x", max_size=16)), min_size=1, max_size=40)


@settings(max_examples=6, deadline=None)
@given(texts)
def test_split_trim_and_words_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    rows = df.select("s", split_drop_trailing(F.col("s"), "|").alias("p"),
                     split_drop_trailing(F.col("s"), ",").alias("c"),
                     trim_control(F.col("s")).alias("t"),
                     whitespace_words(F.col("s")).alias("w")).collect()
    for r in rows:
        assert r.p == java_split(r.s, "|")
        assert r.c == java_split(r.s, ",")
        assert r.t == r.s.strip(CONTROL)
        assert r.w == re.findall(r"[^ \t\n\x0b\f\r]+", r.s)
