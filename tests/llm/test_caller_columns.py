"""Operators that return the caller's table give back every column, whatever its name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.llm.jaccard import keep_one_of_each_group
from quarry.llm.language import identify_languages
from quarry.llm.suffix_array import remove_repeated_bytes
from quarry.llm.suffix_trees import remove_repeated_passages
from tests.llm.helpers import documents, prose

NAMES = ["_row", "_found", "_passages", "_key", "_others", "_wanted", "_holder", "spans", "cut", "row", "class", "key",
         "a b", "segments"]


@pytest.mark.parametrize("operator", [
    remove_repeated_bytes, remove_repeated_passages, keep_one_of_each_group,
    lambda docs: identify_languages(docs, {"en": b"some words " * 20, "xx": b"zzz " * 50})])
def test_columns_come_back(spark, operator):
    docs = documents(spark, [prose(1, 90), prose(2, 90), None])
    docs = docs.select("*", *(F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in NAMES))
    docs = docs.withColumn("doc_id", F.concat(F.lit("text-"), "doc_id"))
    want = {r.doc_id: r.asDict() for r in docs.collect()}
    rows = [r.asDict() for r in operator(docs).collect()]
    assert len(rows) == 3
    for row in rows:
        assert {c: row[c] for c in docs.columns} == want[row["doc_id"]]
