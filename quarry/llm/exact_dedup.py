"""Exact deduplication of texts with built-in functions only.

Copies are merged three times: inside each task, then inside one of several
salted parts of their digest group, then across the parts. Each merge groups by
the full text next to its digest, so equal digests alone never join two texts,
and no task sees more of a large group than its own share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY coalesce(text, '') ORDER BY doc_id DESC) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_groups(docs: DataFrame, salts: int = 16, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical; null counts as empty. The row with the
    largest id of a group stays (a null id never beats another). If that id
    occurs in several rows of one group, each of them is marked ``kept``;
    ``keep_one_of_each`` returns one row per group in that case too. Other columns of
    ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
    hashed = texts.select("id", "body", F.sha2("body", 256).alias("digest"),
                          F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"))
    parts = hashed.groupBy("digest", "salt", "body").agg(
        F.max("id").alias("keep"), F.count("*").alias("rows"))
    winners = parts.groupBy("digest", "body").agg(
        F.max("keep").alias("keep_id"), F.sum("rows").alias("group_size"))
    rows = texts.select("id", F.sha2("body", 256).alias("text_sha256"))
    return (rows.join(winners.select("digest", "keep_id", "group_size"),
                      F.col("text_sha256") == F.col("digest"))
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def keep_one_of_each(docs: DataFrame, salts: int = 16, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One whole row of ``docs`` per distinct text: that with the largest id.

    Null and empty texts form one group. Ties between rows with the same id and
    text are broken by the other columns, which must be orderable.
    """
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("body"),
                        F.struct(F.col(id_col).alias("_id"),
                                 *(F.col(c) for c in docs.columns if c != text_col),
                                 F.col(text_col).isNotNull().alias("_has_text")).alias("row"))
    hashed = texts.select("body", "row", F.sha2("body", 256).alias("digest"),
                          F.pmod(F.xxhash64("row"), F.lit(salts)).alias("salt"))
    parts = hashed.groupBy("digest", "salt", "body").agg(F.max("row").alias("row"))
    winners = parts.groupBy("digest", "body").agg(F.max("row").alias("row"))
    return winners.select(*(
        F.when(F.col("row._has_text"), F.col("body")).alias(c) if c == text_col
        else F.col("row")[c].alias(c) for c in docs.columns))
