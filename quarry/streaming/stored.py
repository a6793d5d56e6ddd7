"""A stored table that a stream keeps up to date: one current row per key.

The keys are spread over parts. A batch merges its rows into the parts that they
touch and writes those anew to its own folder, ``<table>/batch=<n>/part=<p>``; the
table is the newest finished folder of every part. So nothing that a reader may be
reading is overwritten, and a batch that is retried after a failure starts from the
same state as before and replaces only its own folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from quarry.session import hadoop_path

PARTS = 32


def _numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The values of the subfolders ``name=<number>``, in order."""
    place, system = hadoop_path(spark, folder)
    if not system.exists(place):
        return []
    names = [f.getPath().getName() for f in system.listStatus(place) if f.isDirectory()]
    return sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}="))


def newest_parts(spark: SparkSession, table: str, before: int | None = None) -> dict[int, int]:
    """For every part, the last finished batch (earlier than ``before``) that wrote it."""
    newest = {}
    for batch in _numbers(spark, table, "batch"):
        done, system = hadoop_path(spark, f"{table}/batch={batch}/_SUCCESS")
        if (before is None or batch < before) and system.exists(done):
            newest.update(dict.fromkeys(_numbers(spark, f"{table}/batch={batch}", "part"), batch))
    return newest


def read_current(spark: SparkSession, table: str, schema: StructType,
                 parts: dict[int, int] | None = None) -> DataFrame:
    """The rows of the table with their ``part``, or those of the given parts and batches."""
    parts = newest_parts(spark, table) if parts is None else parts
    schema = StructType([*(f for f in schema if f.name != "part")]).add("part", IntegerType())
    if not parts:
        return spark.createDataFrame([], schema)
    files = spark.read.schema(schema).option("basePath", table)
    return files.parquet(*(f"{table}/batch={batch}/part={part}" for part, batch in parts.items()))


def current_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, its row that is last in ``order``."""
    others = [c for c in rows.columns if c not in keys and c not in order]
    last = rows.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("_last"))
    return last.select(*keys, *(F.col("_last")[c].alias(c) for c in (*order, *others)))


def current_table_writer(table: str, keys: Sequence[str], order: Sequence[str],
                         parts: int = PARTS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each batch into ``table``.

    A row replaces that of the same key only if it is later in ``order``, so rows may
    arrive late, again or in any order. ``parts`` must stay the same while the table
    lives. Folders that this run has written go once no part of the table, as it
    stood before the latest batch, is in them.
    """
    written = set()

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = current_rows(batch, keys, order).withColumn(
            "part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")).persist()
        try:
            touched = {r.part for r in changes.select("part").distinct().collect()}
            if not touched:
                return
            before = newest_parts(spark, table, before=batch_id)
            stored = read_current(spark, table, changes.schema,
                                  {p: b for p, b in before.items() if p in touched})
            merged = current_rows(stored.select(*changes.columns).unionByName(changes), ["part", *keys], order)
            (merged.hint("rebalance", "part").write.mode("overwrite").partitionBy("part")
             .parquet(f"{table}/batch={batch_id}"))
        finally:
            changes.unpersist()
        for old in [b for b in written if b < batch_id and b not in before.values()]:
            place, system = hadoop_path(spark, f"{table}/batch={old}")
            system.delete(place, True)
            written.remove(old)
        written.add(batch_id)

    return merge
