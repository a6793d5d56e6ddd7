"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of the hashes of a text's word shingles
have it, so similar texts differ in few bits. Distinct fingerprints are dealt to the
leaves of vantage-point trees grown over a sample of them; what is within reach
meets in a leaf, and each leaf reports links that connect its groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.vantage_trees import forest, linked
from quarry.session import fresh_dir

SEED = 42
SHARD_SIZE = 2048  # fingerprints at home in one leaf, more once the sample reaches its bound
SAMPLE_SHARE = 1 / 16
MAX_SAMPLE = 1 << 22  # 32 MB of fingerprints
CHUNK = 1 << 16  # hashes whose bits are counted at once


def fingerprint(text: bytes, n: int = 3) -> int:
    """The fingerprint of a text's ``n``-word shingles, repeats included, with A-Z as a-z.

    Words are runs without ASCII white space. Fewer than ``n`` words are one shingle;
    without words the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = min(n, len(words))
    length = np.fromiter(map(len, words), np.int64, len(words))
    stop = np.cumsum(length + 1) - 1
    text, digest = b" ".join(words), xxhash.xxh64_intdigest
    spans = zip((stop - length).tolist(), stop[n - 1:].tolist())
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in spans), "<u8", len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[start:start + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, n: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id`` and ``print``, the fingerprint as a signed number. A null text has no words."""
    def scan(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t or b"", n) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return docs.select(F.col(id_col).alias("id"),
                       F.arrow_udf(scan, "bigint")(F.col(text_col).cast("binary")).alias("print"))


def _dealt(prints: DataFrame, radius: int) -> DataFrame:
    """Every distinct ``print`` in each leaf (``shard``) where it is at home or a ``guest``."""
    count = prints.count()
    share = min(SAMPLE_SHARE, MAX_SAMPLE / max(count, 1))
    sample = prints.select("print").sample(share, seed=SEED).toArrow()["print"].to_numpy().view(np.uint64)
    trees = forest(sample, max(int(SHARD_SIZE * share), 64), radius)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = batch.column(0).to_numpy().view(np.uint64)
            for number, tree in enumerate(trees):
                for leaf, here, visiting in tree.places(home, home[:0]):
                    shard = np.full(len(here) + len(visiting), leaf * len(trees) + number)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard), pa.array(np.concatenate([here, visiting]).view(np.int64)),
                         pa.array(np.arange(len(shard)) >= len(here))], names=["shard", "print", "guest"])

    return prints.select("print").mapInArrow(deal, "shard bigint, print bigint, guest boolean")


def near_duplicates(docs: DataFrame, n: int = 3, radius: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Two rows link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the least id reachable by links. Texts that are null or
    without words have fingerprint zero and link like any other. Null ids never
    become a component's id unless it has no other. Rows may repeat. Other columns of
    ``docs`` are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "simhash")
    fingerprints(docs, n, id_col, text_col).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy("print").agg(F.min("id").alias("least")).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")

    def links(shard: pa.Table) -> pa.Table:
        prints, guest = shard["print"].to_numpy().view(np.uint64), shard["guest"].to_numpy()
        a, b = linked(prints[~guest], prints[guest], radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    grouped = components(_dealt(prints, radius).groupBy("shard").applyInArrow(links, "a bigint, b bigint"))
    placed = prints.join(grouped, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    # Stored, so that the last join can split a fingerprint that very many rows share.
    placed.join(least, "root").select("print", "component_id").write.parquet(f"{folder}/components")
    return (rows.join(spark.read.parquet(f"{folder}/components"), "print")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))
