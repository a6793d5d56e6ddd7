"""Groups of documents whose sets of word n-grams are similar.

Equal sets are one class from the start. The n-grams of a class are put in one
global order, rarest first, and only a short prefix is indexed: similar sets must
share an n-gram there. Pairs that meet pass a length, a positional and a suffix
filter before their full sets are compared, once per pair.

To find groups without comparing all pairs of a large one, classes are first
compared with a few leaders of each n-gram. What these links connect is one
component, and only pairs between different components remain to be checked. Where
very many classes share an n-gram, that happens in blocks inside the tasks, which
return just the pairs that pass the filters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import set_aside
from quarry.llm.components import components
from quarry.llm.hashing import mix, word_hashes
from quarry.llm.repeats import with_row_key
from quarry.session import fresh_dir

BUCKETS = 1 << 18  # n-grams are counted by the first 18 bits of their hash, in a table of fixed size
BROADCAST_ROWS = 1_000_000  # rows of two numbers, some 50 MB; more than that is joined by a shuffle
SIGNS = 1024  # the suffix filter compares whether an odd number of n-grams falls into each of these hash ranges
FEW = 32  # classes that share an n-gram are joined as rows up to this number, beyond it in blocks
BLOCK = 1024  # classes on each side of a block


def ngram_set(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text, with A-Z in lower case.

    A text of fewer than ``n`` words has its whole word sequence as its one n-gram.
    """
    words = word_hashes(text, lower=True)
    size = min(n, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mix(total) + words[k:len(words) - size + 1 + k]
    return np.unique(mix(total))


def _bucket_counts(texts: DataFrame, n: int) -> np.ndarray:
    """How many n-grams of all documents fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            sets = [ngram_set(t or b"", n) >> np.uint64(46) for t in batch.column(0).to_pylist()]
            total += np.bincount(np.concatenate(sets or [[]]).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    summed = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = summed.toArrow()
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def _needed(size: Column, other: Column, percent: int) -> Column:
    """The least overlap with which two sets of these sizes are similar."""
    return F.ceil(percent * (size + other) / F.lit(100 + percent))


def _scan(docs: DataFrame, counts: np.ndarray, n: int, percent: int) -> DataFrame:
    """Per row: class of its set, set size, indexed prefix and its signs, 64 in a number."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, sizes, prefixes, signs = [], [], [], []
            for text in batch.column(2).to_pylist():
                grams = ngram_set(text or b"", n)
                size = len(grams)
                keep = size - -(-percent * size // 100) + 1 if size else 0
                order = np.argsort(counts[(grams >> np.uint64(46)).astype(np.int64)], kind="stable")
                classes.append(int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(),
                                              "big", signed=True))
                sizes.append(size)
                prefixes.append(grams[order[:keep]].view(np.int64))
                odd = np.bincount((grams >> np.uint64(32)).astype(np.int64) * SIGNS >> 32, minlength=SIGNS) & 1
                signs.append(np.packbits(odd).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(signs, pa.list_(pa.int64()))],
                names=["id", "row", "class", "size", "prefix", "signs"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"id {id_type}, row bigint, class bigint, size bigint, "
                                 "prefix array<bigint>, signs array<bigint>")


def _filtered(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (``a``, ``b``) that the suffix filter cannot rule out.

    ``pairs`` holds ``class``, ``size``, ``pos`` of one side and ``other``,
    ``other_size``, ``other_pos`` of the other.
    """
    needed = _needed(F.col("size"), F.col("other_size"), percent)
    long_enough = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    reachable = F.least(F.col("size") - F.col("pos"), F.col("other_size") - F.col("other_pos")) >= needed
    met = (pairs.where((F.col("class") != F.col("other")) & long_enough & reachable)
           .select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct())
    sides = [classes.select(F.col("class").alias(s), F.col("size").alias(f"{s}_size"),
                            F.col("signs").alias(f"{s}_signs")) for s in ("a", "b")]
    apart = F.aggregate(F.zip_with("a_signs", "b_signs", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                        lambda total, x: total + x)
    allowed = F.col("a_size") + F.col("b_size") - 2 * _needed(F.col("a_size"), F.col("b_size"), percent)
    return met.join(sides[0], "a").join(sides[1], "b").where(apart <= allowed).select("a", "b")


def _met_in_blocks(grams: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (``a``, ``b``) of different components that share an n-gram and pass all filters.

    ``grams`` holds ``home``, the component that most ``members`` of an n-gram belong to.
    The ``strangers`` to it are compared with all members, each block of the ones with
    each block of the others.
    """
    parts, outer = (F.ceil(F.col(c) / BLOCK) for c in ("members", "strangers"))
    spot = F.xxhash64("class")
    rows = grams.join(classes.select("class", "signs"), "class")
    columns = ["class", "size", "pos", "root", "signs"]
    sides = (rows.select("gram", F.explode(F.sequence(F.lit(0), outer - 1)).alias("outer"),
                         F.pmod(spot, parts).alias("part"), F.lit(False).alias("stranger"), *columns)
             .unionByName(rows.where("root <> home").select(
                 "gram", F.pmod(spot, outer).alias("outer"),
                 F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(True).alias("stranger"), *columns)))

    def compare(block: pa.Table) -> pa.Table:
        name, size, pos, root, stranger = (block[c].to_numpy() for c in ("class", "size", "pos", "root", "stranger"))
        signs = block["signs"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(name), -1)
        members, found = np.flatnonzero(~stranger), [np.zeros((2, 0), np.int64)]
        for one in np.flatnonzero(stranger):
            both = size[members] + size[one]
            needed = -(-percent * both // (100 + percent))
            reachable = np.minimum(size[members] - pos[members], size[one] - pos[one]) >= needed
            likely = np.flatnonzero(reachable & (root[members] != root[one]))
            apart = np.bitwise_count(signs[members[likely]] ^ signs[one]).sum(1, dtype=np.int64)
            others = name[members[likely[apart <= (both - 2 * needed)[likely]]]]
            found.append(np.stack([np.minimum(others, name[one]), np.maximum(others, name[one])]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    return sides.groupBy("gram", "outer", "part").applyInArrow(compare, "a bigint, b bigint").distinct()


def _verified(pairs: DataFrame, source: DataFrame, classes: DataFrame, n: int, percent: int,
              folder: str) -> DataFrame:
    """The pairs whose full sets are similar. Only texts that occur in a pair are kept for it."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    classes.select("class", "row").join(wanted, "class").write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")
    if wanted.count() <= BROADCAST_ROWS:  # then texts need not be shuffled to find those wanted
        wanted = F.broadcast(wanted)
    (source.join(wanted, "row").select("class", "text")
     .dropDuplicates(["class"]).write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")

    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            x, y = ngram_set(x, n), ngram_set(y, n)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    udf = F.arrow_udf(similar, "boolean")
    return (pairs.join(texts.select(F.col("class").alias("a"), F.col("text").alias("a_text")), "a")
            .join(texts.select(F.col("class").alias("b"), F.col("text").alias("b_text")), "b")
            .where(udf("a_text", "b_text")).select("a", "b"))


def _with_strangers(placed: DataFrame) -> DataFrame:
    """The n-grams whose classes are of several components (``root``), with the component of
    most of them (``home``), the number of ``members`` and that of ``strangers`` to the home.

    All counts come from one shuffle by n-gram.
    """
    of_gram, of_root = Window.partitionBy("gram"), Window.partitionBy("gram", "root")
    return (placed.repartition("gram").withColumn("n", F.count("*").over(of_root))
            .withColumn("most", F.max(F.struct("n", "root")).over(of_gram))
            .withColumn("members", F.count("*").over(of_gram))
            .select("gram", "class", "size", "pos", "root", F.col("most.root").alias("home"), "members",
                    (F.col("members") - F.col("most.n")).alias("strangers")).where("strangers > 0"))


def _heads(grams: DataFrame, count: int) -> DataFrame:
    """``count`` classes of each n-gram, the same ones wherever they occur."""
    ranked = [F.min(F.struct(F.xxhash64("class", F.lit(k)), "class", "size", "pos", "root"))
              for k in range(count)]
    return (grams.groupBy("gram").agg(F.array(*ranked).alias("heads"))
            .select("gram", F.explode("heads").alias("head")).select("gram", "head.*"))


def _others(side: DataFrame) -> DataFrame:
    return side.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("size", "pos", "root")),
                       F.col("class").alias("other"))


def similar_groups(docs: DataFrame, n: int = 3, percent: int = 90, leaders: int = 3,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_shingles`` and ``component_id``.

    Two documents link when the sets of their word ``n``-grams have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the least id
    reachable by links. Texts without words link with nothing, not even each
    other. Repeated rows are equal sets. Null ids never become a component's id
    unless it has no other. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "similar")
    source = with_row_key(docs, id_col, text_col).select(
        F.col(id_col).alias("id"), F.col("_row").alias("row"), F.col(text_col).cast("binary").alias("text"))
    counts = _bucket_counts(source.select("text"), n)
    _scan(source, counts, n, percent).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    # A set can only be similar to another one if one more or one fewer n-gram is still enough.
    indexed = (rows.where(100 * F.col("size") >= percent * (F.col("size") + 1))
               .select("class", "size", "row", "prefix").dropDuplicates(["class"]))
    grams = indexed.select("class", "size", F.posexplode("prefix").alias("pos", "gram"))
    (grams.withColumn("n", F.count("*").over(Window.partitionBy("gram"))).where("n > 1").drop("n")
     .write.parquet(f"{folder}/grams"))
    grams = spark.read.parquet(f"{folder}/grams")
    classes = rows.select("class", "size", "row", "signs").join(
        grams.select("class").distinct(), "class", "left_semi").dropDuplicates(["class"])
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    # First every class meets a few leaders of each n-gram, then those left outside the largest
    # component meet all classes of other components.
    placed = grams.withColumn("root", F.col("class"))
    for step, heads in enumerate((leaders, None)):
        mixed = _with_strangers(placed)
        few = mixed if heads else mixed.where(F.col("members") <= FEW)
        others = _heads(mixed, heads) if heads else few
        met = few.where("root <> home").join(_others(others), "gram").where("root <> other_root")
        pairs = _filtered(met, classes, percent)
        if not heads:
            many = mixed.where(F.col("members") > FEW)
            pairs = pairs.union(_met_in_blocks(many, classes, percent)).distinct()
        links = _verified(pairs, source, classes, n, percent, f"{folder}/{step}")
        links.write.parquet(f"{folder}/links/step={step}")
        grouped = components(spark.read.parquet(f"{folder}/links").select("a", "b"))
        placed = (grams.join(grouped, F.col("class") == F.col("node"), "left")
                  .select("gram", "class", "size", "pos", F.coalesce("root", "class").alias("root")))

    roots = rows.join(grouped, F.col("class") == F.col("node"), "left").select(
        "id", "size", "class", F.coalesce("root", "class").alias("root"))
    least = (roots.where("size > 0").groupBy(F.col("root").alias("of")).agg(F.min("id").alias("least")))
    return roots.join(least, F.col("root") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the least id of their group of similar texts.

    Rows without words stay. Of different texts with one id a hash of the text
    decides; rows that are equal in both stay together.
    """
    docs, given = set_aside(docs, id_col, text_col)
    keyed = docs.withColumn("_key", F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    groups = similar_groups(keyed.select("_key", text_col), n, percent, id_col="_key", text_col=text_col)
    kept = groups.where(F.col("_key") == F.col("component_id")).select("_key")
    return keyed.join(kept, "_key", "left_semi").select(*given)
