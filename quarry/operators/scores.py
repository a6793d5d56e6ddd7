"""Per-key score jobs: top n per key, all values per key and a seeded fold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_n_per_group


def top_scores_per_key(pairs: DataFrame, n: int = 3) -> DataFrame:
    """``key, rank, score``: the n largest scores of every key, equal scores kept
    as separate rows."""
    return top_n_per_group(pairs, ["key"], [F.desc("score")], n).select("key", "rank", "score")


def values_by_key(pairs: DataFrame, key: str = "key", value: str = "score",
                  out: str = "scores") -> DataFrame:
    """All values of every key, repeats included, sorted ascending.

    Values are first counted per (key, value), so the shuffle carries one row
    per distinct pair, not one per input row; each key's array is rebuilt from
    those counts.
    """
    counted = pairs.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return (counted.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"),
                                                       F.col("_n").alias("n")))).alias("_vc"))
            .select(key, F.flatten(F.transform(
                "_vc", lambda x: F.array_repeat(x["v"], x["n"].cast("int")))).alias(out)))


def fold_with_seed(df: DataFrame, value: str, seed: int, out: str = "total") -> DataFrame:
    """``seed + sum(value)`` as one row; the seed is added exactly once,
    whatever the partitioning, and an empty input gives the seed."""
    return df.agg((F.lit(seed).cast("bigint")
                   + F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint")))
                  .alias(out))
