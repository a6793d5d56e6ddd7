"""Rankings: top-n per group, top-k overall and a gapless rank over a total order.

Top-n per group filters directly on ``row_number``, which Spark turns into a
``WindowGroupLimit`` applied on each task before the shuffle: only n rows per
key and task cross the network however hot the key. The global rank never
pulls all rows into one task: rows are range-partitioned by the sort, numbered
inside each partition, and shifted by the sizes of the partitions before
them (a table with one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group in the given order, ranked 1..n; ties are
    separate rows, broken arbitrarily unless ``order`` is total."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which should be total), ranked 1..k.

    The limit plans as a per-task top-k followed by a k-row merge; the rank
    is then numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """A 1-based, gapless position of every row in a total ``order``, fully distributed.

    The sorted rows are stored once with their partition number. Sizes and
    numbers both read that copy, so no row changes its partition in between.
    """
    sorted_df = reliable_checkpoint(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    # One row per partition: a size bound that holds at any data volume.
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
