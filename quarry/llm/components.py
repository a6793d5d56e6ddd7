"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """For ``links`` (``a``, ``b``), each linked node with the least node it can reach.

    Returns ``node`` and ``root``; a root is listed too. Every pass hangs larger
    neighbours, then smaller ones, below the least node known (large-star and
    small-star), so hubs never gather their neighbours in one task, and chains
    shrink by half. Repeated links and links to oneself do no harm.
    """
    links = reliable_checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                .where("a <> b").distinct())
    before = _signature(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        larger = (both.join(least, F.col("a") == F.col("node")).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        hung = larger.join(least, F.col("a") == F.col("node"))
        links = reliable_checkpoint(
            hung.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("node", "m")).distinct())
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
