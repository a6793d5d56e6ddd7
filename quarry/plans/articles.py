"""Article jobs over ``articles``: the rows of exported spreadsheets."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import articles as A
from quarry.operators import cells as C
from quarry.session import fresh_dir, read_table, reliable_checkpoint


def articles_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One article record per id, the latest export winning."""
    return A.latest_articles(read_table(spark, data_dir, "articles"))


def dual_load(spark: SparkSession, rows: DataFrame, cell_table: DataFrame | None = None):
    """Load article rows into a new cell table and a new search index.

    The article records are checkpointed once to the shared folder and both
    loads read that copy, so the input is read a single time. Returns
    ``(articles, cells, postings)`` read back from what was written.
    """
    articles = reliable_checkpoint(A.latest_articles(rows))
    root = fresh_dir(spark, "articles")
    puts = C.stamp(A.article_cells(articles), int(time.time() * 1000))
    base = cell_table if cell_table is not None else C.empty_cells(spark)
    C.write_sorted_ranges(C.put_cells(base, puts), f"{root}/cells", mode="errorifexists")
    A.article_postings(articles).write.parquet(f"{root}/postings")
    return (articles, spark.read.parquet(f"{root}/cells"),
            spark.read.parquet(f"{root}/postings"))


def articles_dual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells written by loading the articles into both stores."""
    _, cells, _ = dual_load(spark, read_table(spark, data_dir, "articles"))
    return cells.select("row_key", "family", "qualifier", "value")


def articles_search_then_fetch(spark: SparkSession, data_dir: str, term: str = "ka") -> DataFrame:
    """Title search for ``term``, then each hit's content from the cell table."""
    articles, cells, postings = dual_load(spark, read_table(spark, data_dir, "articles"))
    return A.search_then_fetch(postings, articles, cells, term)
