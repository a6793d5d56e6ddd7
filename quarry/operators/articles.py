"""Article records from exported spreadsheets, loaded into both the cell table
and the search index, and searched by title then fetched by row key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import utf8_or_null
from quarry.operators import cells as C
from quarry.operators import documents as D

ARTICLE_FIELDS = ["title", "origin", "time", "read_count", "content"]
# Cell qualifiers of the article family, by article field.
ARTICLE_QUALIFIERS = {"title": "title", "origin": "from", "time": "time",
                      "read_count": "readCount", "content": "content"}


def latest_articles(rows: DataFrame) -> DataFrame:
    """One record per article id: ids ``17`` and ``17.0`` are the same article,
    the row of the greatest workbook then row number wins, cells are kept as
    stored text (nulls included)."""
    keyed = (rows.where(F.col("id").isNotNull())
             .withColumn("article_id", F.regexp_replace("id", r"\.0$", "")))
    best = keyed.groupBy("article_id").agg(
        F.max(F.struct("workbook", "row_num", *ARTICLE_FIELDS)).alias("r"))
    return best.select("article_id", *[F.col(f"r.{f}").alias(f) for f in ARTICLE_FIELDS])


def article_cells(articles: DataFrame, family: str = "article") -> DataFrame:
    """One cell per non-null article field, keyed by article id."""
    return C.cells_from_rows(articles, F.col("article_id"), family,
                             {q: F.col(f) for f, q in ARTICLE_QUALIFIERS.items()})


def article_postings(articles: DataFrame) -> DataFrame:
    """Postings of the analysed ``title`` and ``content`` fields."""
    return D.build_postings(articles.withColumnRenamed("article_id", "doc_id"),
                            ["title", "content"])


def search_then_fetch(postings: DataFrame, articles: DataFrame, cells: DataFrame,
                      term: str, family: str = "article") -> DataFrame:
    """``article_id, title, content``: articles whose title has ``term``, each with
    its content fetched from the cell table (null when the cell is missing)."""
    hits = D.term_hits(postings, "title", term).select(F.col("doc_id").alias("article_id"))
    titled = articles.join(hits, "article_id", "left_semi").select("article_id", "title")
    content = (cells.where((F.col("family") == family) & (F.col("qualifier") == "content"))
               .select(F.col("row_key").alias("article_id"),
                       utf8_or_null(F.col("value")).alias("content")))
    return titled.join(content, "article_id", "left")
