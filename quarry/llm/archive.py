"""A content-addressed store of WARC records.

``write_archive`` keeps two tables in one folder: ``contents`` holds every
distinct payload once under its SHA-256 digest, ``records`` holds the exact
header bytes of every record. ``read_archive`` joins them back and checks each
payload against its digest; ``record_bytes`` gives the original record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"


def _header_line(name: str, value: Column) -> Column:
    """One header line; absent (empty) when the value is null. Line breaks inside become spaces."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(CRLF)), F.lit(""))


def _record_id(key: Column) -> Column:
    """A stable ``urn:uuid`` made from the record's key."""
    h = F.md5(key.cast("string"))
    cuts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000,
                  id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` into ``folder``.

    The payload is the body in UTF-8 (null: empty). Of records with equal payloads
    of at least ``min_revisit_bytes`` bytes the one with the largest id is a
    response and the others are revisits of it; smaller ones are all responses.
    Payloads are merged by digest and full content, first inside each task, so a
    page copied very often is shipped a few times only. Rows with the same id and
    payload as the response are responses too. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(body_col).cast("binary"), F.lit(b"")).alias("payload"))
    hashed = rows.withColumn("digest", F.sha2("payload", 256))
    (hashed.groupBy("digest", "payload").agg(F.max("id").alias("last_id"))
     .write.parquet(f"{folder}/contents"))
    contents = pages.sparkSession.read.parquet(f"{folder}/contents").select(
        "digest", "last_id", F.octet_length("payload").cast("bigint").alias("size"),
        F.sha1("payload").alias("sha1"))
    records = hashed.select("id", "url", "digest").join(contents, "digest")
    revisit = (F.col("size") >= min_revisit_bytes) & ~F.col("id").eqNullSafe(F.col("last_id"))
    kind = F.when(revisit, "revisit").otherwise("response")
    header = F.concat(
        F.lit("WARC/1.1" + CRLF),
        _header_line("WARC-Type", kind),
        _header_line("WARC-Record-ID", _record_id(F.coalesce(F.col("id").cast("string"), F.lit("")))),
        _header_line("WARC-Date", F.lit(date)),
        _header_line("WARC-Target-URI", F.col("url")),
        _header_line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _header_line("WARC-Refers-To", F.when(revisit, _record_id(F.col("last_id")))),
        _header_line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _header_line("Content-Type", F.lit("text/html; charset=utf-8")),
        _header_line("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit(CRLF))
    (records.select("id", "digest", header.cast("binary").alias("header"),
                    F.when(revisit, F.col("last_id")).alias("refers_to"))
     .write.parquet(f"{folder}/records"))


def header_value(header: Column, name: str) -> Column:
    """The value of one header field of a record, or null."""
    found = F.regexp_extract(header.cast("string"), rf"(?m)^{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: ``id``, ``header``, ``payload`` and what they say.

    Revisits get the payload they refer to. ``payload_bytes`` and
    ``payload_digest`` (SHA-1, hex) are taken from the stored payload, once per
    distinct payload. A payload that no longer has its digest fails the read.
    """
    contents = spark.read.parquet(f"{folder}/contents").select(
        "digest", "payload", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(F.sha2("payload", 256) == F.col("digest"), F.sha1("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
        .alias("payload_digest"))
    return (spark.read.parquet(f"{folder}/records").join(contents, "digest")
            .withColumn("record_type", header_value(F.col("header"), "WARC-Type")))


def record_bytes(header: Column, payload: Column) -> Column:
    """The record as it stands in a WARC file: header, block and two line ends.
    The block of a revisit is empty."""
    revisit = header_value(header, "WARC-Type") == "revisit"
    return F.concat(header, F.when(revisit, F.lit(b"")).otherwise(payload), F.lit(b"\r\n\r\n"))
