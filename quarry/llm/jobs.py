"""Runnable jobs over the document and page tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.alignment import alignment_counts
from quarry.llm.archive import read_archive, write_archive
from quarry.llm.exact_dedup import exact_groups
from quarry.llm.fill_in_middle import fill_in_middle, restored_text
from quarry.llm.jaccard import similar_groups
from quarry.llm.language import (UNDETERMINED, identify_languages, is_clear, learn_dictionaries, learn_margins,
                                 size_class)
from quarry.llm.packing import pack_documents
from quarry.llm.piece_lattice import decode_ids, encode_texts
from quarry.llm.quality import quality_verdicts
from quarry.llm.simhash import near_duplicates
from quarry.llm.suffix_array import remove_repeated_bytes
from quarry.llm.suffix_trees import remove_repeated_passages
from quarry.llm.token_counts import token_counts
from quarry.session import fresh_dir, read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of all documents once strings of 400 bytes that occur twice are gone."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and report what the archive holds."""
    folder = fresh_dir(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and quality verdicts of all documents."""
    found = quality_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.select(*(c for c in found.columns if c != "anomaly"), "anomaly")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, learnt from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    found = identify_languages(docs, learn_dictionaries(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang", size_class("text").alias("size"), "lang_pred", "score")
    folder = f"{fresh_dir(spark, 'languages')}/found"  # stored, so that texts are classified once
    found.write.parquet(folder)
    found = spark.read.parquet(folder)
    margins = learn_margins(found.where("not held_out"), F.col("size"))
    sure = (F.col("lang_pred") != UNDETERMINED) & is_clear(F.col("score"), F.col("size"), margins)
    return found.select("doc_id", "held_out", "lang_pred", "score", F.coalesce(sure, F.lit(False)).alias("lang_sure"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of all documents once passages of 50 words keep their first document only."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_groups(read_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical documents and the row that stays of each."""
    return exact_groups(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents, and whether they decode to the text again."""
    path = tokenizer_path("piece_bpe_32k.model")
    found = encode_texts(read_table(spark, data_dir, "documents"), path)
    same = decode_ids(F.col("ids"), path) == F.coalesce("text", F.lit(""))
    return found.select("doc_id", F.size("ids").alias("n_tokens"), "ids", same.alias("round_trip"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents for the 32k piece vocabulary."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def documents_to_fill_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged for filling in the middle, with digests of both directions."""
    found = fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def nearly_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits at most."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def aligned_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in all documents."""
    return alignment_counts(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                            tokenizer_path("piece_bpe_32k.model"))
