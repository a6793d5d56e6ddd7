"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns a table
with the same columns; the last one returns token sequences. ``run`` stores every
stage's result in the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import keep_one_of_each
from quarry.llm.jaccard import keep_one_of_each_group
from quarry.llm.jobs import tokenizer_path
from quarry.llm.language import identify_languages, learn_dictionaries, learn_margins, size_class
from quarry.llm.packing import pack_documents
from quarry.llm.suffix_array import remove_repeated_bytes
from quarry.session import fresh_dir, read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear. Texts that are null or without a letter go, and
    texts that fit one language hardly better than another, measured by labelled texts
    of about that length."""
    labelled = read_table(spark, data_dir, "documents")
    dictionaries = learn_dictionaries(labelled)
    margins = learn_margins(identify_languages(labelled, dictionaries), size_class("text"))
    return (identify_languages(docs, dictionaries, margins=margins)
            .where("lang_sure").select(*docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per distinct text: that with the largest id."""
    return keep_one_of_each(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per group that shares four fifths of its five-word sequences."""
    return keep_one_of_each_group(docs, n=5, percent=80)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the strings of 400 bytes or 50 words that occur more than once.

    A character of which only a part would stay goes as a whole. Documents stay
    even if nothing of their text does; ``n_chars`` is counted anew.
    """
    found = remove_repeated_bytes(docs, words=50, characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return found.select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2,048 tokens that hold every token of the documents once, with the token ids."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("known_language", known_language),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("without_repeated_strings", without_repeated_strings),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
