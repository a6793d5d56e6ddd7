"""Token counts of whole texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.encoders import Memo, load_encoder, text_groups

GROUP_CHARS = 1_000_000  # of texts whose new words are encoded together, however many texts that takes


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is a ``.model`` or ``.json`` file that the driver reads and
    sends along. Texts are cut where no token can cross, parts are encoded in
    batches of about 1 MB, and only lengths come back. No begin, end or other
    special tokens are added. A null text counts as empty; every input row gives
    one row, and other columns of ``docs`` are ignored.
    """
    with open(tokenizer, "rb") as file:
        name, model = os.path.basename(tokenizer), file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(load_encoder(name, model), len)
        for batch in batches:
            tokens = []
            for group in text_groups(batch.column(2).to_pylist(), GROUP_CHARS):
                tokens += map(sum, memo.values_of([t or "" for t in group]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    source = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
