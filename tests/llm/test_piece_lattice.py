"""Relational encoding against the library, and the way back to the text."""

from __future__ import annotations

import os

import sentencepiece
from pyspark.sql import functions as F

from quarry.llm.piece_lattice import decode_ids, encode_texts
from tests.llm.helpers import ODD_TEXTS, documents, prose


def test_ids_equal_the_library_and_decode_to_the_text(spark, sf0001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    real = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(60).collect()]
    texts = [*[t for t in ODD_TEXTS if len(t or "") < 3000], "aaaa aaaaaaa", prose(3, 300), *real, *real[:3]]
    rows = encode_texts(documents(spark, texts), path).withColumn("back", decode_ids(F.col("ids"), path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == model.encode(r.text or ""), r.text
        assert r.back == model.decode(model.encode(r.text or ""))
    assert encode_texts(documents(spark, []), path).count() == 0
