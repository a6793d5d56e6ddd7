"""The pipeline over made-up documents whose fate at each stage is known."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tests.llm.helpers import prose


def test_each_stage_acts_on_what_the_last_one_kept(spark, tmp_path):
    passage = prose(50, 80)
    near = prose(60, 200).split()
    texts = {1: "12 34 !!", 2: None, 3: prose(3, 120), 4: prose(3, 120), 5: " ".join(near),
             6: " ".join([*near[:100], "changed", *near[101:]]), 7: f"{prose(7, 90)} {passage} {prose(8, 90)}",
             8: f"{prose(9, 90)} {passage} ß {prose(10, 90)}", 9: prose(11, 4000), 10: "Short text."}
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), columns)
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert [sorted(k) for k in kept] == [[3, 4, 5, 6, 7, 8, 9, 10], [4, 5, 6, 7, 8, 9, 10],
                                         [4, 5, 7, 8, 9, 10], [4, 5, 7, 8, 9, 10]]
    assert passage[:60] not in kept[-1][7] + kept[-1][8] and len(kept[-1][7]) > 900
    assert {i: kept[-1][i] for i in (4, 5, 9, 10)} == {i: texts[i] for i in (4, 5, 9, 10)}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept[-1]) and os.listdir(tmp_path) == ["documents.parquet"]


def test_shared_passage_of_short_words_goes(spark, tmp_path):
    passage = " ".join(f"{chr(97 + i % 26)}{i % 7}" for i in range(51))
    texts = [f"{prose(20, 90)}\n{passage}\n{prose(21, 90)}", f"{prose(22, 90)}\n{passage}\n{prose(23, 90)}"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars bigint")
    rows = corpus_pipeline.without_repeated_strings(spark, docs, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [t.replace(passage, "") for t in texts]
    assert [r.n_chars for r in rows] == [len(r.text) for r in rows]


def test_texts_in_no_known_language_go(spark, sf001):
    rng = random.Random(5)
    # Made-up words of random letters, in texts of 30 to 6,000 characters.
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 10))) for _ in range(5000)]
    strange = [(-i, " ".join(rng.choices(words, k=1000))[:30 * i]) for i in range(1, 201)]
    known = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "text")
    docs = known.union(spark.createDataFrame(strange, "doc_id bigint, text string"))
    kept = [r.doc_id for r in corpus_pipeline.known_language(spark, docs, sf001).select("doc_id").collect()]
    assert sum(i < 0 for i in kept) <= 10
    assert sum(i >= 0 for i in kept) >= 0.96 * known.count()


def test_replacement_characters_away_from_a_cut_stay(spark, tmp_path):
    # Made-up damaged text. "é" and "è" share their first byte, "é" and "ĩ" their last one.
    shared = "x" * 450
    texts = [f"caf\ufffd one é{shared}é end \ufffd", f"other ĩ{shared}è tail"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars bigint")
    rows = corpus_pipeline.without_repeated_strings(spark, docs, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["caf\ufffd one  end \ufffd", "other  tail"]
