"""Chat records of more than one layout, tables with clashing column names and rows that repeat an id.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from postings.llm import chat_format, language, toxicity


def test_records_with_fields_of_other_layouts(spark):
    qa = '"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]'
    records = [f'{{{qa},"prompt":"q"}}', f'{{{qa},"system":null}}', f'{{"prompt":"x","completion":"y",{qa}}}',
               '{"messages":[],"prompt":"q","completion":"a"}', '{"prompt":"q","response":"a","input":"z"}', '{"messages":[],"prompt":"q"}']
    df = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    out = [(r.layout, r.formatted) for r in chat_format.format_chats(df).orderBy("conv_id").collect()]
    answer = chat_format.write_turns([("user", "q"), ("assistant", "a")])[0]
    assert out == [("messages", answer)] * 3 + [("prompt_completion", answer), ("prompt_response", answer), ("messages", "")]
    assert chat_format.format_chats(df.limit(0)).count() == 0


def test_clashing_columns(spark):
    rows = [(i, "das ist ein Haus und gut" if i % 2 else "this is a house and fine", "de" if i % 2 else "en", i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    for name in ("_id", "_n", "id", "n", "score", "lang_pred", "_found", "label", "order"):
        df = df.withColumn(name, F.lit("x"))
    found = language.identify_language(df, language.fit_languages(df))
    assert sorted(found.columns) == sorted(df.columns)
    assert found.where("lang_pred <> lang OR score NOT BETWEEN 0 AND 1 OR _found <> 'x'").isEmpty()
    scored = toxicity.score_toxicity(df, toxicity.fit_toxicity(df), score_col="p")
    assert scored.where("(p >= 0.5) <> (toxic = 1)").isEmpty()


def test_near_copies_leave_one_row(spark):
    text = lambda start: " ".join(f"w{i}" for i in range(start, start + 100))
    rows = [(1, text(0)), (1, text(0)), (2, text(1)), (2, text(500)), (None, text(2)), (3, text(900)), (3, text(900) + " end"), (4, None), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _row string")
    kept = corpus_pipeline.one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [(r.doc_id, (r.text or "-").split()[:1]) for r in kept.collect()]
    assert sorted(ids, key=str) == [(1, ["w0"]), (2, ["w500"]), (3, ["w900"]), (4, ["-"]), (4, ["-"]), (5, ["-"])]
