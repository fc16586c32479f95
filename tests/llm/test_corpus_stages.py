"""Stages of the corpus pipeline on rows with missing and repeated ids. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from shopscope.llm import decontaminate


def _rows(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_passages_are_cut_from_the_text_they_are_in(spark):
    passage = "one two three four five six seven eight nine ten"
    clean, early, late = "clean words " * 20, f"{passage} and {'more words ' * 10}", f"{'other words ' * 10}{passage}"
    docs = spark.createDataFrame([(None, early), (1, early), (1, late), (1, clean), (2, passage), (2, clean), (None, None)], "doc_id long, text string")
    found = decontaminate.find_benchmark_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    cut = {text: text.replace(passage, "") for text in (early, late)}
    assert _rows(decontaminate.remove_passages(docs, found)) == sorted([(None, cut[early]), (1, cut[early]), (1, cut[late]), (1, clean), (2, clean), (None, None)], key=str)
