"""Vector codes, repeated lines and spelling variants against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopscope.llm import repeated_lines, spelling, vector_codes
from tests.llm import brute

NAN = float("nan")


def test_vector_codes(spark):
    rng = random.Random(4)
    close = [[rng.choice([-0.01, 0.0, 0.25, rng.uniform(-1, 1)]) for _ in range(16)] for _ in range(60)]
    odd = [None, [], [0.5] * 15 + [None], [0.5] * 15 + [NAN], [0.5] * 15 + [float("inf")]]
    vectors = dict(enumerate([*odd, *close, *close[:9], *[close[0]] * 40]))
    labels = {i: rng.choice([None, 0, 1, 2]) for i in vectors}
    table = spark.createDataFrame([(i, v, labels[i], "x") for i, v in vectors.items()], "vec_id long, embedding array<double>, label int, code string")
    coded, books = vector_codes.compress_vectors(table.repartition(3))
    expected, expected_books = brute.vector_codes(vectors, labels)
    assert [book.tolist() for book in books] == expected_books
    assert {r["id"]: (r["code"], r["error"], r["label_error"]) for r in vector_codes.with_label_error(coded).collect()} == expected
    none, books = vector_codes.compress_vectors(table.filter("vec_id < 5"))
    assert none.count() == 0 and books == []
    assert vector_codes.with_label_error(none).count() == 0


def test_vectors_of_other_lengths_and_sizes(spark):
    rows = [(1, [0.5] * 10, 1), (2, [0.5] * 3, 1), (3, [0.5] * 40, 1), (3, [1e300] * 10, 1), (None, [-1e300] * 10, None)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert coded.count() == 5 and {book.shape for book in books} == {(5, 2)}
    assert coded.agg(F.min("error")).first()[0] == 0


def test_nearest_entries_in_small_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    parts, entries = np.unique(rng.integers(-3, 4, (500, 4)), axis=0), rng.integers(-3, 4, (6, 4))
    distances = ((parts[:, None] - entries) ** 2).sum(2)
    for nodes in (1, 7, 1 << 13):
        monkeypatch.setattr(vector_codes, "NODES", nodes)
        nearest, error = vector_codes.nearest_entries(parts, entries)
        assert (nearest == distances.argmin(1)).all() and (error == distances.min(1)).all()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    shared = ["All rights reserved", "  all RIGHTS reserved\r", "short", " padded line here", "ÀÉ grande ligne", "Read more about us"]
    own = ["\n".join(rng.choice([*shared, f"line number {rng.randrange(90)} of text"]) for _ in range(rng.randrange(12))) for _ in range(60)]
    return dict(enumerate([None, "", "\n\n", "All rights reserved", "all rights reserved\nall rights reserved", *own, "\n".join(f"row {i} of a long text" for i in range(30_000)) * 2, own[7], own[7]]))


@pytest.mark.parametrize("deals", [1000, 3])
def test_repeated_lines(spark, texts, monkeypatch, deals):
    monkeypatch.setattr(repeated_lines, "DEALS", deals)
    docs = spark.createDataFrame([(i, text, "x", 7) for i, text in texts.items()], "doc_id long, text string, line string, n_lines int").repartition(3)
    kept = repeated_lines.drop_repeated_lines(docs)
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"] or "") for r in kept.collect()} == brute.lines_kept(texts)
    assert kept.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert repeated_lines.drop_repeated_lines(docs.filter("doc_id < 0")).count() == 0


def test_repeated_lines_of_repeated_and_missing_ids(spark):
    line, other = "a line to be found again", "another line of this id"
    rows = [(1, line), (2, f"{line}\n{other}"), (2, f"x\n{line}"), (2, f"x\n{line}"), (None, line)]
    kept = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, line), (1, line), (2, other), (2, "x"), (2, "x")]


@pytest.mark.parametrize("index_words", [8192, 40])
def test_spelling_variants(spark, index_words):
    rng = random.Random(2)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))) for _ in range(400)] + ["a" * 300, "a" * 301, "aaaaa", "aaaaaa", "baaaaa"]
    counts = {w: rng.choice([3, 3, 4, 7, 20, 90]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.variant_forms(table, index_words=index_words)
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found.collect()} == brute.spelling(counts)


def test_vocabulary_of_texts(spark):
    docs = spark.createDataFrame([(1, "Hello HELLO, hello×x naïve"), (2, None), (3, ""), (None, "hello naïve İnaïve four four four")], "doc_id long, text string")
    words = spelling.letter_runs(docs)
    assert {tuple(r) for r in spelling.vocabulary(words, min_count=2).collect()} == {("hello", 3), ("naïve", 3)}
    assert spelling.variant_forms(spelling.vocabulary(words, min_count=9)).count() == 0
