"""Column helpers and period resolution."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shopscope.functions.numeric import parse_decimal, parse_long, pct_of_counts_1dp, round_half_away_div
from shopscope.functions.periods import resolve_range
from shopscope.functions.text import country_code, flag_emoji, normalise_email, normalise_token


def test_parse_key_value_numbers(spark):
    rows = [(" 12.50 ",), ("12,50",), ("N/A",), ("",), (None,), ("-3",), ("+7.125",), ("1.",), (".5",), ("\t42\n",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(parse_decimal(F.col("v")).cast("string"), parse_long(F.col("v"))).collect()
    assert [r[0] for r in got] == [
        "12.50000000", None, None, None, None, "-3.00000000", "7.12500000", None, None, "42.00000000",
    ]
    assert [r[1] for r in got] == [None, None, None, None, None, -3, None, None, None, 42]


def test_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(23, 80), (1, 8), (-1, 8), (0, 0), (5, 0), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(pct_of_counts_1dp(F.col("a"), F.col("b"))).collect()]
    # 28.75 -> 28.8, 12.5 -> 12.5, -12.5 -> -12.5, no denominator -> 0, 66.666 -> 66.7
    assert got == [28.8, 12.5, -12.5, 0.0, 0.0, 66.7]
    whole = [r[0] for r in df.select(round_half_away_div(F.col("a") * 10, F.col("b"))).collect()]
    assert whole == [3, 1, -1, 0, 0, 7]


def test_normalisation(spark):
    df = spark.createDataFrame([("  Ab.C@X.org ", " SeSS-1 id!", "  eg "), (None, None, None), ("", "", "")],
                               "e string, s string, c string")
    got = df.select(normalise_email(F.col("e")), normalise_token(F.col("s")), country_code(F.col("c"))).collect()
    assert [tuple(r) for r in got] == [("ab.c@x.org", "sess-1id", "EG"), (None, "", "OTHER"), ("", "", "OTHER")]


def test_clean_tokens_are_matched_and_only_others_rewritten(spark):
    # Tokens made up for the test; the third ends in a line break.
    df = spark.createDataFrame([("a-1_x",), ("A-1",), ("abc\n",), ("\u00c4B c",), ("",), (None,)], "s string")
    tokens = df.select(normalise_token(F.col("s")))
    assert [r[0] for r in tokens.collect()] == ["a-1_x", "a-1", "abc", "bc", "", ""]
    plan = tokens._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RLIKE") < plan.index("regexp_replace")


def test_flags(spark):
    df = spark.createDataFrame([("EG",), ("OTHER",), ("eg",), ("E",)], "code string")
    got = [r[0] for r in df.select(flag_emoji(F.col("code"))).collect()]
    assert got == ["\U0001f1ea\U0001f1ec", "\U0001f310", "\U0001f310", "\U0001f310"]


def test_preset_ranges():
    as_of = datetime(2024, 12, 31, 23, 59, 59)
    cur, prev = resolve_range("30days", as_of)
    assert (cur.start, cur.end) == (datetime(2024, 12, 2), as_of)
    assert (prev.start, prev.end) == (datetime(2024, 11, 2), datetime(2024, 12, 1, 23, 59, 59))
    cur, prev = resolve_range("7days", as_of)
    assert cur.start == datetime(2024, 12, 25) and prev.start == datetime(2024, 12, 18)
    (only,) = resolve_range("alltime", as_of)
    assert only.start == datetime(2000, 1, 1)
    assert resolve_range("bogus", as_of) == resolve_range("30days", as_of)


def test_custom_range_and_bad_dates():
    as_of = datetime(2024, 12, 31, 12, 0, 0)
    cur, prev = resolve_range("custom", as_of, start="2024-12-01", end="2024-12-10")
    assert (cur.start, cur.end) == (datetime(2024, 12, 1), datetime(2024, 12, 10, 23, 59, 59))
    assert (prev.start, prev.end) == (datetime(2024, 11, 21), datetime(2024, 11, 30, 23, 59, 59))
    cur, _ = resolve_range("custom", as_of, end="2024-12-10")
    assert cur.start == datetime(2024, 12, 2)
    with pytest.raises(ValueError):
        resolve_range("custom", as_of, start="not a date")
    with pytest.raises(ValueError):
        resolve_range("custom", as_of, start="2024-09-10 garbage")
