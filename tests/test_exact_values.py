"""Values that rounding, micro-batch cuts or blank sessions could get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopscope.functions.numeric import pct_of_money_1dp
from shopscope.functions.periods import Period
from shopscope.operators.kpis import kpi_sparklines
from shopscope.plans.report import snapshot_key


def test_percentages_round_once(spark):
    rows = spark.createDataFrame([(Decimal("12.34999999"), Decimal(100)), (Decimal("-12.35"), Decimal(100)), (Decimal(1), Decimal(0))], "a decimal(38,8), b decimal(38,8)")
    assert [r[0] for r in rows.select(pct_of_money_1dp(F.col("a"), F.col("b"))).collect()] == [12.3, -12.4, 0.0]


def test_daily_average_rounds_once(spark):
    day = dt.date(2024, 9, 1)
    timeline = spark.createDataFrame([(day, Decimal("0.13499999"), 3)], "day date, sales decimal(38,8), orders bigint")
    traffic = spark.createDataFrame([], "day date, sessions bigint, bounced bigint")
    assert kpi_sparklines(timeline, traffic).first()["aov"] == Decimal("0.04")


def test_snapshots_of_different_dates_have_different_keys():
    at = dt.datetime(2024, 12, 31, 23, 59, 59)
    period = lambda day: Period("current", dt.datetime(2024, 9, day), dt.datetime(2024, 9, day + 1))
    assert snapshot_key(period(1), at, True) != snapshot_key(period(2), at, True)
