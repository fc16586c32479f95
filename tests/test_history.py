"""Figures of many ranges at once equal those of each range on its own."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from shopscope.functions.periods import Period
from shopscope.operators import funnel, history, kpis
from shopscope.plans.store import Store
from tests.conftest import data_dir


def _days(rng):
    a, b = sorted(rng.randrange(731) for _ in range(2))
    return datetime(2023, 1, 1) + timedelta(days=a), datetime(2023, 1, 1) + timedelta(days=b)


def test_ranges_with_bounds_within_a_day(spark):
    store, rng = Store(spark, data_dir("odd")), random.Random(3)
    facts, lifetime, visits = store.facts().persist(), store.lifetime(), store.visits()
    periods = []
    for k in range(12):
        start, end = _days(rng)
        periods.append(Period(str(k), start + timedelta(seconds=rng.randrange(86400)), end + timedelta(seconds=rng.randrange(86400, 172800))))
    at = facts.filter("created_at IS NOT NULL").first()["created_at"]
    periods.append(Period("one order", at, at))
    rows = [(p.name, str(p.start), str(p.end)) for p in periods]
    ranges = spark.createDataFrame(rows, "period string, s string, e string").selectExpr("period", "CAST(s AS TIMESTAMP) AS start", "CAST(e AS TIMESTAMP) AS end")
    columns = ["period", "sales", "orders", "aov", "new_customers", "sessions", "bounce_rate", "avg_duration", "conversion_rate"]
    got = history.headline_of_ranges(facts, lifetime, visits, ranges).select(columns)
    want = kpis.headline(kpis.sales_kpis(facts, periods), kpis.traffic_kpis(visits, periods)).join(kpis.new_customers(lifetime, periods), "period").select(columns)
    assert sorted(got.collect()) == sorted(want.collect())
    assert history.headline_of_ranges(facts, lifetime, visits, ranges.limit(0)).count() == 0


def test_funnel_counts_of_any_days_from_the_rollup(spark):
    log, rng = Store(spark, data_dir("odd")).full_funnel_log().persist(), random.Random(4)
    rollup = history.funnel_rollup(log).persist()
    for _ in range(4):
        first, last = _days(rng)
        want = funnel.funnel_counts(log, Period("p", first, last + timedelta(seconds=86399))).collect()
        assert sorted(history.funnel_counts_between(rollup, first.date(), last.date()).collect()) == sorted(want)
    assert {r["sessions"] for r in history.funnel_history(rollup.limit(0), last.date(), last.date()).collect()} == {0}
