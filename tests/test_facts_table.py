"""Facts loaded in steps equal those of a full load, and only months with changes are rewritten."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shopscope.functions.periods import Period
from shopscope.operators.facts import FACT_COLUMNS, order_facts
from shopscope.plans import facts_table
from shopscope.sources.orders import orders_from_typed
from shopscope.sources.published import Entries
from shopscope.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir


def _same(a, b):
    a, b = (df.select(*FACT_COLUMNS) for df in (a, b))
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _months(spark, path):
    return Entries(spark, f"{path}/published").newest()[1]["months"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_loads_in_any_order_equal_a_full_load(spark, scale):
    location = data_dir(scale)
    orders, addresses, meta = (read_table(spark, location, name) for name in ("shop_orders", "order_addresses", "order_meta"))
    path = tempfile.mkdtemp(prefix="shopscope-facts-") + "/facts"
    part = F.pmod(F.xxhash64("id", "date_updated_gmt"), F.lit(3))
    for k in (2, 0, 1):
        facts_table.apply_orders(orders.filter(part == k), addresses, meta, path)
    assert _same(facts_table.read_facts(spark, path), order_facts(orders_from_typed(orders, addresses, meta)))
    before = _months(spark, path)
    assert facts_table.apply_orders(orders.filter(part == 0), addresses, meta, path).isEmpty() and _months(spark, path) == before


def test_a_late_refund_rewrites_the_month_of_its_order(spark, capsys):
    # Made-up orders, then a late refund, a refund moved to another order, a cancellation and an old version.
    columns = ["id", "type", "status", "parent_order_id", "total_amount", "date_created_gmt", "date_updated_gmt"]

    def extract(*rows):
        text = spark.createDataFrame([tuple(map(str, r)) for r in rows], columns)
        own = spark.createDataFrame([], SCHEMAS["shop_orders"])
        return own.select(columns).unionAll(text.select(*[F.col(c).cast(own.schema[c].dataType) for c in columns])).unionByName(own, allowMissingColumns=True)

    day = lambda month, d=5: f"2024-{month:02d}-{d:02d} 10:00:00"
    order = lambda i, month, status="wc-completed", updated=None: (i, "shop_order", status, 0, 100, day(month), updated or day(month))
    refund = lambda i, parent, amount, updated: (i, "shop_order_refund", "wc-completed", parent, -amount, updated, updated)
    addresses, meta = (spark.createDataFrame([], SCHEMAS[name]) for name in ("order_addresses", "order_meta"))
    path = tempfile.mkdtemp(prefix="shopscope-facts-") + "/facts"
    seen = []

    def load(*rows):
        seen.extend(rows)
        before = _months(spark, path) if len(seen) > len(rows) else {}
        changes = facts_table.change_list(facts_table.apply_orders(extract(*rows), addresses, meta, path)).collect()
        after = _months(spark, path)
        assert _same(facts_table.read_facts(spark, path), order_facts(orders_from_typed(extract(*seen), addresses, meta)))
        return {r["order_id"]: (r["change"], r["new_refund"] and int(r["new_refund"])) for r in changes}, {m for m in before | after if before.get(m) != after.get(m)}

    load(order(1, 1), order(2, 2), order(3, 3), order(4, 3))
    assert load(refund(9, 1, 30, day(6))) == ({1: ("update", 30)}, {"2024-01-01"})
    assert load(refund(9, 2, 30, day(7))) == ({1: ("update", 0), 2: ("update", 30)}, {"2024-01-01", "2024-02-01"})
    assert load(order(3, 3, "wc-cancelled", day(8)), order(1, 1)) == ({3: ("delete", None)}, {"2024-03-01"})
    assert load(order(4, 3, "wc-cancelled", day(8))) == ({4: ("delete", None)}, {"2024-03-01"})
    assert set(_months(spark, path)) == {"2024-01-01", "2024-02-01"}
    february = facts_table.read_facts(spark, path, Period("current", datetime(2024, 2, 1), datetime(2024, 2, 1) + timedelta(days=3)))
    assert [r["order_id"] for r in february.collect()] == [2]
    february.explain("formatted")
    plan = capsys.readouterr().out
    assert "month=2024-02-01" in plan and "month=2024-01-01" not in plan


def test_one_of_two_simultaneous_loads_is_published(spark):
    path = tempfile.mkdtemp(prefix="shopscope-facts-") + "/published"
    entries = Entries(spark, path)
    assert entries.newest() == (0, {})
    assert entries.add(1, {"load": "a"}) and not entries.add(1, {"load": "b"}) and entries.newest() == (1, {"load": "a"})
