"""Reports on a small store, made up for the test, with values worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shopscope.functions.periods import current_period, parse_instant, resolve_range, ts_literal
from shopscope.operators import customers, kpis, merchandise
from shopscope.operators.facts import customer_lifetime, order_facts
from shopscope.operators.faults import store_data_faults
from shopscope.operators.profiles import customer_profiles
from shopscope.operators.repurchase import HORIZON, repurchase_probabilities
from shopscope.plans import jobs
from shopscope.plans.store import Store
from tests.conftest import data_dir

AT = parse_instant("2024-01-30 23:59:59")
PERIODS = resolve_range("7days", AT)
WEEK = current_period(PERIODS)

ORDERS = """
1,shop_order,wc-completed,,2023-08-10 10:00:00,100,1,a@example.com,EG,C,cod
2,shop_order,wc-completed,,2024-01-23 23:59:59,50,1,a@example.com,EG,C,card
3,shop_order,wc-processing,,2024-01-24 00:00:00,200,1,a2@example.com,EG,KH,cod
4,shop_order,wc-on-hold,,2024-01-26 22:30:00,80,0,g@example.com,EG,c,card
5,shop_order,wc-refunded,,2024-01-27 09:00:00,40,2,b@example.com,SA,,cod
6,shop_order,wc-completed,,2024-01-28 12:00:00,30,0,,EG,ZZ,
7,shop_order,wc-cancelled,,2024-01-28 13:00:00,999,3,c@example.com,EG,GZ,card
8,shop_order,wc-completed,,2023-06-01 08:00:00,60,4,d@example.com,US,,card
101,shop_order_refund,wc-completed,3,2024-01-25 10:00:00,-20,0,,,,
102,shop_order_refund,wc-completed,3,2024-01-29 10:00:00,10,0,,,,
103,shop_order_refund,wc-completed,5,2024-01-29 11:00:00,-55,0,,,,
104,shop_order_refund,wc-completed,2,2024-01-25 11:00:00,-5,0,,,,
105,shop_order_refund,wc-completed,7,2024-01-29 12:00:00,-100,0,,,,
"""
ORDER_TYPES = {
    "order_id": "bigint", "type": "string", "status": "string", "parent_order_id": "bigint", "created_at": "timestamp", "total": "decimal(26,8)",
    "customer_id": "bigint", "email": "string", "country": "string", "state": "string", "payment_method": "string",
}
ITEMS = [(1, 3, 11, 2, 120), (2, 3, 20, 4, 80), (3, 4, 20, 1, 20), (4, 4, 10, 1, 60), (5, 6, 99, 1, 30), (6, 7, 10, 9, 999), (7, 101, 20, -1, -20)]
PRODUCTS = [(10, 0, "Shirt", None, None), (11, 10, "Shirt - red", None, None), (20, 0, "Cap", None, None)]


@pytest.fixture(scope="module")
def orders(spark):
    rows = [tuple(value or None for value in line.split(",")) for line in ORDERS.strip().splitlines()]
    text = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in ORDER_TYPES))
    typed = text.select(*[F.col(name).cast(kind).alias(name) for name, kind in ORDER_TYPES.items()])
    return typed.withColumns({"payment_title": F.upper("payment_method"), "has_billing_address": F.lit(True)}).cache()


@pytest.fixture(scope="module")
def facts(orders):
    return order_facts(orders).cache()


def items(spark, more=()):
    rows = [(i, order, product, 0, n, None if total is None else Decimal(total)) for i, order, product, n, total in [*ITEMS, *more]]
    return spark.createDataFrame(rows, "item_id long, order_id long, product_id long, variation_id long, quantity long, line_total decimal(26,8)")


def products(spark):
    return spark.createDataFrame(PRODUCTS, "product_id long, parent_id long, name string, price decimal(26,8), thumbnail string")


def users(spark):
    return spark.createDataFrame([(1, " Ann", "Lee "), (9, None, "")], "customer_id long, first_name string, last_name string")


def rows(df, *columns):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.select(*columns).collect()]


def test_sales(facts):
    assert set(rows(kpis.sales_kpis(facts, PERIODS), "period", "sales", "orders", "aov")) == {("current", 265, 4, 66.25), ("previous", 45, 1, 45)}
    days = [(date(2024, 1, 24), 170), (date(2024, 1, 26), 80), (date(2024, 1, 27), 0), (date(2024, 1, 28), 30)]
    assert rows(kpis.sales_timeline(facts, WEEK), "day", "sales") == days


def test_customers(facts):
    lifetime = customer_lifetime(facts)
    assert rows(customers.customer_value(lifetime), "avg_clv", "repeat_customers", "onetime_customers") == [(94, 1, 4)]
    shares = rows(customers.revenue_share(facts, WEEK), "returning_revenue", "returning_pct", "new_revenue", "new_pct")
    assert shares == [(170, 72.3, 65, 27.7)]
    segments = rows(customers.rfm_segments(customers.rfm_customers(lifetime, AT)), "segment", "customers", "revenue")
    assert {s for s in segments if s[1]} == {("champions", 1, 315), ("new_customers", 3, 110), ("lost", 1, 60)}


def test_products(spark, orders, facts):
    lines = merchandise.period_lines(facts, orders, items(spark), WEEK)
    top = rows(merchandise.top_products(lines, products(spark)), "product_id", "revenue", "quantity")
    # The refund line takes 20 and one unit off the caps.
    assert top == [(11, 120, 2), (20, 80, 4), (10, 60, 1), (99, 30, 1)]


def test_profiles(spark, orders, facts):
    sold = merchandise.item_facts(facts, orders, items(spark))
    found = customer_profiles(facts, customer_lifetime(facts), users(spark), sold, AT)
    got = rows(found, "customer_key", "name", "email", "country", "orders", "net_spend", "refunded_orders", "segment", "top_product_id")
    assert sorted(got) == [
        ("1", "Ann Lee", "a2@example.com", "EG", 3, 315, 2, "champions", 11),
        ("2", "b@example.com", "b@example.com", "SA", 1, -15, 1, "new_customers", None),
        ("4", "d@example.com", "d@example.com", "US", 1, 60, 0, "lost", None),
        ("g@example.com", "g@example.com", "g@example.com", "EG", 1, 80, 0, "new_customers", 10),
    ]


def test_faults(spark, orders, facts):
    known = items(spark, [(9, 500, 10, 1, None)])
    lines = known.select(F.col("item_id").alias("order_item_id"), "order_id", F.lit("line_item").alias("order_item_type"))
    lines = lines.unionAll(spark.createDataFrame([(8, 3, "line_item"), (10, 3, "shipping")], lines.schema))
    found = store_data_faults(facts, orders, lines, known, products(spark), users(spark))
    assert sorted(rows(found, "fault", "record_id", "order_id")) == [
        ("item_without_order", 9, 500), ("item_without_product", 8, 3), ("item_without_total", 9, 500), ("order_without_customer", 6, 6),
        ("refund_without_order", 105, 105), ("unknown_customer", 5, 5), ("unknown_customer", 8, 8), ("unknown_product", 5, 6),
    ]


def test_keys_stay_unique_on_odd_rows(spark):
    location = data_dir("odd")
    for job, key in ((jobs.customer_profiles, ["customer_key"]), (jobs.store_data_faults, ["fault", "record_id"])):
        assert job(spark, location).groupBy(*key).count().filter("count > 1").isEmpty()


def test_repeat_purchases_are_learned_from_earlier_orders_only(spark):
    facts, cutoff = Store(spark, data_dir("sf0.1"), tables="").facts().cache(), jobs.PURCHASE_CUTOFF
    known = facts.filter(F.col("created_at") < ts_literal(cutoff))
    scored = repurchase_probabilities(facts, cutoff).cache()
    earlier = repurchase_probabilities(known, cutoff).withColumnRenamed("repurchase_probability", "earlier")
    assert scored.count() == known.filter("customer_key != ''").select("customer_key").distinct().count()
    assert scored.join(earlier, "customer_key").filter("abs(earlier - repurchase_probability) < 1e-6").count() == scored.count()
    later = facts.filter((F.col("created_at") >= ts_literal(cutoff)) & (F.col("created_at") < ts_literal(cutoff + HORIZON)))
    labelled = scored.join(later.select("customer_key", F.lit(1.0).alias("label")).distinct(), "customer_key", "left").fillna(0.0, ["label"])
    assert BinaryClassificationEvaluator(rawPredictionCol="repurchase_probability").evaluate(labelled) > 0.55


def test_a_young_store_has_nothing_to_learn_from(facts):
    assert {p for (p,) in rows(repurchase_probabilities(facts, parse_instant("2023-08-01")), "repurchase_probability")} == {0.5}
