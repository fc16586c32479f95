"""The same orders in the typed and the legacy layout give the same canonical rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from shopscope.sources.orders import orders_from_legacy, orders_from_typed
from shopscope.sources.reconcile import layout_reconciliation
from shopscope.sources.tables import SCHEMAS

COMPARED = ["order_id", "type", "status", "parent_order_id", "created_at", "total", "customer_id", "email",
            "country", "state", "payment_method", "payment_title"]

# Made-up orders: (id, type, status, parent, created, total, customer, email, country, state, method, title)
ORDERS = [
    (10, "shop_order", "wc-completed", 0, datetime(2024, 12, 1, 8), "120.50", 7, " Buyer@X.org ", "EG", "ALX", "cod", "Cash"),
    (11, "shop_order", "wc-processing", 0, datetime(2024, 12, 2, 9), None, 0, "", "sa", "", "stripe", "Card"),
    (12, "shop_order_refund", "wc-completed", 10, datetime(2024, 12, 3, 10), "-20", 0, None, None, None, None, None),
]


def typed_tables(spark):
    orders = spark.createDataFrame(
        [(o[0], o[1], o[2], "EGP", Decimal("0"), None if o[5] is None else Decimal(o[5]), o[6], o[7], o[4], o[4], o[3], "")
         for o in ORDERS],
        SCHEMAS["shop_orders"],
    )
    addresses = spark.createDataFrame(
        [(100 + o[0], o[0], "billing", "", "", "", "", o[9], "", o[8], "", "") for o in ORDERS if o[1] == "shop_order"],
        SCHEMAS["order_addresses"],
    )
    meta = spark.createDataFrame(
        [(1000 + 2 * o[0] + k, o[0], key, o[10 + k]) for o in ORDERS if o[10] is not None
         for k, key in enumerate(["_payment_method", "_payment_method_title"])],
        SCHEMAS["order_meta"],
    )
    return orders, addresses, meta


def legacy_tables(spark):
    posts = spark.createDataFrame(
        [(o[0], 0, o[4], o[4], "", "", o[2], o[4], o[3], o[1]) for o in ORDERS], SCHEMAS["store_posts"]
    )
    keys = ["_order_total", "_customer_user", "_billing_email", "_billing_country", "_billing_state",
            "_payment_method", "_payment_method_title"]
    rows, meta_id = [], 1
    for o in ORDERS:
        values = [o[5], str(o[6]), o[7], o[8], o[9], o[10], o[11]]
        for key, value in zip(keys, values):
            if value is not None:
                rows.append((meta_id, o[0], key, value))
                meta_id += 1
    return posts, spark.createDataFrame(rows, SCHEMAS["post_meta"])


def test_both_layouts_give_the_same_orders(spark):
    typed = orders_from_typed(*typed_tables(spark)).select(*COMPARED)
    legacy = orders_from_legacy(*legacy_tables(spark)).select(*COMPARED)
    assert sorted(map(tuple, typed.collect()), key=str) == sorted(map(tuple, legacy.collect()), key=str)
    assert layout_reconciliation(orders_from_typed(*typed_tables(spark)), orders_from_legacy(*legacy_tables(spark))).count() == 0


def test_reconciliation_reports_each_kind_of_difference(spark):
    typed = orders_from_typed(*typed_tables(spark))
    posts, meta = legacy_tables(spark)
    posts = posts.filter("ID != 11").unionByName(
        spark.createDataFrame([(99, 0, datetime(2024, 12, 4), datetime(2024, 12, 4), "", "", "wc-completed",
                                datetime(2024, 12, 4), 0, "shop_order")], SCHEMAS["store_posts"])
    )
    meta = meta.filter("NOT (post_id = 10 AND meta_key = '_order_total')").unionByName(
        spark.createDataFrame([(500, 10, "_order_total", "120.5")], SCHEMAS["post_meta"])
    )
    got = {r["order_id"]: r["issue"] for r in layout_reconciliation(typed, orders_from_legacy(posts, meta)).collect()}
    # 120.5 equals 120.50 by value, so order 10 agrees.
    assert got == {11: "missing_legacy", 99: "missing_typed"}
