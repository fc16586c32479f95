"""Report semantics on small hand-built rows, including odd ones."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from shopscope.functions.periods import Period, resolve_range
from shopscope.operators import customers, facts, funnel, kpis, presence
from shopscope.sources.orders import ORDERS_SCHEMA, newest_versions

AS_OF = datetime(2024, 12, 31, 23, 59, 59)
PERIODS = resolve_range("30days", AS_OF)
CURRENT = PERIODS[0]


def order(oid, created, total, *, type_="shop_order", status="wc-completed", parent=0, customer=0, email="a@x"):
    return (oid, type_, status, parent, created, None if total is None else Decimal(total), customer, email,
            "EG", "C", "cod", "Cash", True)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def test_refund_counts_on_parent_date_and_invalid_parents_are_ignored(spark):
    rows = [
        order(1, datetime(2024, 12, 5, 10), "100"),
        # refund dated long after the period, still restates the order's period
        order(2, datetime(2025, 3, 1), "-30", type_="shop_order_refund", parent=1, status="wc-completed"),
        order(3, datetime(2024, 12, 6), "50", status="wc-cancelled"),
        order(4, datetime(2024, 12, 7), "-50", type_="shop_order_refund", parent=3),
        order(5, datetime(2024, 12, 8), None),
        order(6, datetime(2024, 12, 9), "-10", type_="shop_order_refund", parent=5),
        order(7, datetime(2024, 12, 9), None, type_="shop_order_refund", parent=1),
    ]
    f = facts.order_facts(orders_df(spark, rows))
    got = {r["order_id"]: (r["refund"], r["has_refund"], r["net"]) for r in f.collect()}
    assert got == {1: (Decimal("30"), True, Decimal("70")), 5: (Decimal("10"), True, None)}
    k = {r["period"]: (r["sales"], r["orders"]) for r in kpis.sales_kpis(f, PERIODS).collect()}
    # Order 5 has no total but its refund still reduces sales; both orders count.
    assert k == {"current": (Decimal("60"), 2), "previous": (Decimal("0"), 0)}


def test_sales_are_clamped_per_period_and_empty_periods_are_zero(spark):
    rows = [
        order(1, datetime(2024, 12, 5), "10"),
        order(2, datetime(2024, 12, 6), "-40", type_="shop_order_refund", parent=1),
    ]
    f = facts.order_facts(orders_df(spark, rows))
    k = {r["period"]: tuple(r)[1:] for r in kpis.sales_kpis(f, PERIODS).collect()}
    assert k["current"] == (Decimal("0"), 1, 0.0)
    assert k["previous"] == (Decimal("0"), 0, 0.0)


def test_newest_version_wins_with_tie_breaks(spark):
    schema = "id long, status string, date_updated_gmt timestamp, total_amount decimal(26,8)"
    rows = [
        (1, "wc-pending", datetime(2024, 1, 1), Decimal("5")),
        (1, "wc-completed", datetime(2024, 1, 2), Decimal("5")),
        (1, "wc-completed", None, Decimal("9")),
        (2, "wc-on-hold", datetime(2024, 1, 2), None),
        (2, "wc-completed", datetime(2024, 1, 2), Decimal("1")),
        (3, "wc-on-hold", datetime(2024, 1, 2), Decimal("1")),
        (3, "wc-processing", datetime(2024, 1, 2), Decimal("1")),
        (3, "wc-processing", datetime(2024, 1, 2), Decimal("1")),
    ]
    got = {r["id"]: r["status"] for r in newest_versions(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: "wc-completed", 2: "wc-completed", 3: "wc-processing"}


def test_guest_keys_and_lifetime(spark):
    rows = [
        order(1, datetime(2024, 12, 5), "10", customer=7, email="x@y"),
        order(2, datetime(2024, 11, 5), "20", customer=7, email="other@y"),
        order(3, datetime(2024, 12, 5), "30", email=""),
        order(4, datetime(2024, 12, 6), "40", email=""),
        order(5, datetime(2024, 12, 6), "50", email=None),
    ]
    f = facts.order_facts(orders_df(spark, rows))
    life = {r["customer_key"]: r["orders"] for r in facts.customer_lifetime(f).collect()}
    assert life == {"7": 2, "": 2, None: 1}
    new = {r["period"]: r["new_customers"] for r in kpis.new_customers(facts.customer_lifetime(f), PERIODS).collect()}
    assert new == {"current": 1, "previous": 1}
    share = customers.revenue_share(f, CURRENT).first()
    # Key 7 and the empty key are returning; the null key is dropped.
    assert (share["returning_revenue"], share["new_revenue"]) == (Decimal("80"), Decimal("0"))
    top = customers.top_customers(f, spark.createDataFrame([], "customer_id long, first_name string, last_name string"), CURRENT)
    names = [(r["customer_id"], r["email"], r["name"]) for r in top.collect()]
    assert names == [(0, "", "Guest"), (0, None, "Guest"), (7, "x@y", "x@y")]


def test_rfm_has_six_segments_and_cohort_gaps_are_null(spark):
    rows = [order(1, datetime(2024, 12, 5), "10", customer=1), order(2, datetime(2024, 10, 5), "10", customer=2),
            order(3, datetime(2024, 12, 5), "10", customer=2)]
    f = facts.order_facts(orders_df(spark, rows))
    life = facts.customer_lifetime(f)
    seg = customers.rfm_segments(customers.rfm_customers(life, AS_OF))
    assert [r["segment"] for r in seg.collect()] == ["champions", "loyal", "new_customers", "promising", "at_risk", "lost"]
    assert sum(r["customers"] for r in seg.collect()) == 2
    ret = {r["cohort_month"].month: r for r in customers.cohort_retention(customers.cohort_activity(f, life, AS_OF)).collect()}
    assert ret[10]["m0"] == 100.0 and ret[10]["m1"] is None and ret[10]["m2"] == 100.0


def test_presence_boundary_is_included(spark):
    hits = spark.createDataFrame(
        [
            (1, "A", datetime(2024, 12, 31, 23, 54, 59), "heartbeat"),
            (2, "B", datetime(2024, 12, 31, 23, 54, 58, 999999), "heartbeat"),
            (3, " a ", datetime(2024, 12, 31, 23, 50), "heartbeat"),
            (4, "C", datetime(2025, 1, 1, 0, 0, 5), "heartbeat"),
            (5, "", datetime(2024, 12, 31, 23, 59), "heartbeat"),
            (6, "D", datetime(2024, 12, 31, 23, 59), "page_view"),
        ],
        "id long, session_id string, received_at timestamp, action string",
    )
    present = presence.session_presence(presence.heartbeats(hits), AS_OF)
    assert sorted(r["session_id"] for r in present.collect()) == ["a"]
    assert presence.active_sessions(present).first()[0] == 1


def test_dropoff_can_be_negative(spark):
    counts = spark.createDataFrame(
        [(1, "view_session", 10), (2, "add_to_cart", 0), (3, "begin_checkout", 4), (4, "add_shipping_info", 6),
         (5, "add_payment_info", 3), (6, "purchase", 3)],
        "step int, event_type string, sessions long",
    )
    traffic = spark.createDataFrame([("current", 0), ("previous", 5)], "period string, sessions long")
    got = [(r["pct_of_total"], r["drop_off"]) for r in funnel.funnel_dropoff(counts, traffic).collect()]
    assert got == [(100.0, 0.0), (0.0, 100.0), (40.0, 0.0), (60.0, -50.0), (30.0, 50.0), (30.0, 0.0)]


def test_client_events_are_validated(spark):
    # Made-up tracker requests with odd cookies and client types.
    hits = spark.createDataFrame(
        [
            (1, " SESS-1 ", datetime(2024, 12, 1), "client_event", None, False, " Add_To_Cart "),
            (2, "s2", datetime(2024, 12, 1), "client_event", None, False, "purchase"),
            (3, "", datetime(2024, 12, 1), "page_view", "checkout", False, None),
            (4, "s4", datetime(2024, 12, 1), "page_view", "receipt", False, None),
            (5, "s5", datetime(2024, 12, 1), "page_view", "store", True, None),
            (6, "s6", datetime(2024, 12, 1), "client_event", None, False, None),
        ],
        "id long, session_id string, received_at timestamp, action string, page string, is_admin boolean, event_type string",
    )
    got = sorted(
        (r["id"], r["session_id"], r["event_type"], r["origin"], r["reject_reason"])
        for r in funnel.validate_events(funnel.classify_hits(hits)).collect()
    )
    assert got == [
        (1, "sess-1", "add_to_cart", "client", None),
        (2, "s2", "purchase", "client", "not_allowed"),
        (3, "", "begin_checkout", "server", "empty_session"),
        (3, "", "view_session", "server", "empty_session"),
        (4, "s4", "view_session", "server", None),
        (6, "s6", "", "client", "not_allowed"),
    ]


def test_first_events_is_idempotent(spark):
    log = spark.createDataFrame(
        [(2, "s", "view_session", datetime(2024, 1, 1, 0, 0, 1)), (1, "s", "view_session", datetime(2024, 1, 1, 0, 0, 1)),
         (3, "s", "view_session", datetime(2024, 1, 1)), (4, "S", "view_session", datetime(2023, 1, 1))],
        "id long, session_id string, event_type string, created_at timestamp_ntz",
    )
    once = funnel.first_events(log)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in funnel.first_events(once).collect())
    assert sorted(r["id"] for r in once.collect()) == [3, 4]


def test_heatmap_covers_all_cells(spark):
    rows = [order(1, datetime(2024, 12, 6, 22, 30), "10")]  # Friday 22:30 UTC is Saturday 01:30 store time
    grid = kpis.order_heatmap(facts.order_facts(orders_df(spark, rows)), Period("current", CURRENT.start, CURRENT.end))
    cells = grid.collect()
    assert len(cells) == 168 and sum(r["orders"] for r in cells) == 1
    hit = [r for r in cells if r["orders"] == 1][0]
    assert (hit["day_rank"], hit["day_of_week"], hit["hour"]) == (1, 7, 1)
    assert grid.filter(F.col("day_rank") == 1).select("day_of_week").distinct().first()[0] == 7


def test_large_baskets_are_split_without_changing_pairs(spark):
    from shopscope.operators import merchandise

    period = Period("current", datetime(2024, 12, 1), datetime(2024, 12, 31, 23, 59, 59))
    f = facts.order_facts(orders_df(spark, [order(1, datetime(2024, 12, 5), "10"), order(2, datetime(2024, 12, 6), "10")]))
    # Order 1 holds 40 products (two lines for product 5), order 2 holds three.
    lines = [(i, 1, 100 + (i % 40) if i != 40 else 105, 0, 1, Decimal("1")) for i in range(1, 41)]
    lines += [(41, 2, 101, 0, 1, Decimal("1")), (42, 2, 100, 0, 1, Decimal("1")), (43, 2, 101, 0, 1, None)]
    items = spark.createDataFrame(lines, "item_id long, order_id long, product_id long, variation_id long, quantity long, line_total decimal(26,8)")
    whole = merchandise.product_pairs(f, items, period, AS_OF, bucket_rows=1_000_000)
    split = merchandise.product_pairs(f, items, period, AS_OF, bucket_rows=3)
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in split.collect())
    # Brute force over the same lines.
    want = {}
    for oid in (1, 2):
        rows = [r for r in lines if r[1] == oid]
        seen = set()
        for x in rows:
            for y in rows:
                if x[0] < y[0] and x[2] != y[2]:
                    seen.add((x[2], y[2]))
        for pair in seen:
            want[pair] = want.get(pair, 0) + 1
    assert {(r[0], r[1]): r[2] for r in whole.collect()} == want


def test_cash_on_delivery_and_risk(spark):
    from shopscope.operators import payments

    methods = spark.createDataFrame(
        [(1, "QR_Code_Wallet", "QR wallet", 10, 3), (2, "bacs", "الدفع عند الاستلام", 20, 2), (3, "stripe", "Card", 20, 1)],
        "rank int, code string, title string, orders long, refunds long",
    ).withColumn("refund_rate", F.col("refunds") * 100.0 / F.col("orders"))
    got = {r["code"]: (r["is_cod"], r["risk"]) for r in payments.payment_risk(methods).collect()}
    assert got == {"QR_Code_Wallet": (True, "high"), "bacs": (True, "medium"), "stripe": (False, "low")}
