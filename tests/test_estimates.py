"""Sketch-based reports against exact values, identity groups against a brute-force
union-find, and the refund model's quality and cut-off."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shopscope.operators import risk_model
from shopscope.plans import jobs
from shopscope.plans.reference_sql import FACTS_CTE, ORDERS_CTE
from shopscope.plans.store import Store
from tests.conftest import data_dir, duckdb_views


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_daily_sessions_within_two_percent(spark, scale):
    location = data_dir(scale)
    got = {r["day"]: r["approx_sessions"] for r in jobs.approx_daily_sessions(spark, location).collect()}
    exact = dict(
        duckdb_views(location).execute(
            """SELECT CAST(timezone('UTC', received_at) AS DATE), count(DISTINCT s) FROM (
                 SELECT received_at, regexp_replace(lower(session_id), '[^a-z0-9_-]', '', 'g') AS s FROM tracker_hits)
               WHERE s <> '' GROUP BY 1"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n, (day, got[day], n)


def _exact_quantile(values, q):
    rank = max(1, math.ceil(q * len(values) - 1e-9))
    return values[rank - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_order_value_quantiles_within_bounds(spark, scale):
    location = data_dir(scale)
    got = {r["month"]: r for r in jobs.order_value_quantiles(spark, location).collect()}
    rows = duckdb_views(location).execute(
        "WITH " + FACTS_CTE + """
        SELECT CAST(date_trunc('month', created_at) AS DATE), list(CAST(net AS DOUBLE) ORDER BY net)
        FROM facts WHERE net IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert set(got) == {m for m, _ in rows}
    for month, values in rows:
        r = got[month]
        assert r["orders"] == len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = _exact_quantile(values, q)
            lo = _exact_quantile(values, max(q - 0.01, 1e-9))
            hi = _exact_quantile(values, min(q + 0.01, 1.0))
            assert lo <= r[col] <= hi or abs(r[col] - exact) <= 0.05 * abs(exact), (month, col, r[col], lo, hi)


def _union_find_groups(pairs, singles):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for s in singles:
        find(s)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        smallest = min(n.encode("utf-8") for n in nodes).decode("utf-8")
        for n in nodes:
            out[n] = (smallest, len(nodes))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, scale):
    location = data_dir(scale)
    got = {r["node"]: (r["group_id"], r["group_size"]) for r in jobs.customer_identity_groups(spark, location).collect()}
    rows = duckdb_views(location).execute(
        "WITH " + ORDERS_CTE + """
        SELECT CASE WHEN customer_id > 0 THEN 'id:' || customer_id END,
               CASE WHEN email <> '' THEN 'email:' || email END
        FROM orders WHERE type = 'shop_order'"""
    ).fetchall()
    pairs = [(a, b) for a, b in rows if a and b]
    singles = [x for r in rows for x in r if x]
    assert got == _union_find_groups(pairs, singles)


def test_identity_groups_chain(spark):
    from shopscope.operators.identity import identity_groups

    # Made-up orders: a chain id:1 - a@x - id:2 - b@x, plus a guest and a lone id.
    rows = [
        (1, "shop_order", 1, " A@x "),
        (2, "shop_order", 2, "a@x"),
        (3, "shop_order", 2, "B@X"),
        (4, "shop_order", 0, "guest@x"),
        (5, "shop_order", 9, ""),
        (6, "shop_order_refund", 7, "z@x"),
    ]
    orders = spark.createDataFrame(rows, "id long, type string, customer_id long, billing_email string")
    got = {r["node"]: (r["group_id"], r["group_size"]) for r in identity_groups(orders).collect()}
    chain = ("email:a@x", 4)
    assert got == {
        "id:1": chain, "id:2": chain, "email:a@x": chain, "email:b@x": chain,
        "email:guest@x": ("email:guest@x", 1), "id:9": ("id:9", 1),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_refund_model_quality(spark, scale):
    location = data_dir(scale)
    scored = jobs.refund_risk_model(spark, location)
    store = Store(spark, location)
    features = risk_model.order_features(store.facts(), store.items())
    window = features.filter(
        F.col("created_at").between(F.lit("2024-10-01 00:00:00").cast("timestamp"), F.lit("2024-11-30 23:59:59").cast("timestamp"))
    )
    assert scored.count() == window.count() == scored.select("order_id").distinct().count()
    assert scored.filter((F.col("refund_probability") < 0) | (F.col("refund_probability") > 1)).count() == 0
    assert risk_model.refund_auc(scored, features) >= 0.55


def test_refund_model_ignores_later_labels(spark):
    store = Store(spark, data_dir("sf0.01"))
    features = risk_model.order_features(store.facts(), store.items())
    cutoff = datetime(2024, 10, 1)
    later = F.col("created_at") >= F.lit("2024-10-01 00:00:00").cast("timestamp")
    flipped = features.withColumn("label", F.when(later, 1.0 - F.col("label")).otherwise(F.col("label")))
    a = risk_model.train_refund_model(features, cutoff).stages[-1].coefficients
    b = risk_model.train_refund_model(flipped, cutoff).stages[-1].coefficients
    assert list(a) == list(b)


def test_identity_groups_long_chain(spark):
    from shopscope.operators.identity import connected_components

    # A made-up chain of 400 alternating id and email nodes, numbered so that the
    # smallest node sits in the middle of the chain.
    n = 400
    names = [f"n{(i * 7919) % 100003:06d}" for i in range(n)]
    edges = [(names[i], names[i + 1]) for i in range(n - 1)]
    both = edges + [(b, a) for a, b in edges]
    nodes = spark.createDataFrame([(x,) for x in names], "node string")
    links = spark.createDataFrame(both, "src string, dst string")
    labels = {r["node"]: r["label"] for r in connected_components(nodes, links).collect()}
    assert set(labels.values()) == {min(names)}
