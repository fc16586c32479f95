"""Loaded canonical tables: the reports read them alone and give the same rows."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from shopscope.plans import jobs, load, report
from shopscope.plans.store import LAYOUT_SETTING, LOADED_SCHEMAS, TABLES_SETTING, Store
from shopscope.sources.tables import SCHEMAS
from tests.compare import assert_same_rows
from tests.conftest import data_dir

REPORTS = [
    "sales_kpis", "monthly_sales", "refund_lag", "top_customers", "top_products", "product_daily_sales", "low_stock_bestsellers",
    "product_pairs", "product_affinity", "traffic_kpis", "funnel_counts", "funnel_dropoff", "daily_funnel_counts",
    "session_funnel_summary",
]


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark):
    location = data_dir(request.param)
    folder = tempfile.mkdtemp(prefix="shopscope-load-") + "/tables"
    load.load_tables(spark, location, folder)
    return location, folder


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_loaded_tables(spark, loaded, capsys, name):
    location, folder = loaded
    want = rows(getattr(jobs, name)(spark, location))
    spark.conf.set(TABLES_SETTING, folder)
    try:
        df = getattr(jobs, name)(spark, location)
        got = rows(df)
        df.explain("formatted")
    finally:
        spark.conf.unset(TABLES_SETTING)
    assert_same_rows(got, want)
    plan = capsys.readouterr().out
    for raw in ("shop_orders", "line_item_meta", "line_items", "tracker_hits", "store_posts", "visitor_stats"):
        assert f"{raw}.parquet" not in plan


def test_a_load_writes_every_table_it_declares(spark, tmp_path):
    location = data_dir("sf0.001")
    load.load_tables(spark, location, f"{tmp_path}/tables")
    assert set(os.listdir(tmp_path / "tables")) == set(LOADED_SCHEMAS)
    assert jobs.tracker_sessions(spark, location).count() > 0


def test_load_summary_of_a_new_store(spark, tmp_path):
    # Two orders of a store, made up for the test; nothing else is in its tables yet.
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    sold = spark.sql(
        "select id, 'shop_order' type, status, total total_amount, timestamp'2024-05-01 10:00:00' date_created_gmt"
        " from values (1L, 'wc-completed', 12.5BD), (2L, 'wc-cancelled', 4BD) as t(id, status, total)"
    )
    sold.write.mode("append").parquet(f"{tmp_path}/shop_orders.parquet")
    got = {r["table_name"]: (r["rows"], r["amount"]) for r in load.store_load(spark, str(tmp_path)).collect()}
    assert got == {
        "orders": (2, Decimal("16.5")), "order_items": (0, 0), "products": (0, 0), "visits": (0, None), "funnel_log": (0, None),
        "order_facts": (1, Decimal("12.5")), "item_facts": (0, 0),
    }


def test_reports_on_the_legacy_layout(spark, tmp_path):
    location = data_dir("sf0.001")
    for name in ("store_posts", "post_meta", "line_items", "line_item_meta", "shop_users"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{location}/{name}.parquet")
    reports = report.legacy_store_reports(spark, str(tmp_path))
    assert "_order_total" not in reports._jdf.queryExecution().optimizedPlan().toString(), "reports read the written orders"
    every = rows(reports)
    spark.conf.set(LAYOUT_SETTING, "legacy")
    try:
        sales = {r["period"]: r for r in jobs.sales_kpis(spark, str(tmp_path)).collect()}
        assert len(rows(jobs.top_customers(spark, str(tmp_path)))) == 5
    finally:
        spark.conf.unset(LAYOUT_SETTING)
    assert {r[1]: r[4] for r in every if r[0] == "sales_kpis"} == {k: r["orders"] for k, r in sales.items()}
    assert {r[0] for r in every} == {
        "sales_kpis", "sales_timeline", "sales_by_country", "payment_methods", "top_customers", "top_products", "rfm_segments",
    }
