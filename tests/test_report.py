"""The dashboard document, custom ranges and report snapshots."""

from __future__ import annotations

import json
import os
import tempfile
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

from shopscope.plans import jobs, load, report
from shopscope.plans.store import END_SETTING, RANGE_SETTING, START_SETTING, Store, report_as_of, report_periods
from tests.conftest import data_dir

DASHBOARD_KEYS = {
    "current", "previous", "timeline", "top_products", "top_customers", "customer_metrics", "funnel", "inventory",
    "geo_countries", "geo", "geo_intensity", "cohort_retention", "customer_revenue_share", "payment_methods",
    "order_heatmap", "rfm_segments", "product_affinity", "kpi_sparklines", "realtime_active_users",
}


def test_dashboard_document_holds_every_report(spark):
    location = data_dir("sf0.001")
    doc = json.loads(report.dashboard_document(spark, location).first()["document"])
    assert set(doc) == DASHBOARD_KEYS
    kpis = {r["period"]: r for r in jobs.sales_kpis(spark, location).collect()}
    assert doc["current"]["orders"] == kpis["current"]["orders"]
    assert [c["day_rank"] for c in doc["order_heatmap"]] == sorted(c["day_rank"] for c in doc["order_heatmap"])
    assert len(doc["order_heatmap"]) == 168
    assert [s["segment"] for s in doc["rfm_segments"]] == [
        "champions", "loyal", "new_customers", "promising", "at_risk", "lost",
    ]
    off = json.loads(report.dashboard_document(spark, location, compare=False).first()["document"])
    assert all(v == 0 for v in off["previous"].values())
    assert off["current"] == doc["current"]


def test_custom_range_from_settings(spark):
    location = data_dir("sf0.01")
    spark.conf.set(RANGE_SETTING, "custom")
    spark.conf.set(START_SETTING, "2024-12-02")
    spark.conf.set(END_SETTING, "2024-12-31")
    try:
        custom = jobs.sales_kpis(spark, location).collect()
    finally:
        for key in (RANGE_SETTING, START_SETTING, END_SETTING):
            spark.conf.unset(key)
    assert sorted(tuple(r) for r in custom) == sorted(tuple(r) for r in jobs.sales_kpis(spark, location).collect())


def test_snapshots_are_reused_while_fresh(spark):
    location = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="shopscope-snapshots-")
    first = report.materialize_reports(spark, location, out)
    assert report.materialize_reports(spark, location, out) == first
    assert set(first.folders) == DASHBOARD_KEYS - {"realtime_active_users"}
    assert all(set(os.listdir(folder)) == set(first.folders) for folder in first.folders.values())
    time.sleep(1)
    renewed = report.materialize_reports(spark, location, out, max_age=timedelta(0))
    assert renewed.key == first.key and renewed.computed_at > first.computed_at
    want = {r["period"]: r["sales"] for r in jobs.sales_kpis(spark, location).collect()}
    for snapshot in (first, renewed):
        assert snapshot.read(spark, "current").first()["sales"] == want["current"]
        assert snapshot.read(spark, "previous").first()["sales"] == want["previous"]


def test_simultaneous_requests_share_one_snapshot(spark, monkeypatch):
    location, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="shopscope-snapshots-")
    periods, at = report_periods(spark), report_as_of(spark, None)
    now = datetime(2025, 1, 1, tzinfo=timezone.utc)
    reports = report.dashboard_reports
    both = threading.Barrier(2)

    def few_reports(*args):
        both.wait()  # neither request has published yet
        return {name: df for name, df in reports(*args).items() if name in ("current", "previous", "inventory")}

    monkeypatch.setattr(report, "dashboard_reports", few_reports)
    with ThreadPoolExecutor(2) as pool:
        served = list(pool.map(lambda _: report.serve_snapshot(Store(spark, location), periods, at, out, now=now), range(2)))
    assert served[0] == served[1] == report.newest_snapshot(spark, out, served[0].key)
    assert served[0].read(spark, "current").count() == 1


def test_keys_of_one_load_share_reports(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="shopscope-snapshots-")
    store = load.load_tables(spark, data_dir("sf0.001"), f"{out}/tables")
    periods, at = report_periods(spark), report_as_of(spark, None)
    written = []
    write = report._write_reports
    monkeypatch.setattr(report, "_write_reports", lambda *args: written.append(args[4]) or write(*args))
    with_previous = report.serve_snapshot(store, periods, at, out)
    without = report.serve_snapshot(store, periods, at, out, compare=False)
    store.release()
    assert written == [None, report.ON_RAW_LISTS] and with_previous.key != without.key
    assert without.read(spark, "current").collect() == with_previous.read(spark, "current").collect()
    assert set(without.read(spark, "previous").first()) == {0} and with_previous.read(spark, "previous").first()["orders"] > 0


def test_missing_optional_tables_read_as_empty(spark):
    from shopscope.operators import kpis

    empty = tempfile.mkdtemp(prefix="shopscope-no-tables-")
    store = Store(spark, empty)
    assert store.visits().count() == 0 and store.funnel_log().count() == 0
    assert [f.name for f in jobs.visits_ingest(spark, empty).schema.fields] == ["visit_id", "last_visit", "hits"]
    traffic = kpis.traffic_kpis(store.visits(), report_periods(spark))
    assert sorted(tuple(r) for r in traffic.collect()) == [("current", 0, 0.0, 0), ("previous", 0, 0.0, 0)]
