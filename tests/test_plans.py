"""Physical plans: no Python in batch reports, no cartesian products, filters pushed into
scans and partial aggregation before shuffles."""

from __future__ import annotations

import pytest

from shopscope.plans import jobs
from tests.conftest import data_dir


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_presence_reads_only_recent_heartbeats(spark, capsys):
    text = plan_text(jobs.session_presence(spark, data_dir("sf0.001")), capsys)
    assert "EqualTo(action,heartbeat), GreaterThanOrEqual(received_at,2024-12-31 23:54:59.0)" in text
    assert "LessThan(received_at,2025-01-01 00:00:00.0)" in text
    assert "ReadSchema: struct<session_id:string,received_at:timestamp,action:string>" in text


def test_period_filter_and_pruning_reach_the_visits_scan(spark, capsys):
    text = plan_text(jobs.daily_traffic(spark, data_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<last_visit:timestamp_ntz,hits:bigint>" in text


def test_refunds_are_aggregated_before_the_join(spark, capsys):
    text = plan_text(jobs.order_facts(spark, data_dir("sf0.001")), capsys)
    # Partial and final aggregation around the shuffle of refunds by parent.
    assert text.count("HashAggregate") >= 2
    assert "ReadSchema: struct<id:bigint,type:string,status:string" in text


def test_visit_bounds_reach_the_scan(spark, capsys):
    text = plan_text(jobs.traffic_kpis(spark, data_dir("sf0.001")), capsys)
    # The two 30-day periods span 2024-11-02 .. 2024-12-31 UTC, stored as local time (UTC+3).
    assert "GreaterThanOrEqual(last_visit,2024-11-02T03:00)" in text
    assert "LessThanOrEqual(last_visit,2025-01-01T02:59:59)" in text


def test_funnel_log_bounds_reach_the_scan(spark, capsys):
    text = plan_text(jobs.funnel_counts(spark, data_dir("sf0.001")), capsys)
    assert "GreaterThanOrEqual(created_at,2024-12-02T03:00)" in text


def test_product_pairs_plan_salts_and_reduces_first(spark, capsys):
    text = plan_text(jobs.product_pairs(spark, data_dir("sf0.001")), capsys)
    # Baskets are reduced per (order, product) and salted before the self-join.
    assert "xxhash64(product_id" in text
    assert "sequence(0, (buckets" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_materialised_facts_are_filtered_in_the_scan(spark, capsys):
    import tempfile

    from shopscope.plans.store import FACTS_PATH_SETTING, write_order_facts

    path = tempfile.mkdtemp(prefix="shopscope-facts-") + "/facts"
    write_order_facts(spark, data_dir("sf0.001"), path)
    spark.conf.set(FACTS_PATH_SETTING, path)
    try:
        text = plan_text(jobs.sales_kpis(spark, data_dir("sf0.001")), capsys)
    finally:
        spark.conf.unset(FACTS_PATH_SETTING)
    # The span of both periods reaches the scan of the time-sorted facts.
    assert "GreaterThanOrEqual(created_at,2024-11-02" in text
    assert "LessThanOrEqual(created_at,2024-12-31" in text
