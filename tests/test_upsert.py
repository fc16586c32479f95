"""Merging order extracts: order-independent, repeat-safe, and a failed merge changes nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shopscope.plans import jobs
from shopscope.sources import upsert
from shopscope.sources.tables import read_table
from tests.conftest import data_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_any_split_and_order_gives_the_typed_ingest(spark, scale):
    location = data_dir(scale)
    rows = read_table(spark, location, "shop_orders")
    # Four successive extracts by update time; rows without one come last.
    cuts = ["2023-07-01", "2024-01-01", "2024-07-01"]
    updated = F.col("date_updated_gmt")
    bounds = [F.lit(f"{c} 00:00:00").cast("timestamp") for c in cuts]
    parts = [
        rows.filter(updated < bounds[0]),
        rows.filter((updated >= bounds[0]) & (updated < bounds[1])),
        rows.filter((updated >= bounds[1]) & (updated < bounds[2])),
        rows.filter(updated.isNull() | (updated >= bounds[2])),
    ]
    addresses, meta = read_table(spark, location, "order_addresses"), read_table(spark, location, "order_meta")
    want = jobs.orders_typed_ingest(spark, location)
    for order in ([0, 1, 2, 3], [3, 1, 0, 2, 1, 3]):
        target = tempfile.mkdtemp(prefix="shopscope-upsert-")
        for k in order:
            upsert.merge_extract(spark, parts[k], target)
        assert _same(upsert.canonical_target(spark, target, addresses, meta), want)


def test_remerging_changes_nothing_and_failed_merge_keeps_target(spark):
    location = data_dir("sf0.001")
    rows = read_table(spark, location, "shop_orders")
    target = tempfile.mkdtemp(prefix="shopscope-upsert-")
    upsert.merge_extract(spark, rows, target)
    before = upsert.read_target(spark, target)
    upsert.merge_extract(spark, rows, target)
    assert _same(upsert.read_target(spark, target), before)
    versions = upsert.committed_versions(spark, target)
    broken = rows.withColumn("status", F.when(F.col("id") > 0, F.raise_error(F.lit("extract unreadable"))))
    with pytest.raises(Exception):
        upsert.merge_extract(spark, broken, target)
    assert upsert.committed_versions(spark, target) == versions
    assert _same(upsert.read_target(spark, target), before)


def test_reports_read_materialised_facts(spark):
    import tempfile as tf

    from shopscope.plans.store import FACTS_PATH_SETTING, write_order_facts

    location = data_dir("sf0.01")
    path = tf.mkdtemp(prefix="shopscope-facts-") + "/facts"
    write_order_facts(spark, location, path)
    built = jobs.sales_timeline(spark, location)
    spark.conf.set(FACTS_PATH_SETTING, path)
    try:
        read = jobs.sales_timeline(spark, location)
        assert _same(read, built)
        assert _same(jobs.order_facts(spark, location), jobs.Store(spark, location).facts())
    finally:
        spark.conf.unset(FACTS_PATH_SETTING)


def test_reports_read_the_upsert_target(spark):
    from shopscope.plans.store import ORDERS_TARGET_SETTING

    location = data_dir("sf0.01")
    rows = read_table(spark, location, "shop_orders")
    target = tempfile.mkdtemp(prefix="shopscope-upsert-")
    late = F.col("date_updated_gmt") >= F.lit("2024-06-01 00:00:00").cast("timestamp")
    upsert.merge_extract(spark, rows.filter(late | F.col("date_updated_gmt").isNull()), target)
    upsert.merge_extract(spark, rows.filter(~late), target)
    want = sorted(tuple(r) for r in jobs.sales_kpis(spark, location).collect())
    spark.conf.set(ORDERS_TARGET_SETTING, target)
    try:
        got = sorted(tuple(r) for r in jobs.sales_kpis(spark, location).collect())
    finally:
        spark.conf.unset(ORDERS_TARGET_SETTING)
    assert got == want
