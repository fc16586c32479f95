"""Cross-report invariants, and results that do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopscope.functions.periods import resolve_range
from shopscope.operators import facts as facts_ops
from shopscope.operators import funnel, kpis
from shopscope.plans import jobs
from shopscope.plans.store import DEFAULT_AS_OF
from shopscope.sources.orders import orders_from_typed
from shopscope.sources.tables import read_table
from tests.conftest import data_dir

LOCATION_SCALE = "sf0.01"


def test_reports_add_up(spark):
    location = data_dir(LOCATION_SCALE)
    current = {r["period"]: r for r in jobs.sales_kpis(spark, location).collect()}["current"]
    heatmap = jobs.order_heatmap(spark, location).agg(F.sum("orders")).first()[0]
    methods = jobs.payment_methods(spark, location).agg(F.sum("orders")).first()[0]
    assert heatmap == methods == current["orders"]
    customers = jobs.rfm_segments(spark, location).agg(F.sum("customers")).first()[0]
    assert customers == jobs.customer_lifetime(spark, location).count()
    value = jobs.customer_value(spark, location).first()
    assert value["repeat_customers"] + value["onetime_customers"] == customers
    assert all(r["m0"] == 100.0 for r in jobs.cohort_retention(spark, location).collect())
    daily = jobs.product_daily_sales(spark, location).groupBy("product_id").agg(F.sum("revenue").alias("r"))
    top = jobs.top_products(spark, location).select("product_id", "revenue")
    assert top.join(daily, "product_id").filter(F.col("r") != F.col("revenue")).count() == 0


def test_results_do_not_depend_on_partitioning_or_row_order(spark):
    location = data_dir(LOCATION_SCALE)
    periods = resolve_range("30days", DEFAULT_AS_OF)
    raw = [read_table(spark, location, t) for t in ("shop_orders", "order_addresses", "order_meta")]

    def kpis_of(parts: int, seed: int):
        shuffled = [t.orderBy(F.rand(seed)).repartition(parts) for t in raw]
        facts = facts_ops.order_facts(orders_from_typed(*shuffled))
        return sorted(tuple(r) for r in kpis.sales_kpis(facts, periods).collect())

    assert kpis_of(1, 1) == kpis_of(13, 2) == kpis_of(5, 3)


def test_first_events_is_stable_under_repeats(spark):
    log = read_table(spark, data_dir(LOCATION_SCALE), "funnel_log")
    once = funnel.first_events(log)
    doubled = funnel.first_events(log.unionByName(log).repartition(7))
    assert once.exceptAll(doubled).count() == 0 and doubled.exceptAll(once).count() == 0
    assert funnel.first_events(once).exceptAll(once).count() == 0
