"""Ready-to-run report and ingest jobs.

Each job takes ``(spark, location)``: ``location`` is the folder holding the store's raw
extracts as ``{table}.parquet``. Report jobs take an optional ``as_of`` and ``range_name``
(defaults: the ``shopscope.as_of`` / ``shopscope.range`` session settings, else
``DEFAULT_AS_OF`` and 30 days) and return a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shopscope.functions.periods import PRESET_RANGES, resolve_range
from shopscope.operators import facts as facts_ops
from shopscope.operators import customers, faults, funnel, geo, history, identity, kpis, merchandise, migration, payments, presence, profiles, repurchase, restatements, risk_model, sessions, trends
from shopscope.plans.load import write_table
from shopscope.plans.store import Store, month_start, report_as_of, report_current, report_periods
from shopscope.session import run_folder
from shopscope.sources import reconcile
from shopscope.sources.orders import newest_versions

# ---------------------------------------------------------------- canonical tables


def orders_typed_ingest(spark: SparkSession, location: str) -> DataFrame:
    """The written table of canonical orders from typed orders, billing addresses and payment meta."""
    return write_table(Store(spark, location, tables="", layout="typed").orders(), "orders")


def orders_legacy_ingest(spark: SparkSession, location: str) -> DataFrame:
    """The written table of canonical orders from the legacy post and post-meta layout."""
    return write_table(Store(spark, location, tables="", layout="typed").legacy_orders(), "orders")


def order_items_ingest(spark: SparkSession, location: str) -> DataFrame:
    """The written table of order items (product lines of orders and refunds)."""
    return write_table(Store(spark, location, tables="", layout="typed").items(), "order_items")


def products_ingest(spark: SparkSession, location: str) -> DataFrame:
    """The written product table with title, parent, price and thumbnail."""
    return write_table(Store(spark, location, tables="", layout="typed").products(), "products")


def visits_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Visitor statistics in UTC; a missing table reads as empty."""
    return Store(spark, location).visits()


def order_facts(spark: SparkSession, location: str) -> DataFrame:
    """Valid orders with customer key, attached refunds and net value, persisted for reuse."""
    return facts_ops.persist_facts(Store(spark, location).facts())


def customer_lifetime(spark: SparkSession, location: str) -> DataFrame:
    """All-time rollup per customer key."""
    return Store(spark, location).lifetime()


# ---------------------------------------------------------------- KPIs


def sales_kpis(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Net sales (clamped at 0), orders and AOV for the current and previous period."""
    store = Store(spark, location)
    return kpis.sales_kpis(store.facts(), report_periods(spark, as_of, range_name))


# First and last date of each request; a missing one takes its 30-day value.
CUSTOM_RANGES = (("2024-09-10", "2024-09-12"), ("2024-11-20", None), (None, "2024-12-15"))


def custom_range_kpis(spark: SparkSession, location: str, as_of=None, requests=CUSTOM_RANGES) -> DataFrame:
    """Sales, orders and AOV of custom date ranges, numbered from 1, and of the period before each."""
    at = report_as_of(spark, as_of)
    ranges = {str(k): resolve_range("custom", at, start=start, end=end) for k, (start, end) in enumerate(requests, 1)}
    found = kpis.range_kpis(Store(spark, location).facts(), ranges)
    return found.withColumn("range", found["range"].cast("int")).withColumnRenamed("range", "request")


def range_kpis(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Every preset range resolved at one as-of time, current and previous periods."""
    at = report_as_of(spark, as_of)
    ranges = {name: resolve_range(name, at) for name in PRESET_RANGES}
    return kpis.range_kpis(Store(spark, location).facts(), ranges)


def history_start(at: datetime) -> date:
    """Histories begin with the year before that of the as-of time."""
    return date(at.year - 1, 1, 1)


def kpi_history(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """The headline figures of every preset range at the end of each day."""
    at, store = report_as_of(spark, as_of), Store(spark, location)
    ranges = history.past_ranges(spark, history_start(at), at.date())
    return history.headline_of_ranges(store.facts(), store.lifetime(), store.visits(), ranges)


def new_customers(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Customers whose first valid order ever falls in the current or previous period."""
    return kpis.new_customers(Store(spark, location).lifetime(), report_periods(spark, as_of, range_name))


def traffic_kpis(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Sessions, bounce rate and estimated visit duration per period from visitor statistics."""
    periods = report_periods(spark, as_of, range_name)
    return kpis.traffic_kpis(Store(spark, location).visits(periods), periods)


def conversion_rate(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Orders per 100 sessions in each period."""
    store = Store(spark, location)
    periods = report_periods(spark, as_of, range_name)
    return kpis.conversion_rate(kpis.sales_kpis(store.facts(), periods), kpis.traffic_kpis(store.visits(periods), periods))


def kpi_change(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Period-over-period change and status of the six headline KPIs."""
    store = Store(spark, location)
    periods = report_periods(spark, as_of, range_name)
    sales = kpis.sales_kpis(store.facts(), periods)
    traffic = kpis.traffic_kpis(store.visits(periods), periods)
    return kpis.kpi_change(sales, traffic)


def sales_timeline(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Net sales (clamped per day) and orders per day of the current period."""
    return kpis.sales_timeline(Store(spark, location).facts(), report_current(spark, as_of, range_name))


def daily_traffic(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Sessions and bounced sessions per day of the current period."""
    period = report_current(spark, as_of, range_name)
    return kpis.daily_traffic(Store(spark, location).visits([period]), period)


def kpi_sparklines(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Six daily KPI series on the days that have orders."""
    store = Store(spark, location)
    period = report_current(spark, as_of, range_name)
    return kpis.kpi_sparklines(kpis.sales_timeline(store.facts(), period), kpis.daily_traffic(store.visits([period]), period))


def order_heatmap(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Orders by store-time weekday and hour, all 168 cells."""
    return kpis.order_heatmap(Store(spark, location).facts(), report_current(spark, as_of, range_name))


def monthly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Gross, refunds, net sales, orders, AOV and new customers per month, all time."""
    store = Store(spark, location)
    return trends.monthly_sales(store.facts(), store.lifetime())


def sales_restatements(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Each month's net sales as known at its own end and at every later month's end."""
    at = report_as_of(spark, as_of)
    return restatements.sales_restatements(Store(spark, location).raw("shop_orders"), history_start(at), month_start(at).date())


def refund_lag(spark: SparkSession, location: str) -> DataFrame:
    """Refund counts and amounts by days between order and refund."""
    store = Store(spark, location)
    return trends.refund_lag(store.orders(), store.facts())


def order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order net value per month."""
    return trends.order_value_quantiles(Store(spark, location).facts())


# ---------------------------------------------------------------- customers


def top_customers(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Top five buyers of the current period by net spend, with a display name."""
    store = Store(spark, location)
    return customers.top_customers(store.facts(), store.customers(), report_current(spark, as_of, range_name))


def customer_value(spark: SparkSession, location: str) -> DataFrame:
    """Average lifetime value and repeat / one-time customer counts, all time."""
    return customers.customer_value(Store(spark, location).lifetime())


def revenue_share(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Current-period revenue of returning versus one-order customers."""
    return customers.revenue_share(Store(spark, location).facts(), report_current(spark, as_of, range_name))


def cohort_activity(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Distinct active buyers per first-order month and month offset (six cohorts)."""
    store = Store(spark, location)
    return customers.cohort_activity(store.facts(), store.lifetime(), report_as_of(spark, as_of))


def cohort_retention(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Retention percentages per cohort for month offsets 0-5."""
    return customers.cohort_retention(cohort_activity(spark, location, as_of))


def rfm_customers(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Recency, frequency, monetary value and rule-based segment per customer."""
    return customers.rfm_customers(Store(spark, location).lifetime(), report_as_of(spark, as_of))


def rfm_segments(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Customers, revenue and revenue share of the six RFM segments."""
    return customers.rfm_segments(rfm_customers(spark, location, as_of))


def segment_migration(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """How customers move between the RFM segments from month to month."""
    at = report_as_of(spark, as_of)
    return migration.segment_migration(Store(spark, location).facts(), history_start(at), month_start(at).date())


def customer_profiles(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """One profile per identifiable customer: contact, history, segment and favourite product."""
    store = Store(spark, location)
    return profiles.customer_profiles(store.facts(), store.lifetime(), store.customers(), store.item_facts(), report_as_of(spark, as_of))


PURCHASE_CUTOFF = datetime(2024, 10, 1)


def repeat_purchase_model(spark: SparkSession, location: str, cutoff=PURCHASE_CUTOFF) -> DataFrame:
    """Chance of every customer known before ``cutoff`` to buy again within 90 days of it."""
    return repurchase.repurchase_probabilities(Store(spark, location).facts(), cutoff)


# ---------------------------------------------------------------- merchandise


def _period_lines(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    return Store(spark, location).period_lines(report_current(spark, as_of, range_name))


def top_products(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Top five products of the current period by signed revenue, refund lines included."""
    lines = _period_lines(spark, location, as_of, range_name)
    return merchandise.top_products(lines, Store(spark, location).products())


def product_daily_sales(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Signed revenue, quantity and lines per product and day of the current period."""
    return merchandise.product_daily_sales(_period_lines(spark, location, as_of, range_name))


def low_stock_bestsellers(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Products sold in the current period whose stock is out, on backorder or nearly gone."""
    lines = _period_lines(spark, location, as_of, range_name)
    return merchandise.low_stock_bestsellers(lines, Store(spark, location).inventory())


def product_pairs(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Directed counts of orders holding two different products (period, at most six months)."""
    store = Store(spark, location)
    period, at = report_current(spark, as_of, range_name), report_as_of(spark, as_of)
    items = store.items(merchandise.pair_window_orders(store.facts(), period, at))
    return merchandise.product_pairs(store.facts(), items, period, at)


def product_affinity(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Five strongest product pairs after folding variations into their parents."""
    pairs = product_pairs(spark, location, as_of, range_name)
    return merchandise.product_affinity(pairs, Store(spark, location).products())


def inventory_health(spark: SparkSession, location: str) -> DataFrame:
    """Units in stock, low-stock and out-of-stock counts over the catalog."""
    return merchandise.inventory_health(Store(spark, location).inventory())


# ---------------------------------------------------------------- geography and payments


def sales_by_country(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Net sales, orders and share per billing country for the current period."""
    return geo.sales_by_country(Store(spark, location).facts(), report_current(spark, as_of, range_name))


def country_labels(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Per-country sales with country name and flag."""
    return geo.with_country_labels(sales_by_country(spark, location, as_of, range_name))


def sales_by_region(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Net sales and orders per Egyptian governorate, unmapped states pooled."""
    return geo.sales_by_region(Store(spark, location).facts(), report_current(spark, as_of, range_name))


def top_regions_with_rest(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """The four leading regions and one row summing the rest."""
    return geo.top_regions_with_rest(sales_by_region(spark, location, as_of, range_name))


def region_intensity(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """All governorates, zero-filled, with sales relative to the strongest and a tier."""
    return geo.region_intensity(sales_by_region(spark, location, as_of, range_name))


def payment_methods(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Orders, net revenue and refunded orders per payment method."""
    return payments.payment_methods(Store(spark, location).facts(), report_current(spark, as_of, range_name))


def payment_risk(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Payment methods flagged for cash on delivery and graded by refund rate."""
    return payments.payment_risk(payment_methods(spark, location, as_of, range_name))


def payment_risk_by_country(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Refund risk per country and payment code over the last twelve months."""
    period = report_current(spark, as_of, "12months")
    return payments.payment_risk_by_country(Store(spark, location).facts(), period)


# ---------------------------------------------------------------- funnel and presence


def classify_hits(spark: SparkSession, location: str) -> DataFrame:
    """Funnel events derived from raw tracker requests, with their origin."""
    return funnel.classify_hits(Store(spark, location).tracker_hits())


def validate_events(spark: SparkSession, location: str) -> DataFrame:
    """Derived events with normalised session and type and a reject reason."""
    return funnel.validate_events(classify_hits(spark, location))


def first_events(spark: SparkSession, location: str) -> DataFrame:
    """The first logged event per session and event type, all time."""
    return funnel.first_events(Store(spark, location).funnel_log())


def appended_funnel_events(spark: SparkSession, location: str) -> DataFrame:
    """Batch form of the funnel ingest: log rows the tracker log adds to the funnel log."""
    return Store(spark, location).appended_events()


def funnel_counts(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Distinct sessions per funnel step in the current period (stored plus newly derived events)."""
    return funnel.funnel_counts(Store(spark, location).full_funnel_log(), report_current(spark, as_of, range_name))


def funnel_history(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Distinct sessions per funnel step for every preset range at the end of each day, from a written rollup."""
    at = report_as_of(spark, as_of)
    path = f"{run_folder(spark, 'funnel_history')}/rollup"
    history.funnel_rollup(Store(spark, location).full_funnel_log()).write.parquet(path)
    return history.funnel_history(spark.read.parquet(path), history_start(at), at.date())


def funnel_dropoff(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Each funnel step's share of the traffic base and its drop-off from the previous step."""
    counts = funnel_counts(spark, location, as_of, range_name)
    return funnel.funnel_dropoff(counts, traffic_kpis(spark, location, as_of, range_name))


def daily_funnel_counts(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Distinct sessions per funnel step and day of the current period."""
    return funnel.daily_funnel_counts(Store(spark, location).full_funnel_log(), report_current(spark, as_of, range_name))


def session_funnel_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per session, first time of each funnel step and the deepest step reached."""
    return funnel.session_funnel_summary(Store(spark, location).full_funnel_log())


def tracker_sessions(spark: SparkSession, location: str) -> DataFrame:
    """The written table of measured visitor sessions, for stores without visitor statistics."""
    return write_table(sessions.tracker_sessions(Store(spark, location).tracker_hits()), "tracker_sessions", sessions.SESSIONS_SCHEMA)


def session_presence(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Sessions with a heartbeat in the 300 seconds up to the as-of time."""
    beats = presence.heartbeats(Store(spark, location).tracker_hits())
    return presence.session_presence(beats, report_as_of(spark, as_of))


def active_sessions(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Live visitor count at the as-of time."""
    return presence.active_sessions(session_presence(spark, location, as_of))


def live_count_series(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Active sessions every 20 s from the start of the as-of month to the as-of time."""
    at = report_as_of(spark, as_of)
    beats = presence.heartbeats(Store(spark, location).tracker_hits())
    return presence.live_count_series(beats, month_start(at), at)


def approx_daily_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct browser sessions per day from the tracker log."""
    return presence.approx_daily_sessions(Store(spark, location).tracker_hits())


# ---------------------------------------------------------------- identities, risk, layouts


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Customer ids and emails grouped into connected identities through shared orders."""
    store = Store(spark, location)
    newest = newest_versions(
        store.raw("shop_orders").select("id", "type", "status", "parent_order_id", "date_created_gmt",
                                        "date_updated_gmt", "total_amount", "customer_id", "billing_email")
    )
    return identity.identity_groups(newest)


REFUND_MODEL_CUTOFF = datetime(2024, 10, 1)
REFUND_SCORE_END = datetime(2024, 11, 30, 23, 59, 59)


def refund_risk_model(spark: SparkSession, location: str, cutoff=REFUND_MODEL_CUTOFF, score_end=REFUND_SCORE_END) -> DataFrame:
    """Train on orders before ``cutoff`` and score the valid orders from ``cutoff`` to ``score_end``."""
    store = Store(spark, location)
    # Training and scoring both read the features; keep them for the second pass.
    features = risk_model.order_features(store.facts(), store.items()).persist(StorageLevel.MEMORY_AND_DISK)
    model = risk_model.train_refund_model(features, cutoff)
    return risk_model.score_orders(model, features, cutoff, score_end)


def layout_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose typed and legacy copies disagree or exist in one layout only."""
    store = Store(spark, location, tables="", layout="typed")
    return reconcile.layout_reconciliation(store.orders(), store.legacy_orders())


def store_data_faults(spark: SparkSession, location: str) -> DataFrame:
    """Records that reports skip, cannot name or count without money, with the fault.

    Orders and items are written first, as most tests read them.
    """
    store = Store(spark, location)
    orders, items = write_table(store.orders(), "orders"), write_table(store.items(), "order_items")
    return faults.store_data_faults(facts_ops.order_facts(orders), orders, store.raw("line_items"), items, store.products(), store.customers())
