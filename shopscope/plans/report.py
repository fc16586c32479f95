"""The whole dashboard: one JSON document, and report snapshots reused while fresh.

``dashboard_document`` computes every report once over shared, persisted facts and
folds them into one row whose ``document`` column is the dashboard as JSON. Each report
is a bounded aggregate (top-k lists, a 168-cell grid, one row per day of the range), so
the single row stays small whatever the store's size.

``serve_snapshot`` stores the reports as snapshots keyed by range, as-of time, comparison flag and
locale, and serves a stored snapshot while it is younger than ``max_age``. Requests may come at the same
time: each writes its own folder, and the one that is published first is served to all. The live visitor
count is never stored.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.numeric import MONEY_SUM
from shopscope.functions.periods import Period, current_period
from shopscope.operators import customers, funnel, geo, kpis, merchandise, payments, presence
from shopscope.plans.store import Store, report_as_of, report_periods
from shopscope.session import run_folder
from shopscope.sources.published import Entries

KEEP_NULLS = {"ignoreNullFields": "false"}
SNAPSHOT_MAX_AGE = timedelta(minutes=15)
REPORTS_AT_ONCE = 8
NEVER_STORED = {"realtime_active_users"}
#: Reports on raw lists of users and stock, which a load doesn't write; the others depend on the load alone.
ON_RAW_LISTS = {"top_customers", "inventory"}


def _zeros(headline: DataFrame) -> DataFrame:
    """One row of zeros with the columns of a headline report."""
    return headline.sparkSession.range(1).select(*[F.lit(0).cast(f.dataType).alias(f.name) for f in headline.schema])


def dashboard_reports(store: Store, periods: list[Period], at: datetime, compare: bool = True) -> dict[str, DataFrame]:
    """Every dashboard report, keyed as in the dashboard document, over shared facts."""
    period = current_period(periods)
    facts = store.share_facts()
    lifetime = store.lifetime()
    visits = store.visits(periods)
    sales = kpis.sales_kpis(facts, periods)
    traffic = kpis.traffic_kpis(visits, periods)
    headline = kpis.headline(sales, traffic).join(kpis.new_customers(lifetime, periods), "period")
    current = headline.filter(F.col("period") == "current").drop("period")
    if compare and len(periods) > 1:
        previous = headline.filter(F.col("period") == "previous").drop("period")
    else:
        previous = _zeros(current)
    lines = store.period_lines(period)
    region_sales = geo.sales_by_region(facts, period)
    counts = funnel.funnel_counts(store.full_funnel_log(), period)
    timeline = kpis.sales_timeline(facts, period)
    return {
        "current": current,
        "previous": previous,
        "timeline": timeline,
        "top_products": merchandise.top_products(lines, store.products()),
        "top_customers": customers.top_customers(facts, store.customers(), period),
        "customer_metrics": customers.customer_value(lifetime),
        "funnel": funnel.funnel_dropoff(counts, traffic),
        "inventory": merchandise.inventory_health(store.inventory()),
        "geo_countries": geo.with_country_labels(geo.sales_by_country(facts, period)),
        "geo": region_sales,
        "geo_intensity": geo.region_intensity(region_sales),
        "cohort_retention": customers.cohort_retention(customers.cohort_activity(facts, lifetime, at)),
        "customer_revenue_share": customers.revenue_share(facts, period),
        "payment_methods": payments.payment_risk(payments.payment_methods(facts, period)),
        "order_heatmap": kpis.order_heatmap(facts, period),
        "rfm_segments": customers.rfm_segments(customers.rfm_customers(lifetime, at)),
        "product_affinity": merchandise.product_affinity(
            merchandise.product_pairs(
                facts, store.items(merchandise.pair_window_orders(facts, period, at)), period, at
            ),
            store.products(),
        ),
        "kpi_sparklines": kpis.kpi_sparklines(timeline, kpis.daily_traffic(visits, period)),
        "realtime_active_users": presence.active_sessions(
            presence.session_presence(presence.heartbeats(store.tracker_hits()), at)
        ),
    }


SINGLE_ROW = {"current", "previous", "customer_metrics", "inventory", "customer_revenue_share", "realtime_active_users"}


def _as_json_entry(key: str, df: DataFrame) -> DataFrame:
    """(key, value) with the report as JSON: an object for one-row reports, else a list.

    Every list report ends with a global sort; ids from ``monotonically_increasing_id``
    grow with partition and position, so sorting the collected entries by them keeps the
    report's own order. The list is a bounded report.
    """
    cols = F.struct(*df.columns)
    if key in SINGLE_ROW:
        return df.select(F.lit(key).alias("key"), F.to_json(cols, KEEP_NULLS).alias("value"))
    keyed = F.struct(F.monotonically_increasing_id().alias("_o"), *[F.col(c) for c in df.columns]).alias("e")
    entries = df.select(keyed).agg(F.array_sort(F.collect_list("e")).alias("es"))
    return entries.select(
        F.lit(key).alias("key"),
        F.to_json(F.transform("es", lambda e: e.dropFields("_o")), KEEP_NULLS).alias("value"),
    )


def dashboard_document(spark: SparkSession, location: str, as_of=None, range_name=None, compare: bool = True) -> DataFrame:
    """One row: ``document`` is every report as one JSON object."""
    periods = report_periods(spark, as_of, range_name, compare=True)
    reports = dashboard_reports(Store(spark, location), periods, report_as_of(spark, as_of), compare)
    entries = None
    for key, df in reports.items():
        e = _as_json_entry(key, df)
        entries = e if entries is None else entries.unionByName(e)
    pairs = F.concat(F.lit('"'), F.col("key"), F.lit('":'), F.col("value"))
    return entries.agg(
        F.concat(F.lit("{"), F.array_join(F.array_sort(F.collect_list(pairs)), ","), F.lit("}")).alias("document")
    )


def snapshot_key(period: Period, as_of: datetime, compare: bool, locale: str = "en") -> str:
    """A key of the resolved bounds, so custom ranges of different dates never share a snapshot."""
    text = f"{period.start}|{period.end}|{as_of.isoformat(sep=' ')}|{int(compare)}|{locale}"
    return hashlib.md5(text.encode("utf-8")).hexdigest()


@dataclass(frozen=True)
class Snapshot:
    """One published dashboard: ``computed_at`` is in seconds since 1970, ``folders`` says where each report is."""

    key: str
    computed_at: int
    compare: bool
    folders: dict[str, str]

    def read(self, spark: SparkSession, report: str) -> DataFrame:
        rows = spark.read.parquet(f"{self.folders[report]}/{report}")
        return rows if self.compare or report != "previous" else _zeros(rows)


def newest_snapshot(spark: SparkSession, path: str, key: str) -> Snapshot | None:
    """The last published snapshot of a key."""
    value = Entries(spark, f"{path}/published/{key}").newest()[1]
    return Snapshot(**value) if value else None


def _write_reports(store: Store, periods: list[Period], at: datetime, folder: str, names: set[str] | None = None) -> dict[str, str]:
    """Write the reports, or those of ``names``, below the new ``folder``; returns where each one is."""
    reports = {name: df for name, df in dashboard_reports(store, periods, at).items() if name not in NEVER_STORED and (names is None or name in names)}
    # The reports are small jobs of their own; side by side they fill the cluster.
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        list(pool.map(lambda name: reports[name].write.parquet(f"{folder}/{name}"), reports))
    return dict.fromkeys(reports, folder)


def serve_snapshot(
    store: Store,
    periods: list[Period],
    at: datetime,
    path: str,
    compare: bool = True,
    locale: str = "en",
    now: datetime | None = None,
    max_age: timedelta = SNAPSHOT_MAX_AGE,
) -> Snapshot:
    """The snapshot of these bounds if it is younger than ``max_age``, else a new one.

    New snapshots never replace files that a reader may still use, and a failed run is never
    published. Of several runs at the same time, all return the one that is published first. Loaded tables
    never change, so keys that differ in comparison or locale only share the reports on them.
    """
    spark, path = store.spark, path.rstrip("/")
    now = int((now or datetime.now(timezone.utc)).timestamp())
    period = current_period(periods)
    key = snapshot_key(period, at, compare, locale)
    published = Entries(spark, f"{path}/published/{key}")
    number, value = published.newest()
    if value and now - value["computed_at"] < max_age.total_seconds():
        return Snapshot(**value)
    folder = f"{path}/reports/{uuid.uuid4().hex}"
    if store.tables:
        shared = Entries(spark, f"{path}/shared/{hashlib.md5(f'{store.tables}|{period}|{at}|{len(periods)}'.encode()).hexdigest()}")
        known = shared.newest()[1]
        folders = known | _write_reports(store, periods, at, folder, ON_RAW_LISTS if known else None)
        if not known:
            shared.add(1, {name: f for name, f in folders.items() if name not in ON_RAW_LISTS})
    else:
        folders = _write_reports(store, periods, at, folder)
    snapshot = Snapshot(key, now, compare, folders)
    return snapshot if published.add(number + 1, asdict(snapshot)) else Snapshot(**published.newest()[1])


def materialize_reports(
    spark: SparkSession, location: str, path: str, as_of=None, range_name: str | None = None, compare: bool = True, locale: str = "en",
    max_age: timedelta = SNAPSHOT_MAX_AGE,
) -> Snapshot:
    """Store the dashboard of one range as a snapshot, unless a fresh one exists."""
    store = Store(spark, location)
    periods = report_periods(spark, as_of, range_name)
    try:
        return serve_snapshot(store, periods, report_as_of(spark, as_of), path, compare, locale, max_age=max_age)
    finally:
        store.release()


def legacy_store_reports(spark: SparkSession, location: str, as_of=None, range_name=None) -> DataFrame:
    """Order reports of a store that has only the legacy post tables, one row per report row.

    The orders are written first, so the post tables are read for them once and not by every report.
    """
    store = Store(spark, location, tables="", layout="legacy")
    store.write_orders(run_folder(spark, "legacy_store_reports"))
    periods, at = report_periods(spark, as_of, range_name), report_as_of(spark, as_of)
    period, facts = current_period(periods), store.facts()
    reports = {
        "sales_kpis": (kpis.sales_kpis(facts, periods), "period", None, "sales", "orders"),
        "sales_timeline": (kpis.sales_timeline(facts, period), "day", None, "sales", "orders"),
        "sales_by_country": (geo.sales_by_country(facts, period), "code", None, "sales", "orders"),
        "payment_methods": (payments.payment_methods(facts, period), "code", "title", "revenue", "orders"),
        "top_customers": (customers.top_customers(facts, store.customers(), period), "rank", "name", "total_spend", "orders"),
        "top_products": (merchandise.top_products(store.period_lines(period), store.products()), "rank", "name", "revenue", "quantity"),
        "rfm_segments": (customers.rfm_segments(customers.rfm_customers(store.lifetime(), at)), "segment", None, "revenue", "customers"),
    }

    def rows(name: str) -> DataFrame:
        report, item, label, amount, count = reports[name]
        return report.select(
            F.lit(name).alias("report"), F.col(item).cast("string").alias("item"), (F.col(label) if label else F.lit("")).alias("label"),
            F.col(amount).cast(MONEY_SUM).alias("amount"), F.col(count).cast("bigint").alias("count"),
        )

    return reduce(DataFrame.unionByName, map(rows, reports))
