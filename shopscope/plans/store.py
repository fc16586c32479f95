"""Canonical tables of one store, built lazily from its raw extracts at a location.

Every job starts here: the raw tables are read with fixed schemas, turned into the
canonical orders, items, products and activity tables, and shared by the reports. The
facts and the customer rollup are built once per ``Store`` and reused.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.periods import DEFAULT_RANGE, Period, current_period, parse_instant, resolve_range
from shopscope.operators import facts as facts_ops
from shopscope.operators import funnel, merchandise
from shopscope.session import configure
from shopscope.sources import activity, catalog, orders, upsert
from shopscope.sources.tables import SCHEMAS, read_optional_table, read_table

# Default reporting time of a job; override per call or with the session setting below.
DEFAULT_AS_OF = "2024-12-31 23:59:59"
AS_OF_SETTING = "shopscope.as_of"
RANGE_SETTING = "shopscope.range"
# Bounds of a ``custom`` range (dates); a missing one takes its 30-day value.
START_SETTING = "shopscope.start"
END_SETTING = "shopscope.end"
# Folder of order facts written by ``write_order_facts``; reports read it when set.
FACTS_PATH_SETTING = "shopscope.facts_path"
# Target folder of ``sources.upsert.merge_extract``; canonical orders come from it when set.
ORDERS_TARGET_SETTING = "shopscope.orders_target"
# Folder written by ``plans.load.load_tables``; reports read nothing else when it is set.
TABLES_SETTING = "shopscope.tables"
# ``typed`` or ``legacy``: the raw tables that orders are read from.
LAYOUT_SETTING = "shopscope.layout"
FACTS_SCHEMA = (
    "order_id bigint, status string, created_at timestamp, total decimal(26,8), customer_id bigint, email string, "
    "country string, state string, payment_method string, payment_title string, has_billing_address boolean, "
    "customer_key string, refund decimal(38,8), has_refund boolean, net decimal(38,8), month date"
)
# The tables that a load writes, no others.
LOADED_SCHEMAS = {
    "orders": orders.ORDERS_SCHEMA,
    "order_items": (
        "item_id bigint, order_id bigint, product_id bigint, variation_id bigint, quantity bigint, line_total decimal(26,8)"
    ),
    "products": "product_id bigint, parent_id bigint, name string, price decimal(26,8), thumbnail string",
    "visits": "visit_id bigint, last_visit timestamp, hits bigint",
    "funnel_log": SCHEMAS["funnel_log"],
    "order_facts": FACTS_SCHEMA,
    "item_facts": (
        "item_id bigint, order_id bigint, valid_order_id bigint, is_refund boolean, product_id bigint, variation_id bigint, "
        "quantity bigint, line_total decimal(26,8), order_created_at timestamp, day date"
    ),
}


@dataclass
class Store:
    """``tables`` and ``layout`` default to the session settings; empty ``tables`` means the raw extracts."""

    spark: SparkSession
    location: str
    tables: str | None = None
    layout: str | None = None
    _cache: dict = field(default_factory=dict)
    _shared: bool = False

    def __post_init__(self) -> None:
        configure(self.spark)
        if self.tables is None:
            self.tables = self.spark.conf.get(TABLES_SETTING, "")
        if self.layout is None:
            self.layout = self.spark.conf.get(LAYOUT_SETTING, "typed")

    def loaded(self, name: str) -> DataFrame:
        """One of the canonical tables that a load has written."""
        return self.spark.read.schema(LOADED_SCHEMAS[name]).parquet(f"{self.tables.rstrip('/')}/{name}")

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)

    def _memo(self, key: str, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def orders(self) -> DataFrame:
        """Canonical orders: loaded ones, else those of the store's layout.

        When the session names an upsert target, the merged extracts are the order rows of the
        typed layout; otherwise the raw ``shop_orders`` extract at the location is.
        """
        if self.tables:
            return self.loaded("orders")
        if self.layout == "legacy":
            return self.legacy_orders()
        target = self.spark.conf.get(ORDERS_TARGET_SETTING, None)
        rows = upsert.read_target(self.spark, target) if target else self.raw("shop_orders")
        return self._memo(
            "orders",
            lambda: orders.orders_from_typed(rows, self.raw("order_addresses"), self.raw("order_meta")),
        )

    def legacy_orders(self) -> DataFrame:
        return self._memo("legacy_orders", lambda: orders.orders_from_legacy(self.raw("store_posts"), self.raw("post_meta")))

    def facts(self) -> DataFrame:
        """Order facts: read from the materialised facts table when the session names one,
        else built from the raw extracts."""
        if self.tables:
            return self._memo("facts", lambda: self.loaded("order_facts").drop("month"))
        path = self.spark.conf.get(FACTS_PATH_SETTING, None)
        if path and self.layout == "typed":
            return self._memo(
                "facts", lambda: self.spark.read.schema(FACTS_SCHEMA).parquet(path).drop("month")
            )
        return self._memo("facts", lambda: facts_ops.order_facts(self.orders()))

    def write_orders(self, folder: str) -> None:
        """Write the orders and their facts below a new folder; what this store builds afterwards reads them there."""
        self.orders().write.parquet(f"{folder}/orders")
        key = "legacy_orders" if self.layout == "legacy" else "orders"
        self._cache[key] = self.spark.read.schema(orders.ORDERS_SCHEMA).parquet(f"{folder}/orders")
        write_facts(facts_ops.order_facts(self._cache[key]), f"{folder}/order_facts")
        self._cache["facts"] = self.spark.read.schema(FACTS_SCHEMA).parquet(f"{folder}/order_facts").drop("month")

    def share_facts(self) -> DataFrame:
        """Persist the facts and the customer rollup so several reports reuse them."""
        if not self._shared:
            self._cache["facts"] = facts_ops.persist_facts(self.facts())
            self._cache["lifetime"] = facts_ops.persist_facts(facts_ops.customer_lifetime(self._cache["facts"]))
            self._shared = True
        return self._cache["facts"]

    def release(self) -> None:
        """Drop what ``share_facts`` keeps."""
        if self._shared:
            self._cache.pop("lifetime").unpersist()
            self._cache.pop("facts").unpersist()
            self._shared = False

    def lifetime(self) -> DataFrame:
        return self._memo("lifetime", lambda: facts_ops.customer_lifetime(self.facts()))

    def items(self, order_ids: DataFrame | None = None) -> DataFrame:
        """Canonical order items, or only those of ``order_ids`` (a frame with ``order_id``)."""
        if self.tables:
            items = self.loaded("order_items")
            return items if order_ids is None else items.join(order_ids.select("order_id"), "order_id", "left_semi")
        if order_ids is not None:
            return catalog.items_from_eav(self.raw("line_items"), self.raw("line_item_meta"), order_ids)
        return self._memo("items", lambda: catalog.items_from_eav(self.raw("line_items"), self.raw("line_item_meta")))

    def item_facts(self) -> DataFrame:
        """Items with their valid parent order and its day."""
        if self.tables:
            return self.loaded("item_facts")
        return merchandise.item_facts(self.facts(), self.orders(), self.items())

    def period_lines(self, period: Period) -> DataFrame:
        """Item rows with a line total of the period's orders and their refunds, with ``day``."""
        if self.tables:
            return self.item_facts().filter(F.col("line_total").isNotNull() & period.contains(F.col("order_created_at")))
        ids = merchandise.period_orders(self.facts(), self.orders(), period)
        return merchandise.period_lines(self.facts(), self.orders(), self.items(ids), period)

    def products(self) -> DataFrame:
        if self.tables:
            return self.loaded("products")
        return self._memo("products", lambda: catalog.products_from_eav(self.raw("store_posts"), self.raw("post_meta")))

    def inventory(self) -> DataFrame:
        return catalog.inventory(self.raw("stock_lookup"))

    def customers(self) -> DataFrame:
        return catalog.customers(self.raw("shop_users"))

    def visits(self, periods: list[Period] | None = None) -> DataFrame:
        """Visitor statistics in UTC; a store without the table has no visits.

        With ``periods``, rows outside their overall span are dropped by comparing the
        stored local time with shifted constants, which the Parquet scan can use; the
        reports still apply their exact period bounds.
        """
        if self.tables:
            return self.loaded("visits")
        raw = read_optional_table(self.spark, self.location, "visitor_stats")
        if periods:
            raw = raw.filter(activity.local_between(F.col("last_visit"), min(p.start for p in periods), max(p.end for p in periods)))
            return activity.visits(raw)
        return self._memo("visits", lambda: activity.visits(raw))

    def tracker_hits(self) -> DataFrame:
        return self.raw("tracker_hits")

    def funnel_log(self) -> DataFrame:
        """The stored funnel log; a store without it has logged nothing yet."""
        return read_optional_table(self.spark, self.location, "funnel_log")

    def appended_events(self) -> DataFrame:
        """Log rows that the tracker requests add to the stored funnel log."""
        return funnel.new_funnel_events(funnel.validate_events(funnel.classify_hits(self.tracker_hits())), self.funnel_log())

    def full_funnel_log(self) -> DataFrame:
        """The stored funnel log with the rows that the tracker requests add."""
        if self.tables:
            return self.loaded("funnel_log")
        return funnel.funnel_log_with(self.funnel_log(), self.appended_events())


def write_order_facts(spark: SparkSession, location: str, path: str) -> str:
    """Write the order facts to the new folder ``path``, by UTC month and sorted by time.

    Reports then read ``path`` (set ``shopscope.facts_path``) instead of rebuilding the
    newest order versions from the raw extract. Each file holds one time slice, so
    Parquet min/max statistics are tight and period filters on ``created_at`` skip row
    groups.
    """
    write_facts(Store(spark, location, tables="").facts(), path)
    return path


def write_facts(facts: DataFrame, path: str) -> None:
    # Range partitioning by time spreads a busy month over several tasks and files.
    (
        facts.withColumn("month", F.trunc(F.to_date("created_at"), "month"))
        .repartitionByRange("created_at")
        .sortWithinPartitions("month", "created_at")
        .write.partitionBy("month")
        .parquet(path)
    )


def report_as_of(spark: SparkSession, as_of: str | datetime | None) -> datetime:
    if as_of is None:
        as_of = spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF)
    return parse_instant(as_of)


def month_start(at: datetime) -> datetime:
    return at.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def report_periods(
    spark: SparkSession,
    as_of: str | datetime | None = None,
    range_name: str | None = None,
    compare: bool = True,
) -> list[Period]:
    """Current and previous period of the dashboard request."""
    if range_name is None:
        range_name = spark.conf.get(RANGE_SETTING, DEFAULT_RANGE)
    start = spark.conf.get(START_SETTING, None) or None
    end = spark.conf.get(END_SETTING, None) or None
    return resolve_range(range_name, report_as_of(spark, as_of), start=start, end=end, compare=compare)


def report_current(spark: SparkSession, as_of=None, range_name=None) -> Period:
    return current_period(report_periods(spark, as_of, range_name))
