"""Merchandise reports: top products, daily product sales, product pairs and affinity,
inventory health and low-stock bestsellers."""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.numeric import MONEY_SUM, pct_of_money_1dp, zero_if_null
from shopscope.functions.periods import Period, ts_literal
from shopscope.operators.customers import rank_top

UNKNOWN_PRODUCT = "Unknown product"
LOW_STOCK_THRESHOLD = 2
AFFINITY_LOOKBACK_MONTHS = 6
AFFINITY_CANDIDATES = 15
# Products per salt bucket when a single basket is split for the pair self-join.
PAIR_BUCKET_ROWS = 1024


def period_orders(facts: DataFrame, orders: DataFrame, period: Period) -> DataFrame:
    """Order ids whose lines belong to the period: its facts and their refund rows.

    Each row carries ``day``, the UTC date of the valid order (a refund row takes its
    parent's date).
    """
    parents = facts.filter(period.contains(F.col("created_at"))).select(
        "order_id", F.to_date("created_at").alias("day")
    )
    refunds = (
        orders.filter(F.col("type") == "shop_order_refund")
        .select(F.col("order_id").alias("refund_id"), F.col("parent_order_id").alias("order_id"))
        .join(parents, "order_id", "inner")
        .select(F.col("refund_id").alias("order_id"), "day")
    )
    return parents.unionByName(refunds)


def period_lines(facts: DataFrame, orders: DataFrame, items: DataFrame, period: Period) -> DataFrame:
    """Item rows with a line total of the period's orders and refunds, with ``day``."""
    return items.filter(F.col("line_total").isNotNull()).join(period_orders(facts, orders, period), "order_id", "inner")


def item_facts(facts: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items of valid orders and of their refunds, with that order's id, time and UTC day.

    A refund's own date and status never count; items of other orders are left out.
    """
    valid = facts.select(F.col("order_id").alias("valid_order_id"), F.col("created_at").alias("order_created_at"))
    refunds = (
        orders.filter(F.col("type") == "shop_order_refund")
        .select("order_id", F.col("parent_order_id").alias("valid_order_id"), F.lit(True).alias("is_refund"))
        .join(valid, "valid_order_id", "inner")
    )
    owners = valid.withColumns({"order_id": F.col("valid_order_id"), "is_refund": F.lit(False)}).unionByName(refunds)
    return items.join(owners, "order_id", "inner").select(
        "item_id", "order_id", "valid_order_id", "is_refund", "product_id", "variation_id", "quantity", "line_total",
        "order_created_at", F.to_date("order_created_at").alias("day"),
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Signed revenue and quantity per product (no roll-up of variations)."""
    return lines.groupBy("product_id").agg(
        F.sum("line_total").cast(MONEY_SUM).alias("revenue"),
        zero_if_null(F.sum("quantity"), "bigint").cast("bigint").alias("quantity"),
    )


def top_products(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Top products by signed revenue with name, price, thumbnail and share of the leader.

    The ``k`` winners are joined to the product dimension after the top-k; adaptive
    execution broadcasts the dimension when its measured size allows, else it is a
    sort-merge join against ``k`` rows.
    """
    top = rank_top(product_totals(lines), [F.col("revenue").desc(), F.col("product_id").asc()], k)
    info = products.select("product_id", "name", "price", "thumbnail")
    leader = F.first("revenue").over(Window.orderBy("rank"))
    return (
        top.join(info, "product_id", "left")
        .withColumn("leader", leader)
        .select(
            "rank",
            "product_id",
            F.coalesce("name", F.lit(UNKNOWN_PRODUCT)).alias("name"),
            "revenue",
            "quantity",
            "price",
            "thumbnail",
            pct_of_money_1dp(F.col("revenue"), F.col("leader")).alias("pct_of_top"),
        )
        .orderBy("rank")
    )


def product_daily_sales(lines: DataFrame) -> DataFrame:
    """Revenue, signed quantity and line count per (day, product)."""
    return (
        lines.groupBy("day", "product_id")
        .agg(
            F.sum("line_total").cast(MONEY_SUM).alias("revenue"),
            zero_if_null(F.sum("quantity"), "bigint").cast("bigint").alias("quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
        .orderBy("day", "product_id")
    )


def minus_months(value: datetime, months: int) -> datetime:
    """Calendar-month subtraction clamped to the month's last day (like ``add_months``)."""
    y, m = divmod(value.year * 12 + (value.month - 1) - months, 12)
    day = min(value.day, calendar.monthrange(y, m + 1)[1])
    return value.replace(year=y, month=m + 1, day=day)


def pair_window_orders(
    facts: DataFrame, period: Period, as_of: datetime, lookback_months: int = AFFINITY_LOOKBACK_MONTHS
) -> DataFrame:
    """Ids of valid orders created from the later of the period start and ``as_of`` minus
    ``lookback_months`` calendar months, to the period end."""
    start = max(period.start, minus_months(as_of, lookback_months))
    return facts.filter(F.col("created_at").between(ts_literal(start), ts_literal(period.end))).select("order_id")


def product_pairs(
    facts: DataFrame,
    items: DataFrame,
    period: Period,
    as_of: datetime,
    lookback_months: int = AFFINITY_LOOKBACK_MONTHS,
    bucket_rows: int = PAIR_BUCKET_ROWS,
) -> DataFrame:
    """Directed pair counts: distinct orders where product a has a lower item id than b.

    Lines are first reduced to one row per (order, product) with its lowest and highest
    item id: the directed pair (a, b) exists in an order exactly when
    ``a.min_item < b.max_item``, so each joined row is one distinct (order, a, b) and a
    plain count replaces a distinct count.

    A basket with more than ``bucket_rows`` products is split for the self-join: its
    ``a`` side is spread over ``ceil(n / bucket_rows)`` salt buckets by product hash and
    its ``b`` side is repeated once per bucket, so one huge order is joined by many tasks
    and every pair is still produced exactly once. Ordinary baskets use one bucket.
    """
    window_orders = pair_window_orders(facts, period, as_of, lookback_months)
    baskets = (
        items.join(window_orders, "order_id", "left_semi")
        .groupBy("order_id", "product_id")
        .agg(F.min("item_id").alias("min_item"), F.max("item_id").alias("max_item"))
    )
    sizes = baskets.groupBy("order_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(bucket_rows)).cast("int").alias("buckets")
    )
    salted = baskets.join(sizes, "order_id", "inner")
    a = salted.select(
        "order_id",
        F.pmod(F.xxhash64("product_id"), F.col("buckets")).cast("int").alias("salt"),
        F.col("product_id").alias("product_a"),
        F.col("min_item").alias("a_min"),
    )
    b = salted.select(
        "order_id",
        F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("salt"),
        F.col("product_id").alias("product_b"),
        F.col("max_item").alias("b_max"),
    )
    return (
        a.join(b, ["order_id", "salt"], "inner")
        .filter((F.col("product_a") != F.col("product_b")) & (F.col("a_min") < F.col("b_max")))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_count"))
    )


def product_affinity(
    pairs: DataFrame, products: DataFrame, k: int = 5, candidate_limit: int | None = AFFINITY_CANDIDATES
) -> DataFrame:
    """Strongest pairs after folding variations into parents.

    The strongest ``candidate_limit`` directed pairs are kept first (None keeps all),
    each side maps to its parent product, the smaller id goes first, and counts of the
    same folded pair add up; a self-pair may result.
    """
    ordered = [F.col("pair_count").desc(), F.col("product_a").asc(), F.col("product_b").asc()]
    candidates = pairs.orderBy(*ordered)
    if candidate_limit is not None:
        candidates = candidates.limit(candidate_limit)
    parent = products.select(
        "product_id", F.when(F.col("parent_id") > 0, F.col("parent_id")).otherwise(F.col("product_id")).alias("parent")
    )
    pa = parent.select(F.col("product_id").alias("product_a"), F.col("parent").alias("parent_a"))
    pb = parent.select(F.col("product_id").alias("product_b"), F.col("parent").alias("parent_b"))
    folded = (
        candidates.join(pa, "product_a", "left")
        .join(pb, "product_b", "left")
        .select(
            F.coalesce("parent_a", "product_a").alias("x"),
            F.coalesce("parent_b", "product_b").alias("y"),
            "pair_count",
        )
        .groupBy(F.least("x", "y").alias("product_a_id"), F.greatest("x", "y").alias("product_b_id"))
        .agg(F.sum("pair_count").cast("bigint").alias("pair_count"))
    )
    top = rank_top(folded, [F.col("pair_count").desc(), F.col("product_a_id").asc(), F.col("product_b_id").asc()], k)
    na = products.select(F.col("product_id").alias("product_a_id"), F.col("name").alias("product_a_name"))
    nb = products.select(F.col("product_id").alias("product_b_id"), F.col("name").alias("product_b_name"))
    return (
        top.join(na, "product_a_id", "left")
        .join(nb, "product_b_id", "left")
        .select(
            "rank",
            "product_a_id",
            F.coalesce("product_a_name", F.lit(UNKNOWN_PRODUCT)).alias("product_a_name"),
            "product_b_id",
            F.coalesce("product_b_name", F.lit(UNKNOWN_PRODUCT)).alias("product_b_name"),
            "pair_count",
        )
        .orderBy("rank")
    )


def inventory_health(inventory: DataFrame, low_threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Units in stock, low-stock and out-of-stock counts over all products and variations."""
    qty, status = F.col("stock_quantity"), F.col("stock_status")
    return inventory.agg(
        zero_if_null(F.sum(F.when(qty > 0, qty)), "bigint").cast("bigint").alias("total_units"),
        F.count_if((status == "instock") & qty.isNotNull() & (qty <= low_threshold)).alias("low_stock"),
        F.count_if(status == "outofstock").alias("out_of_stock"),
    )


def low_stock_bestsellers(lines: DataFrame, inventory: DataFrame, low_threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Products sold in the period whose stock is out, on backorder or nearly gone."""
    qty, status = F.col("stock_quantity"), F.col("stock_status")
    at_risk = inventory.filter(
        status.isin("outofstock", "onbackorder") | (qty.isNotNull() & (qty <= low_threshold))
    )
    return (
        product_totals(lines)
        .filter(F.col("quantity") > 0)
        .join(at_risk, "product_id", "inner")
        .select("product_id", "quantity", "revenue", "stock_status", "stock_quantity")
        .orderBy(F.col("revenue").desc(), "product_id")
    )
