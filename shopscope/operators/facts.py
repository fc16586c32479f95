"""Shared facts: valid orders with refunds attached, and the all-time customer rollup.

Refunds are summed per parent before the join, so a parent with many refunds never
multiplies rows, and the refund side shrinks to one row per refunded order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.functions.dimensions import VALID_STATUSES
from shopscope.functions.numeric import MONEY_SUM, zero_if_null

FACT_COLUMNS = [
    "order_id", "status", "created_at", "total", "customer_id", "email", "country", "state",
    "payment_method", "payment_title", "has_billing_address", "customer_key", "refund", "has_refund", "net",
]


def valid_orders(orders: DataFrame, statuses: list[str] = VALID_STATUSES) -> DataFrame:
    """Orders (not refunds) whose status counts as a sale."""
    return orders.filter((F.col("type") == "shop_order") & F.col("status").isin(statuses))


def customer_key(customer_id: Column, email: Column) -> Column:
    """The customer id as text when positive, else the (normalised) billing email."""
    return F.when(customer_id > 0, customer_id.cast("string")).otherwise(email)


def refunds_by_parent(orders: DataFrame) -> DataFrame:
    """Per refunded order: sum of absolute refund totals (nulls skipped, 0 if all null)."""
    return (
        orders.filter(F.col("type") == "shop_order_refund")
        .groupBy(F.col("parent_order_id").alias("order_id"))
        .agg(zero_if_null(F.sum(F.abs(F.col("total")))).cast(MONEY_SUM).alias("refund"))
    )


def order_facts(orders: DataFrame, statuses: list[str] = VALID_STATUSES) -> DataFrame:
    """Valid orders with ``customer_key``, ``refund``, ``has_refund`` and ``net``.

    A refund counts on its parent's date whatever its own date or status; refunds of
    orders that are not valid are ignored. ``net = total - refund`` is not clamped and
    is null when the total is.
    """
    refunds = refunds_by_parent(orders)
    return (
        valid_orders(orders, statuses)
        .join(refunds, "order_id", "left")
        .select(
            "order_id", "status", "created_at", "total", "customer_id", "email", "country", "state",
            "payment_method", "payment_title", "has_billing_address",
            customer_key(F.col("customer_id"), F.col("email")).alias("customer_key"),
            zero_if_null(F.col("refund")).alias("refund"),
            F.col("refund").isNotNull().alias("has_refund"),
            (F.col("total") - zero_if_null(F.col("refund"))).cast(MONEY_SUM).alias("net"),
        )
    )


def was_refunded() -> Column:
    """Whether a fact has the refunded status or any refund row."""
    return (F.col("status") == "wc-refunded") | F.col("has_refund")


def persist_facts(facts: DataFrame) -> DataFrame:
    """Keep the facts for reuse by several reports; lost blocks recompute from lineage."""
    return facts.persist(StorageLevel.MEMORY_AND_DISK)


def customer_lifetime(facts: DataFrame) -> DataFrame:
    """All-time rollup per customer key; all null keys form one row, the empty key another."""
    return facts.groupBy("customer_key").agg(
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("orders"),
        zero_if_null(F.sum("net")).cast(MONEY_SUM).alias("net_spend"),
    )


def money_totals() -> list[Column]:
    """gross (null totals add 0), refunds, clamped net sales and order count."""
    gross = zero_if_null(F.sum("total")).cast(MONEY_SUM)
    refunds = zero_if_null(F.sum("refund")).cast(MONEY_SUM)
    return [
        gross.alias("gross"),
        refunds.alias("refunds"),
        F.greatest(gross - refunds, F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("sales"),
        F.count(F.lit(1)).alias("orders"),
    ]
