"""Records that reports skip, cannot name or count without money, for a store to mend."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _faults(df: DataFrame, record_id: str, tests: dict[str, Column]) -> DataFrame:
    """A row per record and failed test, in one pass over the records."""
    failed = F.array_compact(F.array(*[F.when(test, name) for name, test in tests.items()]))
    return df.select(F.explode(failed).alias("fault"), F.col(record_id).alias("record_id"), "order_id")


def _missing(df: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """Rows whose ``column`` is null or not among the known ids."""
    return df.join(known.select(F.col(known_column).alias(column)), column, "left_anti")


def store_data_faults(
    facts: DataFrame, orders: DataFrame, line_items: DataFrame, items: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """``fault, record_id, order_id``; a record with several faults has several rows.

    ``line_items`` are the raw rows of which ``items`` are the readable product lines.
    """
    key = F.col("customer_key")
    refunds = orders.filter(F.col("type") == "shop_order_refund").select("order_id", "parent_order_id")
    lines = line_items.filter(F.col("order_item_type") == "line_item").select(F.col("order_item_id").alias("item_id"), "order_id")
    always = F.lit(True)
    return reduce(DataFrame.unionByName, [
        _faults(facts, "order_id", {
            "order_without_total": F.col("total").isNull(),
            "order_without_address": ~F.col("has_billing_address"),
            "order_without_customer": key.isNull() | (key == ""),
        }),
        _faults(_missing(facts.filter(F.col("customer_id") > 0), "customer_id", users, "customer_id"), "order_id", {"unknown_customer": always}),
        _faults(_missing(refunds, "parent_order_id", facts, "order_id"), "order_id", {"refund_without_order": always}),
        _faults(_missing(lines, "item_id", items, "item_id"), "item_id", {"item_without_product": always}),
        _faults(items, "item_id", {"item_without_total": F.col("line_total").isNull()}),
        _faults(_missing(items, "product_id", products, "product_id"), "item_id", {"unknown_product": always}),
        _faults(_missing(items, "order_id", orders, "order_id"), "item_id", {"item_without_order": always}),
    ])
