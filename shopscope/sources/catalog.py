"""Canonical order items, product dimension, stock and users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.numeric import parse_decimal, parse_long
from shopscope.sources.orders import pivot_meta

ITEM_KEYS = ["_product_id", "_variation_id", "_qty", "_line_total"]
PRODUCT_KEYS = ["_price", "_thumbnail_id"]
PRODUCT_POST_TYPES = ["product", "product_variation"]


def items_from_eav(line_items: DataFrame, line_item_meta: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """Product lines of orders and refunds with product, variation, quantity and total.

    Only ``line_item`` rows whose product id reads as an integer are kept (0 stays and
    means an unknown product). Refund lines keep their negative quantity and total.
    With ``order_ids`` (a frame with ``order_id``), only those orders' lines are built:
    their item ids filter the key-value meta before it is pivoted, so a report over one
    period never pivots the whole meta table.
    """
    items = line_items.filter(F.col("order_item_type") == "line_item").select("order_item_id", "order_id")
    meta_rows = line_item_meta
    if order_ids is not None:
        items = items.join(order_ids.select("order_id"), "order_id", "left_semi")
        meta_rows = line_item_meta.join(items.select("order_item_id"), "order_item_id", "left_semi")
    meta = pivot_meta(meta_rows, "order_item_id", ITEM_KEYS)
    return (
        items.join(meta, "order_item_id", "inner")
        .select(
            F.col("order_item_id").alias("item_id"),
            "order_id",
            parse_long(F.col("_product_id")).alias("product_id"),
            F.coalesce(parse_long(F.col("_variation_id")), F.lit(0).cast("bigint")).alias("variation_id"),
            parse_long(F.col("_qty")).alias("quantity"),
            parse_decimal(F.col("_line_total")).alias("line_total"),
        )
        .filter(F.col("product_id").isNotNull())
    )


def products_from_eav(store_posts: DataFrame, post_meta: DataFrame) -> DataFrame:
    """Product and variation dimension, whatever the post status."""
    posts = store_posts.filter(F.col("post_type").isin(PRODUCT_POST_TYPES)).select("ID", "post_parent", "post_title")
    attrs = pivot_meta(post_meta, "post_id", PRODUCT_KEYS)
    return posts.join(attrs, posts["ID"] == attrs["post_id"], "left").select(
        F.col("ID").alias("product_id"),
        F.col("post_parent").alias("parent_id"),
        F.col("post_title").alias("name"),
        parse_decimal(F.col("_price")).alias("price"),
        F.when(F.col("_thumbnail_id") != "", F.col("_thumbnail_id")).alias("thumbnail"),
    )


def inventory(stock_lookup: DataFrame) -> DataFrame:
    return stock_lookup.select("product_id", "stock_status", "stock_quantity")


def customers(shop_users: DataFrame) -> DataFrame:
    return shop_users.select(F.col("ID").alias("customer_id"), "first_name", "last_name")
