"""Canonical orders from either store layout.

Both builders return the same schema (``ORDERS_SCHEMA``): one row per order or refund,
with billing country/state and the payment method, so reports are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.numeric import MONEY, parse_decimal, parse_long
from shopscope.functions.text import normalise_email

ORDERS_SCHEMA = (
    "order_id bigint, type string, status string, parent_order_id bigint, created_at timestamp, "
    "total decimal(26,8), customer_id bigint, email string, country string, state string, "
    "payment_method string, payment_title string, has_billing_address boolean"
)

PAYMENT_KEYS = ["_payment_method", "_payment_method_title"]
LEGACY_ORDER_KEYS = [
    "_order_total",
    "_customer_user",
    "_billing_email",
    "_billing_country",
    "_billing_state",
    "_payment_method",
    "_payment_method_title",
]
ORDER_POST_TYPES = ["shop_order", "shop_order_refund"]
# Version order of an extract row: newest update, then larger total, larger status, then
# the remaining canonical fields so that the pick never depends on row order.
VERSION_ORDER = [
    "date_updated_gmt", "total_amount", "status", "type", "parent_order_id", "date_created_gmt", "customer_id",
    "billing_email",
]


def pivot_meta(meta: DataFrame, entity: str, keys: list[str]) -> DataFrame:
    """One row per entity with one column per listed key.

    Where a key repeats for an entity the greatest value (binary order) wins. The key
    list is explicit, so Spark neither runs a discovery job nor reads other keys.
    """
    return (
        meta.filter(F.col("meta_key").isin(keys))
        .groupBy(entity)
        .pivot("meta_key", keys)
        .agg(F.max("meta_value"))
    )


def newest_versions(shop_orders: DataFrame) -> DataFrame:
    """Each id's newest row of an append-only extract.

    Latest ``date_updated_gmt`` wins (null oldest); ties go to the larger total (null
    smallest), then the larger status, then the remaining columns, so the pick is
    deterministic. A grouped ``max`` of a struct aggregates partially before the
    shuffle, so repeated ids never gather in one task before being reduced.
    """
    order_cols = [c for c in VERSION_ORDER if c in shop_orders.columns]
    rest = [c for c in shop_orders.columns if c not in order_cols and c != "id"]
    newest = shop_orders.groupBy("id").agg(F.max(F.struct(*order_cols, *rest)).alias("v"))
    return newest.select("id", *[F.col(f"v.{c}").alias(c) for c in shop_orders.columns if c != "id"])


def billing_addresses(order_addresses: DataFrame) -> DataFrame:
    """The billing address with the largest id per order."""
    return (
        order_addresses.filter(F.col("address_type") == "billing")
        .groupBy("order_id")
        .agg(F.max(F.struct("id", "country", "state")).alias("a"))
        .select("order_id", F.col("a.country").alias("country"), F.col("a.state").alias("state"),
                F.lit(True).alias("has_billing_address"))
    )


def orders_from_typed(shop_orders: DataFrame, order_addresses: DataFrame, order_meta: DataFrame) -> DataFrame:
    """Canonical orders from the typed layout, keeping each order's newest version."""
    orders = newest_versions(
        shop_orders.select("id", "type", "status", "parent_order_id", "date_created_gmt", "date_updated_gmt",
                           "total_amount", "customer_id", "billing_email")
    )
    payments = pivot_meta(order_meta, "order_id", PAYMENT_KEYS)
    return (
        orders.withColumnRenamed("id", "order_id")
        .join(billing_addresses(order_addresses), "order_id", "left")
        .join(payments, "order_id", "left")
        .select(
            "order_id",
            "type",
            "status",
            "parent_order_id",
            F.col("date_created_gmt").alias("created_at"),
            F.col("total_amount").cast(MONEY).alias("total"),
            F.coalesce(F.col("customer_id"), F.lit(0).cast("bigint")).alias("customer_id"),
            normalise_email(F.col("billing_email")).alias("email"),
            "country",
            "state",
            F.col("_payment_method").alias("payment_method"),
            F.col("_payment_method_title").alias("payment_title"),
            F.coalesce(F.col("has_billing_address"), F.lit(False)).alias("has_billing_address"),
        )
    )


def orders_from_legacy(store_posts: DataFrame, post_meta: DataFrame) -> DataFrame:
    """Canonical orders from the legacy post and post-meta layout.

    Malformed totals are null and a missing or malformed customer is 0. A legacy order
    always counts as having a billing address.
    """
    posts = store_posts.filter(F.col("post_type").isin(ORDER_POST_TYPES)).select(
        "ID", "post_type", "post_status", "post_parent", "post_date_gmt"
    )
    attrs = pivot_meta(post_meta, "post_id", LEGACY_ORDER_KEYS)
    return posts.join(attrs, posts["ID"] == attrs["post_id"], "left").select(
        F.col("ID").alias("order_id"),
        F.col("post_type").alias("type"),
        F.col("post_status").alias("status"),
        F.col("post_parent").alias("parent_order_id"),
        F.col("post_date_gmt").alias("created_at"),
        parse_decimal(F.col("_order_total")).alias("total"),
        F.coalesce(parse_long(F.col("_customer_user")), F.lit(0).cast("bigint")).alias("customer_id"),
        normalise_email(F.col("_billing_email")).alias("email"),
        F.col("_billing_country").alias("country"),
        F.col("_billing_state").alias("state"),
        F.col("_payment_method").alias("payment_method"),
        F.col("_payment_method_title").alias("payment_title"),
        F.lit(True).alias("has_billing_address"),
    )
