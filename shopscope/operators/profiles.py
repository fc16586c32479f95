"""Customer profiles for marketing tools: contact, history, segment and favourite product."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.text import country_code
from shopscope.operators.customers import rfm_customers, with_names
from shopscope.operators.facts import was_refunded
from shopscope.operators.geo import OTHER
from shopscope.operators.trends import month_of


def favourite_products(facts: DataFrame, item_facts: DataFrame) -> DataFrame:
    """Per customer key, the known product with the largest signed revenue; ties take the smallest id."""
    sold = item_facts.filter(F.col("line_total").isNotNull() & (F.col("product_id") > 0))
    buyers = facts.select(F.col("order_id").alias("valid_order_id"), "customer_key")
    revenue = sold.join(buyers, "valid_order_id").groupBy("customer_key", "product_id").agg(F.sum("line_total").alias("revenue"))
    best = F.max(F.struct("revenue", (-F.col("product_id")).alias("order")))
    return revenue.groupBy("customer_key").agg((-best["order"]).alias("top_product_id"))


def customer_profiles(facts: DataFrame, lifetime: DataFrame, users: DataFrame, item_facts: DataFrame, as_of: datetime) -> DataFrame:
    """One row per customer with a key. Name, email and country are those of the newest order.

    Orders without a time count as oldest, and of orders at the same time the largest id is
    the newest. Guests without an email have no key and therefore no profile.
    """
    named = facts.filter(F.col("customer_key") != "")
    country = F.when(F.col("has_billing_address"), country_code(F.col("country"))).otherwise(OTHER)
    newest = named.groupBy("customer_key").agg(
        F.max(F.struct("created_at", "order_id", "customer_id", "email", country.alias("country"))).alias("newest"),
        F.count_if(was_refunded()).alias("refunded_orders"),
    )
    contacts = with_names(newest.select("customer_key", "newest.customer_id", "newest.email", "newest.country", "refunded_orders"), users)
    return (
        lifetime.filter(F.col("customer_key") != "")
        .join(contacts, "customer_key")
        .join(rfm_customers(lifetime, as_of).select("customer_key", "segment"), "customer_key")
        .join(favourite_products(named, item_facts), "customer_key", "left")
        .select(
            "customer_key", "name", "email", "country", month_of(F.col("first_order_at")).alias("cohort_month"), "first_order_at",
            "last_order_at", "orders", "net_spend", "refunded_orders", "segment", "top_product_id",
        )
    )
