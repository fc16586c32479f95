"""Fixed schemas of the raw store extracts and a reader that never infers them.

Each table is a Parquet dataset at ``{location}/{name}.parquet``. Reading with a
declared schema keeps column types stable across extracts and lets Spark prune columns
and push filters into the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

SCHEMAS = {
    "shop_orders": (
        "id bigint, type string, status string, currency string, tax_amount decimal(26,8), "
        "total_amount decimal(26,8), customer_id bigint, billing_email string, "
        "date_created_gmt timestamp, date_updated_gmt timestamp, parent_order_id bigint, customer_note string"
    ),
    "order_addresses": (
        "id bigint, order_id bigint, address_type string, first_name string, last_name string, "
        "address_1 string, city string, state string, postcode string, country string, email string, phone string"
    ),
    "order_meta": "id bigint, order_id bigint, meta_key string, meta_value string",
    "store_posts": (
        "ID bigint, post_author bigint, post_date timestamp_ntz, post_date_gmt timestamp, post_title string, "
        "post_excerpt string, post_status string, post_modified_gmt timestamp, post_parent bigint, post_type string"
    ),
    "post_meta": "meta_id bigint, post_id bigint, meta_key string, meta_value string",
    "line_items": "order_item_id bigint, order_item_name string, order_item_type string, order_id bigint",
    "line_item_meta": "meta_id bigint, order_item_id bigint, meta_key string, meta_value string",
    "stock_lookup": (
        "product_id bigint, sku string, virtual boolean, downloadable boolean, min_price decimal(19,4), "
        "max_price decimal(19,4), onsale boolean, stock_quantity bigint, stock_status string, "
        "rating_count bigint, average_rating decimal(3,2), total_sales bigint, tax_status string"
    ),
    "shop_users": (
        "ID bigint, user_login string, user_email string, user_registered timestamp, display_name string, "
        "first_name string, last_name string"
    ),
    "visitor_stats": (
        "ID bigint, last_counter date, last_visit timestamp_ntz, hits bigint, agent string, platform string, "
        "location string, referred string"
    ),
    "tracker_hits": (
        "id bigint, session_id string, received_at timestamp, action string, page string, page_url string, "
        "is_admin boolean, event_type string"
    ),
    "funnel_log": "id bigint, session_id string, event_type string, created_at timestamp_ntz",
}


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL schema string (commas inside type parentheses ignored)."""
    return [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", ddl)]


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def read_optional_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table that a store may not have; a missing table reads as empty."""
    try:
        return read_table(spark, location, name)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], SCHEMAS[name])
        raise
