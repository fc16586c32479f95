"""Load a store's raw extracts into the canonical tables that all reports read.

Each load writes a folder of its own. Setting ``shopscope.tables`` to it moves the reports to
the new load at once; a failed load or a repeated one never changes what they read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.numeric import MONEY_SUM, zero_if_null
from shopscope.operators.facts import order_facts
from shopscope.operators.merchandise import item_facts
from shopscope.plans.store import LOADED_SCHEMAS, Store, write_facts
from shopscope.session import run_folder

#: The money column of each loaded table that has one.
AMOUNTS = {"orders": "total", "order_items": "line_total", "products": "price", "order_facts": "net", "item_facts": "line_total"}


def write_table(df: DataFrame, name: str, schema: str | None = None) -> DataFrame:
    """Write one table to a fresh folder and return the written table.

    ``schema`` is needed for tables that aren't part of a load.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema or LOADED_SCHEMAS[name]).parquet(path)


def load_tables(spark: SparkSession, location: str, folder: str, layout: str | None = None) -> Store:
    """Write all canonical tables below the new ``folder`` and return a store that reads them.

    The facts are built from the orders and items written just before, so each raw table is
    read once. Item facts are sorted by their order's time, so that reports over a period skip
    the other row groups.
    """
    raw, written = Store(spark, location, tables="", layout=layout), Store(spark, location, tables=folder, layout=layout)
    for name, build in {"orders": raw.orders, "order_items": raw.items, "products": raw.products, "visits": raw.visits}.items():
        build().write.parquet(f"{folder}/{name}")
    raw.full_funnel_log().write.parquet(f"{folder}/funnel_log")
    write_facts(order_facts(written.orders()), f"{folder}/order_facts")
    items = item_facts(written.facts(), written.orders(), written.items())
    items.repartitionByRange("order_created_at").sortWithinPartitions("order_created_at").write.parquet(f"{folder}/item_facts")
    return written


def store_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the store and return rows and money total of each written table."""
    store = load_tables(spark, location, f"{run_folder(spark, 'store_load')}/tables")

    def summary(name: str) -> DataFrame:
        amount = zero_if_null(F.sum(AMOUNTS[name])) if name in AMOUNTS else F.lit(None)
        return store.loaded(name).agg(F.count(F.lit(1)).alias("rows"), amount.cast(MONEY_SUM).alias("amount")).select(
            F.lit(name).alias("table_name"), "rows", "amount"
        )

    return reduce(DataFrame.unionByName, map(summary, LOADED_SCHEMAS))


def order_facts_table(spark: SparkSession, location: str) -> DataFrame:
    """The written order facts, partitioned by month and sorted by time."""
    path = f"{run_folder(spark, 'order_facts')}/order_facts"
    write_facts(Store(spark, location, tables="").facts(), path)
    return spark.read.schema(LOADED_SCHEMAS["order_facts"]).parquet(path)


def item_facts_table(spark: SparkSession, location: str) -> DataFrame:
    """The written order items with their valid parent order and its day."""
    return write_table(Store(spark, location, tables="").item_facts().repartitionByRange("order_created_at"), "item_facts")
