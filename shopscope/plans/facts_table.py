"""Order facts that follow new order versions and refunds, one load after the other.

Below one folder lie the order rows of every load, and the facts by month. A load works out the facts of
the orders that its rows touch, compares them with the written ones and rewrites only the months with
differences, in a new folder. Publishing the load then moves readers to it at once: until then, or if
it fails, they keep reading the months of the load before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.periods import Period
from shopscope.operators.facts import FACT_COLUMNS, order_facts
from shopscope.plans.store import FACTS_SCHEMA, write_facts
from shopscope.session import checkpoint_dir
from shopscope.sources.orders import orders_from_typed
from shopscope.sources.published import Entries
from shopscope.sources.upsert import EXTRACT_COLUMNS, EXTRACT_SCHEMA

#: Folder name and key of the month of orders without a time.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
REFUND = "shop_order_refund"


def _month(created_at: Column) -> Column:
    return F.trunc(F.to_date(created_at), "month")


def _read_orders(spark: SparkSession, path: str, loads: list[str]) -> DataFrame:
    return spark.read.schema(EXTRACT_SCHEMA).parquet(*[f"{path}/orders/{load}" for load in loads])


def _read_months(spark: SparkSession, path: str, months: dict[str, str]) -> DataFrame:
    """Facts of these months, from the load that last wrote each; no other folder is listed."""
    if not months:
        return spark.createDataFrame([], FACTS_SCHEMA)
    by_load: dict[str, list[str]] = {}
    for month, load in months.items():
        by_load.setdefault(load, []).append(month)
    read = spark.read.schema(FACTS_SCHEMA)
    return reduce(DataFrame.unionAll, [
        read.option("basePath", f"{path}/facts/{load}").parquet(*[f"{path}/facts/{load}/month={m}" for m in own]) for load, own in by_load.items()
    ])


def read_facts(spark: SparkSession, path: str, period: Period | None = None) -> DataFrame:
    """The facts of the last published load, or only the months that ``period`` touches."""
    months = Entries(spark, f"{path}/published").newest()[1].get("months", {})
    if period:
        first, last = (f"{at:%Y-%m-01}" for at in (period.start, period.end))
        months = {m: load for m, load in months.items() if m != NO_MONTH and first <= m <= last}
    return _read_months(spark, path, months)


def _touched_orders(own: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids of orders whose facts the rows in ``own`` can change, and of all rows that decide these facts.

    A refund counts for the parent in its newest version, so it touches every parent that any version names.
    """
    refunds = log.filter(F.col("type") == REFUND).select("id", F.col("parent_order_id").alias("order_id"))
    parents = refunds.join(own.select("id"), "id", "left_semi").select("order_id")
    touched = own.select(F.col("id").alias("order_id")).unionAll(parents).distinct().checkpoint()
    deciding = refunds.join(touched, "order_id", "left_semi").select("id").unionAll(touched.select(F.col("order_id").alias("id"))).distinct()
    return touched, deciding


def apply_orders(extract: DataFrame, order_addresses: DataFrame, order_meta: DataFrame, path: str) -> DataFrame:
    """Load the order rows of ``extract`` into the facts at ``path`` and return the changed facts.

    Returns ``order_id, old, new``: the facts before and after as structs, null where the order had or has none.
    The facts are then those of all rows loaded so far. The first load writes every order. Rows may come in
    any order and repeat. Addresses and attributes count for touched orders as they are given now. If another
    load is published meanwhile, this one fails without effect and can be repeated.
    """
    spark = extract.sparkSession
    checkpoint_dir(spark)
    entries, load = Entries(spark, f"{path}/published"), uuid.uuid4().hex
    number, state = entries.newest()
    loads, months = state.get("loads", []), state.get("months", {})
    extract.select(*EXTRACT_COLUMNS).write.parquet(f"{path}/orders/{load}")
    rows = _read_orders(spark, path, [*loads, load])
    if loads:
        touched, deciding = _touched_orders(_read_orders(spark, path, [load]), rows)
        rows = rows.join(deciding, "id", "left_semi")
        order_addresses, order_meta = (df.join(touched, "order_id", "left_semi") for df in (order_addresses, order_meta))
        # A written fact is in the month of one of its order's versions.
        created = rows.join(touched.select(F.col("order_id").alias("id")), "id", "left_semi")
        reached = {r[0] for r in created.select(F.coalesce(_month(F.col("date_created_gmt")).cast("string"), F.lit(NO_MONTH))).distinct().collect()}
        facts = order_facts(orders_from_typed(rows, order_addresses, order_meta)).join(touched, "order_id", "left_semi")
        written = _read_months(spark, path, {m: l for m, l in months.items() if m in reached}).join(touched, "order_id", "left_semi")
    else:
        facts = order_facts(orders_from_typed(rows, order_addresses, order_meta))
        written = _read_months(spark, path, {})
    old, new = (df.select("order_id", F.struct(*FACT_COLUMNS).alias(name)) for df, name in ((written, "old"), (facts, "new")))
    old.join(new, "order_id", "full").filter(~F.col("old").eqNullSafe(F.col("new"))).write.parquet(f"{path}/changes/{load}")
    changes = spark.read.schema(old.join(new, "order_id", "full").schema).parquet(f"{path}/changes/{load}")
    touched_months = changes.select(F.explode(F.array(*[
        F.when(F.col(side).isNotNull(), F.coalesce(_month(F.col(f"{side}.created_at")).cast("string"), F.lit(NO_MONTH))) for side in ("old", "new")
    ])).alias("month")).filter("month IS NOT NULL").distinct()
    rewritten = {r[0] for r in touched_months.collect()}
    if rewritten:
        kept = _read_months(spark, path, {m: l for m, l in months.items() if m in rewritten}).join(changes, "order_id", "left_anti")
        write_facts(kept.select(*FACT_COLUMNS).unionAll(changes.filter("new IS NOT NULL").select("new.*")), f"{path}/facts/{load}")
        left = {r[0] for r in spark.read.schema(FACTS_SCHEMA).parquet(f"{path}/facts/{load}").select(F.coalesce(F.col("month").cast("string"), F.lit(NO_MONTH))).distinct().collect()}
        months = {m: l for m, l in months.items() if m not in rewritten} | dict.fromkeys(left, load)
    if not entries.add(number + 1, {"loads": [*loads, load], "months": months}):
        raise RuntimeError("another load was published first; load these rows again")
    return changes


def change_list(changes: DataFrame) -> DataFrame:
    """One row per changed order: what happened, and its month, refund and net value before and after."""
    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return changes.select(
        "order_id", kind.alias("change"),
        *[_month(F.col(f"{side}.created_at")).alias(f"{side}_month") for side in ("old", "new")],
        *[F.col(f"{side}.{value}").alias(f"{side}_{value}") for value in ("refund", "net") for side in ("old", "new")],
    )
