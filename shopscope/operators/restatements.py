"""How late refunds and changed orders restate the sales of past months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.numeric import MONEY_SUM, clamp0, zero_if_null
from shopscope.operators.facts import valid_orders
from shopscope.operators.trends import month_of
from shopscope.sources.orders import VERSION_ORDER

AMOUNTS = ["gross", "refunds", "orders"]


def versions_by_month(shop_orders: DataFrame, first: date, last: date) -> DataFrame:
    """The version of each order or refund that is known at the ends of the months ``since`` up to before ``until``.

    ``until`` is null where no newer version is known by the end of ``last``. Versions are reduced to the newest per
    id and month before the window, so an id that repeats without end has one row a month at most.
    """
    since = F.greatest(month_of(F.col("date_updated_gmt")), F.lit(first))
    newest = shop_orders.withColumn("since", since).filter(F.col("since") <= F.lit(last)).groupBy("id", "since").agg(F.max(F.struct(*VERSION_ORDER)).alias("v"))
    return newest.withColumn("until", F.lead("since").over(Window.partitionBy("id").orderBy("since"))).select("id", "since", "until", "v.*")


def _changes(spans: DataFrame, *amounts: str) -> DataFrame:
    """Amounts that hold from ``since`` to before ``until``, as what they add and take back at ``at``."""
    begin = F.struct(F.col("since").alias("at"), *amounts)
    end = F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("at"), *[(-F.col(a)).alias(a) for a in amounts]))
    kept = [c for c in spans.columns if c not in ("since", "until", *amounts)]
    return spans.select(*kept, F.explode(F.array_compact(F.array(begin, end))).alias("_c")).select(*kept, "_c.*")


def sales_restatements(shop_orders: DataFrame, first: date, last: date) -> DataFrame:
    """Each month's gross, refunds, net sales and orders as known at its end and at every later month's end.

    ``first`` and ``last`` are first days of months. No order is repeated per month end: a version adds its amounts
    when it becomes known and takes them back when a newer one does, and running totals give every month end.
    Refunds are summed per order and month first, so an order with many refunds stays small.
    """
    versions = versions_by_month(shop_orders, first, last)
    amount = zero_if_null(F.col("total_amount")).cast(MONEY_SUM)
    nothing, one = F.lit(0).cast(MONEY_SUM), F.lit(1).cast("bigint")
    orders = valid_orders(versions).select(
        F.col("id").alias("order_id"), month_of(F.col("date_created_gmt")).alias("month"), "since", "until", amount.alias("gross")
    ).filter(F.col("month").between(F.lit(first), F.lit(last)))
    refunds = versions.filter(F.col("type") == "shop_order_refund").select(F.col("parent_order_id").alias("order_id"), "since", "until", F.abs(amount).alias("refund"))
    by_order = _changes(refunds, "refund").groupBy("order_id", "at").agg(F.sum("refund").cast(MONEY_SUM).alias("refunds"))

    own = orders.select("month", "since", "until", "gross", nothing.alias("refunds"), one.alias("orders"))
    # A refund known before its order's version counts from that version on.
    refunded = orders.join(by_order, "order_id").filter(F.col("until").isNull() | (F.col("at") < F.col("until"))).select(
        "month", F.greatest("at", "since").alias("since"), "until", nothing.alias("gross"), "refunds", (one - 1).alias("orders")
    )
    changes = _changes(own.unionByName(refunded), *AMOUNTS)
    sums = changes.groupBy("month", F.greatest("at", "month").alias("at")).agg(*[F.sum(a).alias(a) for a in AMOUNTS])

    months = F.expr(f"sequence(DATE'{first}', DATE'{last}', INTERVAL 1 MONTH)")
    grid = shop_orders.sparkSession.range(1).select(F.explode(months).alias("month"))
    grid = grid.select("month", F.explode(F.expr(f"sequence(month, DATE'{last}', INTERVAL 1 MONTH)")).alias("at"))
    by_end = Window.partitionBy("month").orderBy("at")
    gross, refund, count = [F.coalesce(F.sum(a).over(by_end), F.lit(0)) for a in AMOUNTS]
    known = grid.join(sums, ["month", "at"], "left").select(
        "month", "at", gross.cast(MONEY_SUM).alias("gross"), refund.cast(MONEY_SUM).alias("refunds"), count.alias("orders")
    ).withColumn("sales", clamp0((F.col("gross") - F.col("refunds")).cast(MONEY_SUM)))
    return known.select(
        "month", F.last_day("at").alias("known_at"), "gross", "refunds", "sales", "orders",
        (F.col("sales") - F.lag("sales").over(by_end)).cast(MONEY_SUM).alias("restated"),
    )
