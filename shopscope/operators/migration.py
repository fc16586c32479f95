"""How customers move between the RFM segments from one month to the next."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.numeric import MONEY_SUM, clamp0, zero_if_null
from shopscope.operators.customers import rfm_segment

NO_SEGMENT = "none"


def _known_in_month(created_at):
    """The first month whose last whole second is at or after ``created_at``."""
    return F.trunc(created_at + F.expr("INTERVAL '0.999999' SECOND"), "month")


def monthly_segments(facts: DataFrame, first: date, last: date) -> DataFrame:
    """``customer_key, month, segment, monetary`` at each month's end, from a customer's first order on.

    ``first`` and ``last`` are first days of months. Orders are added up per customer and month before any
    window, so guests who share the empty key are as cheap as any customer, and a customer has one row a month at most.
    """
    timed = facts.filter(F.col("created_at").isNotNull())
    active = timed.select("customer_key", "created_at", "net", F.greatest(_known_in_month(F.col("created_at")), F.lit(first)).alias("since"))
    by_month = active.filter(F.col("since") <= F.lit(last)).groupBy("customer_key", "since").agg(
        F.max("created_at").alias("last_order_at"), F.count(F.lit(1)).alias("orders"), zero_if_null(F.sum("net")).cast(MONEY_SUM).alias("net")
    )
    in_order = Window.partitionBy("customer_key").orderBy("since")
    until = F.coalesce(F.add_months(F.lead("since").over(in_order), -1), F.lit(last))
    so_far = by_month.select(
        "customer_key", F.max("last_order_at").over(in_order).alias("last_order_at"), F.sum("orders").over(in_order).alias("orders"),
        clamp0(F.sum("net").over(in_order).cast(MONEY_SUM)).alias("monetary"), "since", until.alias("until"),
    )
    months = so_far.withColumn("month", F.explode(F.expr("sequence(since, until, INTERVAL 1 MONTH)")))
    recency = F.datediff(F.last_day("month"), F.to_date("last_order_at"))
    return months.select("customer_key", "month", rfm_segment(recency, F.col("orders")).alias("segment"), "monetary")


def segment_migration(facts: DataFrame, first: date, last: date) -> DataFrame:
    """Customers and their revenue per month, segment at the month before and segment now; new customers come from 'none'."""
    before = date(first.year - (first.month == 1), (first.month - 2) % 12 + 1, 1)
    earlier = F.lag("segment").over(Window.partitionBy("customer_key").orderBy("month"))
    moves = monthly_segments(facts, before, last).withColumn("from_segment", F.coalesce(earlier, F.lit(NO_SEGMENT)))
    return moves.filter(F.col("month") >= F.lit(first)).groupBy("month", "from_segment", F.col("segment").alias("to_segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast(MONEY_SUM).alias("revenue")
    )
