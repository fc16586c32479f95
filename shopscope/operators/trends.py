"""All-time trends: monthly sales, refund lag and order value quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.numeric import MONEY_SUM, ratio, zero_if_null
from shopscope.operators.facts import money_totals

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def month_of(ts) -> F.Column:
    return F.trunc(F.to_date(ts), "month")


def monthly_sales(facts: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Gross, refunds, clamped net sales, orders, AOV and new customers per UTC month.

    Refunds count in their parent's month. New customers are lifetime keys (not null)
    whose first order falls in the month. Both sides are monthly aggregates before the
    join, so the join is a few hundred rows at most per decade.
    """
    monthly = facts.groupBy(month_of(F.col("created_at")).alias("month")).agg(*money_totals())
    firsts = (
        lifetime.filter(F.col("customer_key").isNotNull())
        .groupBy(month_of(F.col("first_order_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    return (
        monthly.join(firsts, "month", "left")
        .select(
            "month", "gross", "refunds", "sales", "orders",
            ratio(F.col("sales"), F.col("orders")).alias("aov"),
            F.coalesce("new_customers", F.lit(0).cast("bigint")).alias("new_customers"),
        )
        .orderBy("month")
    )


def refund_lag(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Refund rows per whole days between the parent order's and the refund's UTC dates.

    Only refunds of valid orders count; the lag can be negative. Amount sums absolute
    totals, skipping nulls (which still count as refunds).
    """
    refunds = orders.filter(F.col("type") == "shop_order_refund").select(
        F.col("parent_order_id").alias("order_id"), F.col("created_at").alias("refunded_at"), "total"
    )
    parents = facts.select("order_id", F.col("created_at").alias("ordered_at"))
    return (
        refunds.join(parents, "order_id", "inner")
        .groupBy(F.datediff(F.to_date("refunded_at"), F.to_date("ordered_at")).cast("int").alias("lag_days"))
        .agg(
            F.count(F.lit(1)).alias("refunds"),
            zero_if_null(F.sum(F.abs(F.col("total")))).cast(MONEY_SUM).alias("amount"),
        )
        .orderBy("lag_days")
    )


def order_value_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC month: exact order count and approximate p50/p90/p99 of net value.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches
    across the shuffle, so a busy month never gathers its raw values in one task.
    """
    q = F.percentile_approx(F.col("net").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        facts.filter(F.col("net").isNotNull())
        .groupBy(month_of(F.col("created_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
        .orderBy("month")
    )
