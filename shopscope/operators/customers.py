"""Customer reports: top buyers, lifetime value, revenue split, cohorts and RFM.

Guests without an email all share the empty (or null) customer key, which can be the
hottest key of the store. Reports therefore aggregate per key before any join, and
never partition a window by customer over raw orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.dimensions import RFM_SEGMENTS
from shopscope.functions.numeric import (
    MONEY_SUM,
    clamp0,
    pct_of_counts_1dp,
    pct_of_money_1dp,
    strip_ws,
    zero_if_null,
)
from shopscope.functions.periods import Period
from shopscope.operators.trends import month_of

GUEST_NAME = "Guest"
COHORT_MONTHS = 6


def rank_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task, so only
    ``k`` rows per partition ever move; the rank window then runs over ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_names(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``name`` to rows with ``customer_id`` and ``email``.

    It is the user's trimmed full name, else the email, else 'Guest'.
    """
    full = strip_ws(F.concat_ws(" ", F.coalesce("first_name", F.lit("")), F.coalesce("last_name", F.lit(""))))
    users = customers.filter(F.col("customer_id") > 0).select("customer_id", full.alias("full_name"))
    name = (
        F.when(F.col("full_name") != "", F.col("full_name"))
        .when(F.col("email") != "", F.col("email"))
        .otherwise(F.lit(GUEST_NAME))
    )
    return df.join(users, "customer_id", "left").withColumn("name", name).drop("full_name")


def top_customers(facts: DataFrame, customers: DataFrame, period: Period, k: int = 5) -> DataFrame:
    """Top buyers of the period by net spend, grouped by (customer id, email).

    Users are joined after the top-k, so the join has ``k`` rows on the left.
    """
    spend = (
        facts.filter(period.contains(F.col("created_at")))
        .groupBy("customer_id", "email")
        .agg(F.count(F.lit(1)).alias("orders"), zero_if_null(F.sum("net")).cast(MONEY_SUM).alias("total_spend"))
    )
    order = [F.col("total_spend").desc(), F.col("customer_id").asc_nulls_last(), F.col("email").asc_nulls_last()]
    top = rank_top(spend, order, k)
    return with_names(top, customers).select("rank", "customer_id", "email", "name", "orders", "total_spend").orderBy("rank")


def customer_value(lifetime: DataFrame) -> DataFrame:
    """Average all-time net spend, repeat and one-time customer counts (all keys)."""
    return lifetime.agg(
        F.coalesce(F.avg("net_spend").cast("double"), F.lit(0.0)).alias("avg_clv"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        F.count_if(F.col("orders") == 1).alias("onetime_customers"),
    )


def revenue_share(facts: DataFrame, period: Period) -> DataFrame:
    """Period net revenue of returning (more than one order ever) vs one-order customers.

    One aggregation per customer key gives both the all-time order count and the
    period revenue, so no join against the lifetime table is needed.
    """
    in_period = period.contains(F.col("created_at"))
    per_key = (
        facts.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.when(in_period, F.col("net"))).alias("period_net"),
        )
    )
    returning = F.col("orders") > 1
    totals = per_key.agg(
        zero_if_null(F.sum(F.when(returning, F.col("period_net")))).cast(MONEY_SUM).alias("returning_revenue"),
        zero_if_null(F.sum(F.when(~returning, F.col("period_net")))).cast(MONEY_SUM).alias("new_revenue"),
    )
    total = F.col("returning_revenue") + F.col("new_revenue")
    return totals.select(
        "returning_revenue",
        "new_revenue",
        pct_of_money_1dp(F.col("returning_revenue"), total).alias("returning_pct"),
        pct_of_money_1dp(F.col("new_revenue"), total).alias("new_pct"),
    )


def _month_start(value: datetime) -> str:
    return value.strftime("%Y-%m-01")


def cohort_activity(facts: DataFrame, lifetime: DataFrame, as_of: datetime, months: int = COHORT_MONTHS) -> DataFrame:
    """Distinct buyers per first-order month and calendar-month offset 0..months-1.

    Cohorts are the ``months`` months ending with the as-of month. Buyer months are
    reduced to distinct (key, month) before the join, so a heavy buyer contributes at
    most one row per month whatever their order count.
    """
    last = F.to_date(F.lit(_month_start(as_of)))
    first = F.add_months(last, -(months - 1))
    named_key = F.col("customer_key").isNotNull() & (F.col("customer_key") != "")
    cohorts = (
        lifetime.filter(named_key)
        .select("customer_key", month_of(F.col("first_order_at")).alias("cohort_month"))
        .filter(F.col("cohort_month").between(first, last))
    )
    buyer_months = (
        facts.filter(named_key)
        .select("customer_key", month_of(F.col("created_at")).alias("order_month"))
        .filter(F.col("order_month") >= first)
        .distinct()
    )
    offset = F.months_between(F.col("order_month"), F.col("cohort_month")).cast("int")
    return (
        buyer_months.join(cohorts, "customer_key", "inner")
        .withColumn("month_offset", offset)
        .filter(F.col("month_offset").between(0, months - 1))
        .groupBy("cohort_month", "order_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .orderBy("cohort_month", "month_offset")
    )


def cohort_retention(activity: DataFrame, months: int = COHORT_MONTHS) -> DataFrame:
    """Active buyers at each offset as a percentage of offset 0; a missing offset is null."""
    wide = activity.groupBy("cohort_month").pivot("month_offset", list(range(months))).agg(F.first("active_customers"))
    base = F.col("0")
    cols = [
        F.when(F.col(str(i)).isNotNull(), pct_of_counts_1dp(F.col(str(i)), base)).alias(f"m{i}") for i in range(months)
    ]
    return (
        wide.filter(base.isNotNull())
        .select("cohort_month", base.cast("bigint").alias("total_size"), *cols)
        .orderBy("cohort_month")
    )


def rfm_segment(recency: Column, frequency: Column) -> Column:
    """First matching rule wins; monetary value does not affect the segment."""
    return (
        F.when((frequency >= 3) & (recency <= 60), "champions")
        .when((frequency >= 2) & (recency <= 120), "loyal")
        .when((frequency == 1) & (recency <= 30), "new_customers")
        .when((frequency == 1) & (recency <= 90), "promising")
        .when((frequency >= 2) & (recency > 120), "at_risk")
        .otherwise("lost")
    )


def rfm_customers(lifetime: DataFrame, as_of: datetime) -> DataFrame:
    """Recency (days since the last order's UTC date), frequency, clamped monetary, segment."""
    as_of_day = F.to_date(F.lit(as_of.strftime("%Y-%m-%d")))
    recency = F.datediff(as_of_day, F.to_date("last_order_at")).cast("int")
    return lifetime.select(
        "customer_key",
        recency.alias("recency_days"),
        F.col("orders").alias("frequency"),
        clamp0(F.col("net_spend")).alias("monetary"),
    ).withColumn("segment", rfm_segment(F.col("recency_days"), F.col("frequency")))


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Customers, revenue and revenue share for all six segments, zero-filled."""
    spark = rfm.sparkSession
    agg = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), zero_if_null(F.sum("monetary")).cast(MONEY_SUM).alias("revenue")
    )
    segments = spark.createDataFrame([(i, s) for i, s in enumerate(RFM_SEGMENTS)], "ord int, segment string")
    filled = segments.join(agg, "segment", "left").select(
        "ord",
        "segment",
        F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
        F.coalesce("revenue", F.lit(0).cast(MONEY_SUM)).alias("revenue"),
    )
    # Six rows: a global window here is free.
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    return (
        filled.withColumn("pct", pct_of_money_1dp(F.col("revenue"), total))
        .orderBy("ord")
        .select("segment", "customers", "revenue", "pct")
    )
