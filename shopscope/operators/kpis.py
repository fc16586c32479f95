"""Headline KPIs, period comparison and daily series.

Period reports tag each fact with the periods containing it in one scan (no self-join
per period), aggregate per period with partial aggregation, then left-join from the
literal list of periods so an empty period still gives a zero row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.numeric import (
    MONEY_2DP,
    MONEY_SUM,
    pct_of_counts_1dp,
    ratio,
    round_half_away_div,
    whole_quotient,
)
from shopscope.functions.periods import Period
from shopscope.operators.facts import money_totals

SECONDS_PER_HIT = 45


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def explode_periods(df: DataFrame, ts: Column, periods: list[tuple[tuple, Period]], key_cols: list[str]) -> DataFrame:
    """One output row per (row, containing period); rows outside every period drop.

    ``periods`` pairs key values (e.g. ``("current",)``) with bounds. Overlapping periods
    are fine: a row is repeated once per period that holds it.
    """
    tags = [
        F.when(p.contains(ts), F.struct(*[F.lit(v).alias(k) for k, v in zip(key_cols, key)]))
        for key, p in periods
    ]
    # A plain bound over all periods first, so that a time-sorted source can skip data.
    span = Period("span", min(p.start for _, p in periods), max(p.end for _, p in periods))
    tagged = df.filter(span.contains(ts)).withColumn("_period", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())))
    return tagged.select("*", *[F.col(f"_period.{k}").alias(k) for k in key_cols]).drop("_period")


def _period_keys(spark: SparkSession, periods: list[tuple[tuple, Period]], key_cols: list[str]) -> DataFrame:
    """Literal frame of period keys and bounds (a handful of rows)."""
    fmt = "%Y-%m-%d %H:%M:%S"
    # Bounds travel as text and are cast in the session zone, not the Python process zone.
    data = [tuple(key) + (p.start.strftime(fmt), p.end.strftime(fmt)) for key, p in periods]
    schema = ", ".join(f"{k} string" for k in key_cols) + ", start_text string, end_text string"
    return spark.createDataFrame(data, schema).select(
        *key_cols,
        F.col("start_text").cast("timestamp").alias("start"),
        F.col("end_text").cast("timestamp").alias("end"),
    )


def named(periods: list[Period]) -> list[tuple[tuple, Period]]:
    return [((p.name,), p) for p in periods]


def sales_by_period(facts: DataFrame, periods: list[tuple[tuple, Period]], key_cols: list[str]) -> DataFrame:
    """sales, orders and aov per period key, zero-filled, with the period bounds."""
    agg = (
        explode_periods(facts.select("created_at", "total", "refund"), F.col("created_at"), periods, key_cols)
        .groupBy(*key_cols)
        .agg(*money_totals())
    )
    keys = _period_keys(_spark(facts), periods, key_cols)
    zero = F.lit(0).cast(MONEY_SUM)
    return keys.join(agg, key_cols, "left").select(
        *key_cols,
        "start",
        "end",
        F.coalesce("sales", zero).alias("sales"),
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        ratio(F.coalesce("sales", zero), F.coalesce("orders", F.lit(0))).alias("aov"),
    )


def sales_kpis(facts: DataFrame, periods: list[Period]) -> DataFrame:
    """Net sales (clamped at 0), order count and AOV for each period."""
    return sales_by_period(facts, named(periods), ["period"]).select("period", "sales", "orders", "aov")


def range_kpis(facts: DataFrame, ranges: dict[str, list[Period]]) -> DataFrame:
    """sales_kpis for several resolved ranges in one scan of the facts."""
    periods = [((name, p.name), p) for name, ps in ranges.items() for p in ps]
    return sales_by_period(facts, periods, ["range", "period"])


def new_customers(lifetime: DataFrame, periods: list[Period]) -> DataFrame:
    """Customers whose first valid order ever lies in the period (null key never counts)."""
    agg = (
        explode_periods(
            lifetime.filter(F.col("customer_key").isNotNull()).select("first_order_at"),
            F.col("first_order_at"), named(periods), ["period"],
        )
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    keys = _period_keys(_spark(lifetime), named(periods), ["period"])
    return keys.join(agg, "period", "left").select(
        "period", F.coalesce("new_customers", F.lit(0).cast("bigint")).alias("new_customers")
    )


def _traffic_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("hits") <= 1).alias("bounced"),
        F.sum("hits").alias("hit_sum"),
        F.count("hits").alias("hit_count"),
    ]


def traffic_kpis(visits: DataFrame, periods: list[Period], seconds_per_hit: int = SECONDS_PER_HIT) -> DataFrame:
    """Sessions, bounce rate (not rounded) and estimated average duration per period."""
    agg = (
        explode_periods(visits.select("last_visit", "hits"), F.col("last_visit"), named(periods), ["period"])
        .groupBy("period")
        .agg(*_traffic_aggs())
    )
    keys = _period_keys(_spark(visits), named(periods), ["period"])
    sessions = F.coalesce("sessions", F.lit(0).cast("bigint"))
    return keys.join(agg, "period", "left").select(
        "period",
        sessions.alias("sessions"),
        F.when(sessions > 0, F.lit(100.0) * F.col("bounced") / sessions).otherwise(F.lit(0.0)).alias("bounce_rate"),
        round_half_away_div(F.col("hit_sum") * F.lit(seconds_per_hit), F.coalesce("hit_count", F.lit(0))).alias(
            "avg_duration"
        ),
    )


def conversion(orders: Column, sessions: Column) -> Column:
    """Orders per 100 sessions; 0 without sessions; may exceed 100."""
    return F.when(sessions > 0, F.lit(100.0) * orders / sessions).otherwise(F.lit(0.0))


def conversion_rate(sales: DataFrame, traffic: DataFrame) -> DataFrame:
    """Orders per 100 sessions per period; 0 without sessions; may exceed 100."""
    return sales.join(traffic, "period", "inner").select(
        "period", conversion(F.col("orders"), F.col("sessions")).alias("conversion_rate")
    )


def headline(sales: DataFrame, traffic: DataFrame) -> DataFrame:
    """Sales and traffic KPIs side by side per period, with the conversion rate.

    Both inputs are a few rows; joining them once keeps each source scanned once.
    """
    return sales.join(traffic, "period", "inner").withColumn(
        "conversion_rate", conversion(F.col("orders"), F.col("sessions"))
    )


KPI_METRICS = ["sales", "orders", "aov", "sessions", "bounce_rate", "conversion_rate"]


def kpi_change(sales: DataFrame, traffic: DataFrame) -> DataFrame:
    """Current vs previous value, percent change and status for the six headline KPIs.

    Change is relative when the previous value is positive, 100 when only the current
    one is, else 0. Status is positive/negative beyond +-0.01 and swaps for bounce rate.
    """
    wide = headline(sales, traffic).select("period", *[F.col(m).cast("double").alias(m) for m in KPI_METRICS])
    long = wide.unpivot("period", KPI_METRICS, "metric", "value")
    cur = F.max(F.when(F.col("period") == "current", F.col("value")))
    prev = F.max(F.when(F.col("period") == "previous", F.col("value")))
    pivoted = long.groupBy("metric").agg(
        F.coalesce(cur, F.lit(0.0)).alias("current_value"), F.coalesce(prev, F.lit(0.0)).alias("previous_value")
    )
    c, p = F.col("current_value"), F.col("previous_value")
    pct = F.when(p > 0, (c - p) / p * F.lit(100.0)).when(c > 0, F.lit(100.0)).otherwise(F.lit(0.0))
    up, down = F.lit("positive"), F.lit("negative")
    bounce = F.col("metric") == "bounce_rate"
    status = (
        F.when(F.col("pct_change") > 0.01, F.when(bounce, down).otherwise(up))
        .when(F.col("pct_change") < -0.01, F.when(bounce, up).otherwise(down))
        .otherwise(F.lit("neutral"))
    )
    order = F.array_position(F.array(*[F.lit(m) for m in KPI_METRICS]), F.col("metric"))
    return (
        pivoted.withColumn("pct_change", pct)
        .withColumn("status", status)
        .orderBy(order)
        .select("metric", "current_value", "previous_value", "pct_change", "status")
    )


def sales_timeline(facts: DataFrame, period: Period) -> DataFrame:
    """Net sales (clamped at 0 per day) and orders per UTC day with orders, ascending."""
    return (
        facts.filter(period.contains(F.col("created_at")))
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(*money_totals())
        .select("day", "sales", "orders")
        .orderBy("day")
    )


def daily_traffic(visits: DataFrame, period: Period) -> DataFrame:
    """Sessions and bounced sessions per UTC day with visits."""
    return (
        visits.filter(period.contains(F.col("last_visit")))
        .groupBy(F.to_date("last_visit").alias("day"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("hits") <= 1).alias("bounced"))
        .orderBy("day")
    )


def kpi_sparklines(timeline: DataFrame, traffic: DataFrame) -> DataFrame:
    """Six daily series on the days of the timeline; missing traffic is 0.

    Money is rounded to 2 decimals and rates to 1, half away from zero.
    """
    sessions = F.coalesce("sessions", F.lit(0).cast("bigint"))
    bounced = F.coalesce("bounced", F.lit(0).cast("bigint"))
    # sales / orders to cents, half away from zero, in exact integer arithmetic (sales >= 0).
    units = F.lit(1_000_000)
    scaled = (F.col("sales") * F.lit(100_000_000)).cast("decimal(38,0)")
    cents = whole_quotient(F.lit(2) * scaled + F.col("orders") * units, F.lit(2) * F.col("orders") * units)
    aov = F.when(F.col("orders") > 0, cents.cast("decimal(38,0)") / F.lit(100)).otherwise(F.lit(0))
    return (
        timeline.join(traffic, "day", "left")
        .select(
            "day",
            F.round("sales", 2).cast(MONEY_2DP).alias("sales"),
            "orders",
            aov.cast(MONEY_2DP).alias("aov"),
            sessions.alias("sessions"),
            pct_of_counts_1dp(bounced, sessions).alias("bounce"),
            pct_of_counts_1dp(F.col("orders"), sessions).alias("conversion"),
        )
        .orderBy("day")
    )


def order_heatmap(facts: DataFrame, period: Period, offset_hours: int = 3) -> DataFrame:
    """Orders by store-time weekday (1 = Sunday) and hour: all 168 cells, Saturday first.

    The period filter uses the unshifted UTC time; the cell uses time + offset.
    """
    shifted = F.col("created_at") + F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    counts = (
        facts.filter(period.contains(F.col("created_at")))
        .select(F.dayofweek(shifted).alias("day_of_week"), F.hour(shifted).alias("hour"))
        .groupBy("day_of_week", "hour")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    grid = (
        _spark(facts).range(7 * 24)
        .select((F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"), (F.col("id") % 24).cast("int").alias("hour"))
    )
    return (
        grid.join(counts, ["day_of_week", "hour"], "left")
        .select(
            ((F.col("day_of_week") % 7) + 1).cast("int").alias("day_rank"),
            "day_of_week",
            "hour",
            F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        )
        .orderBy("day_rank", "hour")
    )
