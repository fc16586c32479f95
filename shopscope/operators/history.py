"""Figures of thousands of date ranges at once, such as every preset range at the end of every past day.

No row is repeated per range. For the headline figures the bounds of all ranges cut the time line into
intervals; each fact is added up in its interval, and a range is the difference of two running totals.
Distinct sessions can't be added up by day, so the funnel rollup also keeps the day on which a session was
seen before: a range counts those of its days' sessions that were not seen earlier in it.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.functions.dimensions import FUNNEL_STEPS
from shopscope.functions.numeric import MONEY_SUM, ratio, round_half_away_div
from shopscope.functions.periods import PRESET_DAYS_BACK
from shopscope.operators.funnel import STORE_UTC_OFFSET_HOURS, step_events
from shopscope.operators.kpis import SECONDS_PER_HIT, conversion

SUMS = ["gross", "refunds", "orders", "new_customers", "sessions", "bounced", "hit_sum", "hit_count"]


def past_days(spark: SparkSession, first: date, last: date) -> DataFrame:
    """``day`` from ``first`` to ``last``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def past_ranges(spark: SparkSession, first: date, last: date) -> DataFrame:
    """``day, range, start, end``: every preset range as of the end of each day."""
    presets = F.explode(F.array(*[F.struct(F.lit(name).alias("range"), F.lit(back).alias("back")) for name, back in PRESET_DAYS_BACK.items()]))
    return past_days(spark, first, last).withColumn("preset", presets).select(
        "day", "preset.range", F.date_sub("day", F.col("preset.back")).cast("timestamp").alias("start"),
        (F.date_add("day", 1).cast("timestamp") - F.expr("INTERVAL 1 SECOND")).alias("end"),
    )


def _by_interval(df: DataFrame, at: str, points: list[int], *sums: Column) -> DataFrame:
    """``sums`` per interval between the points, numbered from the one before the first."""
    timed = df.filter(F.col(at).isNotNull()).withColumn("_at", F.unix_micros(at).cast("double"))
    cut = Bucketizer(splits=[float("-inf"), *map(float, points), float("inf")], inputCol="_at", outputCol="_interval").transform(timed)
    return cut.groupBy(F.col("_interval").cast("int").alias("interval")).agg(*sums)


def headline_of_ranges(facts: DataFrame, lifetime: DataFrame, visits: DataFrame, ranges: DataFrame) -> DataFrame:
    """The headline figures of every row of ``ranges``, whose ``start`` and ``end`` are inclusive.

    Equal to the KPIs of each range on its own. The driver and one task hold two numbers per range.
    """
    spark = facts.sparkSession
    bounds = ranges.withColumn("_from", F.unix_micros("start")).withColumn("_until", F.unix_micros("end") + 1)
    points = sorted(r[0] for r in bounds.select(F.explode(F.array("_from", "_until"))).distinct().collect()) or [0]
    parts = [
        _by_interval(facts, "created_at", points, F.sum("total").alias("gross"), F.sum("refund").alias("refunds"), F.count(F.lit(1)).alias("orders")),
        _by_interval(lifetime.filter(F.col("customer_key").isNotNull()), "first_order_at", points, F.count(F.lit(1)).alias("new_customers")),
        _by_interval(
            visits, "last_visit", points, F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("hits") <= 1).alias("bounced"),
            F.sum("hits").alias("hit_sum"), F.count("hits").alias("hit_count"),
        ),
    ]
    grid = spark.createDataFrame(list(enumerate(points)), "interval int, point bigint")
    sums = reduce(lambda a, b: a.join(b, "interval", "left"), parts, grid)
    before = Window.orderBy("interval")
    totals = sums.select("point", F.struct(*[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in SUMS]).alias("total")).persist()
    low, high = totals.select(F.col("point").alias("_from"), F.col("total").alias("low")), totals.select(F.col("point").alias("_until"), F.col("total").alias("high"))
    within = bounds.join(low, "_from").join(high, "_until").select(*ranges.columns, *[(F.col(f"high.{name}") - F.col(f"low.{name}")).alias(name) for name in SUMS])
    sales = F.greatest(F.col("gross") - F.col("refunds"), F.lit(0)).cast(MONEY_SUM)
    return within.withColumn("sales", sales).select(
        *ranges.columns, "sales", "orders", ratio(F.col("sales"), F.col("orders")).alias("aov"), "new_customers", "sessions",
        F.when(F.col("sessions") > 0, F.lit(100.0) * F.col("bounced") / F.col("sessions")).otherwise(F.lit(0.0)).alias("bounce_rate"),
        round_half_away_div(F.col("hit_sum") * F.lit(SECONDS_PER_HIT), F.col("hit_count")).alias("avg_duration"),
        conversion(F.col("orders"), F.col("sessions")).alias("conversion_rate"),
    )


def funnel_rollup(log: DataFrame, offset_hours: int = STORE_UTC_OFFSET_HOURS) -> DataFrame:
    """``event_type, day, seen_before, sessions``: each day's distinct sessions per step, by the day they were last seen at it.

    Its size depends on the number of days, not on that of sessions.
    """
    days = step_events(log, offset_hours).select("event_type", "session_id", F.to_date("at").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("event_type", "session_id").orderBy("day"))
    return days.withColumn("seen_before", before).groupBy("event_type", "day", "seen_before").agg(F.count(F.lit(1)).alias("sessions"))


def _steps(days: DataFrame) -> DataFrame:
    steps = F.array(*[F.struct(F.lit(step).alias("step"), F.lit(event).alias("event_type")) for step, event in FUNNEL_STEPS])
    return days.withColumn("_step", F.explode(steps)).select(*days.columns, "_step.step", "_step.event_type")


def funnel_counts_between(rollup: DataFrame, first: date, last: date) -> DataFrame:
    """``step, event_type, sessions``: distinct sessions per step from day ``first`` to ``last``, from the rollup alone."""
    new = F.col("day").between(F.lit(first), F.lit(last)) & (F.col("seen_before").isNull() | (F.col("seen_before") < F.lit(first)))
    counts = rollup.filter(new).groupBy("event_type").agg(F.sum("sessions").alias("sessions"))
    return _steps(rollup.sparkSession.range(1).select()).join(counts, "event_type", "left").select("step", "event_type", F.coalesce("sessions", F.lit(0)).alias("sessions"))


def funnel_history(rollup: DataFrame, first: date, last: date) -> DataFrame:
    """``day, range, step, event_type, sessions`` of every preset range as of the end of each day.

    A session seen on a day is counted anew in the ranges that hold this day but not the one before on which it
    was seen: those that end within a span of days. Counts rise where such a span begins and fall where it ends.
    """
    changes = []
    for name, back in PRESET_DAYS_BACK.items():
        begin = F.greatest("day", F.date_add("seen_before", back + 1))
        end = F.date_add("day", back + 1)
        steps = F.array(F.struct(begin.alias("day"), F.col("sessions").alias("n")), F.struct(end.alias("day"), (-F.col("sessions")).alias("n")))
        changes.append(rollup.filter(begin < end).select(F.lit(name).alias("range"), "event_type", F.explode(steps).alias("change")))
    moved = reduce(DataFrame.unionAll, changes).select("range", "event_type", F.greatest("change.day", F.lit(first)).alias("day"), "change.n")
    by_day = moved.groupBy("range", "event_type", "day").agg(F.sum("n").alias("n"))
    grid = _steps(past_ranges(rollup.sparkSession, first, last).select("day", "range"))
    so_far = F.sum("n").over(Window.partitionBy("range", "event_type").orderBy("day"))
    return grid.join(by_day, ["day", "range", "event_type"], "left").select("day", "range", "step", "event_type", F.coalesce(so_far, F.lit(0)).alias("sessions"))
