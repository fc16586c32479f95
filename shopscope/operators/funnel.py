"""Purchase funnel: derive events from tracker requests, validate them, keep the first
event per session and type, and count sessions per step.

Every transformation up to ``new_funnel_events`` is row-wise or a keyed aggregation,
so the same code runs on a batch or inside a streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.dimensions import CLIENT_EVENT_TYPES, FUNNEL_STEPS
from shopscope.functions.numeric import pct_of_counts_1dp
from shopscope.functions.periods import Period
from shopscope.functions.text import normalise_token
from shopscope.sources.activity import STORE_UTC_OFFSET_HOURS, local_between, local_to_utc, utc_to_local

STEP_TYPES = [t for _, t in FUNNEL_STEPS]
# Tracker actions that can produce funnel events; heartbeats and the rest never do.
EVENT_ACTIONS = ["page_view", "cart_add", "thank_you", "shipping_choice", "payment_choice", "client_event"]
EVENT_COLUMNS = ["id", "session_id", "event_type", "origin", "created_at"]


def _event(event_type, origin: str) -> F.Column:
    return F.struct(event_type.alias("event_type"), F.lit(origin).alias("origin"))


def classify_hits(hits: DataFrame) -> DataFrame:
    """Funnel events derived from raw tracker requests, with their origin.

    A non-admin page view gives ``view_session`` and, on the checkout page, also
    ``begin_checkout``; cart adds give ``add_to_cart`` and the thank-you page
    ``purchase`` (origin server). Shipping and payment choices give
    ``add_shipping_info`` / ``add_payment_info`` and client events their own type
    (origin client). Nothing is normalised or deduplicated here.
    """
    action, page = F.col("action"), F.col("page")
    page_view = (action == "page_view") & ~F.col("is_admin")
    view = _event(F.lit("view_session"), "server")
    events = (
        F.when(page_view & (page == "checkout"), F.array(view, _event(F.lit("begin_checkout"), "server")))
        .when(page_view, F.array(view))
        .when(action == "cart_add", F.array(_event(F.lit("add_to_cart"), "server")))
        .when(action == "thank_you", F.array(_event(F.lit("purchase"), "server")))
        .when(action == "shipping_choice", F.array(_event(F.lit("add_shipping_info"), "client")))
        .when(action == "payment_choice", F.array(_event(F.lit("add_payment_info"), "client")))
        .when(action == "client_event", F.array(_event(F.col("event_type"), "client")))
    )
    return (
        hits.filter(action.isin(EVENT_ACTIONS))
        .select("id", "session_id", "received_at", F.explode(events).alias("e"))
        .select(
            "id",
            "session_id",
            F.col("e.event_type").alias("event_type"),
            F.col("e.origin").alias("origin"),
            F.col("received_at").alias("created_at"),
        )
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Normalised session and type plus ``reject_reason`` (null means accepted).

    Empty sessions are rejected; clients may only report the allowed client types.
    """
    session = normalise_token(F.col("session_id"))
    etype = normalise_token(F.col("event_type"))
    reason = (
        F.when(F.col("session_id") == "", F.lit("empty_session"))
        .when((F.col("origin") == "client") & ~F.col("event_type").isin(CLIENT_EVENT_TYPES), F.lit("not_allowed"))
    )
    return (
        events.withColumn("session_id", session)
        .withColumn("event_type", etype)
        .withColumn("reject_reason", reason)
        .select(*EVENT_COLUMNS, "reject_reason")
    )


def first_events(log: DataFrame) -> DataFrame:
    """The earliest row (then smallest id) per (session, type), compared as stored.

    A grouped ``min`` of a struct reduces partially before the shuffle, so a chatty
    session is never gathered in one task. Applying it to its own output is a no-op.
    """
    return (
        log.groupBy("session_id", "event_type")
        .agg(F.min(F.struct("created_at", "id")).alias("f"))
        .select(F.col("f.id").alias("id"), "session_id", "event_type", F.col("f.created_at").alias("created_at"))
    )


def logged_pairs(funnel_log: DataFrame) -> DataFrame:
    """(session, type) pairs already in the log, normalised like incoming events."""
    return funnel_log.select(
        normalise_token(F.col("session_id")).alias("session_id"), normalise_token(F.col("event_type")).alias("event_type")
    ).distinct()


def unlogged_events(validated: DataFrame, pairs: DataFrame) -> DataFrame:
    """The first accepted event of each pair that ``pairs`` lacks, with its full UTC time."""
    accepted = validated.filter(F.col("reject_reason").isNull()).select("id", "session_id", "event_type", "created_at")
    # Reducing to one row per pair first keeps a chatty session from skewing the anti join.
    return first_events(accepted).join(pairs, ["session_id", "event_type"], "left_anti")


def as_log_rows(events: DataFrame, offset_hours: int = STORE_UTC_OFFSET_HOURS) -> DataFrame:
    """Events as the log stores them: ``created_at`` in whole seconds of store local time."""
    return events.select(
        "id",
        "session_id",
        "event_type",
        utc_to_local(F.date_trunc("second", F.col("created_at")), offset_hours).alias("created_at"),
    )


def new_funnel_events(validated: DataFrame, funnel_log: DataFrame, offset_hours: int = STORE_UTC_OFFSET_HOURS) -> DataFrame:
    """Log rows to append: the first accepted event of each pair the log lacks."""
    return as_log_rows(unlogged_events(validated, logged_pairs(funnel_log)), offset_hours)


def funnel_log_with(funnel_log: DataFrame, appended: DataFrame) -> DataFrame:
    """The stored funnel log plus rows appended to it."""
    return funnel_log.select("id", "session_id", "event_type", "created_at").unionByName(appended)


def step_events(log: DataFrame, offset_hours: int) -> DataFrame:
    """Log rows of the six step types with their UTC time ``at``."""
    return log.filter(F.col("event_type").isin(STEP_TYPES)).select(
        "session_id", "event_type", local_to_utc(F.col("created_at"), offset_hours).alias("at")
    )


def _stored_in_period(period: Period, offset_hours: int) -> Column:
    """The log's stored (store-local) ``created_at`` within a UTC period, as a plain
    comparison with shifted constants so that it reaches the Parquet scan."""
    return local_between(F.col("created_at"), period.start, period.end, offset_hours)


def _steps(spark) -> DataFrame:
    return spark.createDataFrame(FUNNEL_STEPS, "step int, event_type string")


def funnel_counts(log: DataFrame, period: Period, offset_hours: int = STORE_UTC_OFFSET_HOURS) -> DataFrame:
    """Distinct sessions per funnel step in the period, all six steps, zero-filled.

    Steps are counted independently, so a later step can exceed an earlier one.
    """
    counts = (
        step_events(log.filter(_stored_in_period(period, offset_hours)), offset_hours)
        .groupBy("event_type")
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    return (
        _steps(log.sparkSession)
        .join(counts, "event_type", "left")
        .select("step", "event_type", F.coalesce("sessions", F.lit(0).cast("bigint")).alias("sessions"))
        .orderBy("step")
    )


def funnel_dropoff(counts: DataFrame, traffic: DataFrame) -> DataFrame:
    """Each step's share of the base and its drop-off from the previous step.

    ``traffic`` holds the current period's ``sessions`` (one row). The base is those
    sessions if positive, else step 1's sessions if positive, else 1.
    """
    # Six step rows plus the one visits row: global windows here are free.
    visits = traffic.filter(F.col("period") == "current").select(
        F.lit(0).cast("int").alias("step"), F.lit(None).cast("string").alias("event_type"),
        F.col("sessions").cast("bigint").alias("sessions"), F.lit(True).alias("is_visits"),
    )
    rows = counts.select("step", "event_type", F.col("sessions").cast("bigint").alias("sessions"),
                         F.lit(False).alias("is_visits")).unionByName(visits)
    everything = Window.partitionBy(F.lit(1))
    by_step = Window.orderBy("step")
    with_base = (
        rows.withColumn("visits", F.max(F.when(F.col("is_visits"), F.col("sessions"))).over(everything))
        .filter(~F.col("is_visits"))
        .withColumn("first", F.max(F.when(F.col("step") == 1, F.col("sessions"))).over(everything))
        .withColumn(
            "base",
            F.when(F.col("visits") > 0, F.col("visits")).when(F.col("first") > 0, F.col("first")).otherwise(F.lit(1)),
        )
        .withColumn("prev", F.lag("sessions").over(by_step))
    )
    drop = F.when(F.col("prev") > 0, pct_of_counts_1dp(F.col("prev") - F.col("sessions"), F.col("prev"))).otherwise(
        F.lit(0.0)
    )
    return with_base.select(
        "step",
        "event_type",
        "sessions",
        pct_of_counts_1dp(F.col("sessions"), F.col("base")).alias("pct_of_total"),
        drop.alias("drop_off"),
    ).orderBy("step")


def daily_funnel_counts(log: DataFrame, period: Period, offset_hours: int = STORE_UTC_OFFSET_HOURS) -> DataFrame:
    """Distinct sessions per step and UTC day; each active day has all six steps."""
    events = step_events(log.filter(_stored_in_period(period, offset_hours)), offset_hours).withColumn(
        "day", F.to_date("at")
    )
    counts = events.groupBy("day", "event_type").agg(F.count_distinct("session_id").alias("sessions"))
    steps = F.array(*[F.struct(F.lit(s).alias("step"), F.lit(t).alias("event_type")) for s, t in FUNNEL_STEPS])
    grid = events.select("day").distinct().select("day", F.explode(steps).alias("s")).select(
        "day", F.col("s.step").alias("step"), F.col("s.event_type").alias("event_type")
    )
    return (
        grid.join(counts, ["day", "event_type"], "left")
        .select("day", "step", "event_type", F.coalesce("sessions", F.lit(0).cast("bigint")).alias("sessions"))
        .orderBy("day", "step")
    )


FIRST_COLUMNS = ["first_view", "first_cart", "first_checkout", "first_shipping", "first_payment", "first_purchase"]


def session_funnel_summary(log: DataFrame, offset_hours: int = STORE_UTC_OFFSET_HOURS) -> DataFrame:
    """Per session: first time (UTC) of each step, deepest step and steps reached."""
    firsts = [
        F.min(F.when(F.col("event_type") == t, F.col("at"))).alias(name)
        for (_, t), name in zip(FUNNEL_STEPS, FIRST_COLUMNS)
    ]
    summary = step_events(log, offset_hours).groupBy("session_id").agg(*firsts)
    reached = [F.col(name).isNotNull() for name in FIRST_COLUMNS]
    deepest = F.greatest(*[F.when(r, F.lit(s)) for r, (s, _) in zip(reached, FUNNEL_STEPS)])
    count = sum((F.when(r, 1).otherwise(0) for r in reached), F.lit(0))
    return summary.select(
        "session_id", *FIRST_COLUMNS, deepest.cast("int").alias("deepest_step"), count.cast("int").alias("steps_reached")
    )
