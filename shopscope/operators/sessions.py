"""Measured visitor sessions from the tracker log: landing page, time on site, bounce and funnel depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.dimensions import FUNNEL_STEPS
from shopscope.functions.text import normalise_token
from shopscope.operators.funnel import classify_hits, validate_events

#: A longer silence is not time on site.
LONGEST_GAP_SECONDS = 300
SESSIONS_SCHEMA = (
    "session_id string, started_at timestamp, ended_at timestamp, page_views bigint, landing_url string, active_seconds bigint, "
    "is_bounce boolean, deepest_step int"
)


def _time_on_site(gap: Column) -> Column:
    return F.coalesce(F.sum(F.when(gap <= LONGEST_GAP_SECONDS, gap)), F.lit(0))


def _deepest_steps(hits: DataFrame) -> DataFrame:
    step = F.coalesce(*[F.when(F.col("event_type") == event, F.lit(step)) for step, event in FUNNEL_STEPS])
    accepted = validate_events(classify_hits(hits)).filter(F.col("reject_reason").isNull())
    return accepted.groupBy("session_id").agg(F.max(step).alias("deepest_step"))


def tracker_sessions(hits: DataFrame) -> DataFrame:
    """One row per browser cookie with a request outside the admin pages.

    Time on site adds up the time between requests, without silences of over 300 seconds. It is measured within
    each hour first and then between the hours, so a monitoring cookie that never rests is spread over many tasks.
    """
    own = hits.filter(~((F.col("action") == "page_view") & F.col("is_admin"))).withColumn("session_id", normalise_token(F.col("session_id")))
    view = F.col("action") == "page_view"
    at = F.unix_seconds("received_at")
    seconds = own.filter("session_id != ''").groupBy("session_id", at.alias("at")).agg(
        F.count_if(view).alias("page_views"), F.min(F.when(view, F.struct(at.alias("at"), "id", "page_url"))).alias("landing")
    ).withColumn("hour", F.floor(F.col("at") / 3600))
    gap = F.col("at") - F.lag("at").over(Window.partitionBy("session_id", "hour").orderBy("at"))
    hours = seconds.withColumn("gap", gap).groupBy("session_id", "hour").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum("page_views").alias("page_views"), F.min("landing").alias("landing"),
        _time_on_site(F.col("gap")).alias("active"),
    )
    between = F.col("first") - F.lag("last").over(Window.partitionBy("session_id").orderBy("hour"))
    sessions = hours.withColumn("gap", between).groupBy("session_id").agg(
        F.timestamp_seconds(F.min("first")).alias("started_at"), F.timestamp_seconds(F.max("last")).alias("ended_at"),
        F.sum("page_views").alias("page_views"), F.min("landing").alias("landing"),
        (F.sum("active") + _time_on_site(F.col("gap"))).alias("active_seconds"),
    )
    return sessions.join(_deepest_steps(hits), "session_id", "left").select(
        "session_id", "started_at", "ended_at", "page_views", F.col("landing.page_url").alias("landing_url"), "active_seconds",
        (F.col("page_views") <= 1).alias("is_bounce"), F.coalesce("deepest_step", F.lit(0)).alias("deepest_step"),
    )
