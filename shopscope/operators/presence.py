"""Live visitors: heartbeat presence, active-session counts and daily session counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.periods import ts_literal
from shopscope.functions.text import normalise_token

PRESENCE_TTL_SECONDS = 300
SAMPLE_EVERY_SECONDS = 20
# log2 of the number of buckets of the distinct-session sketch (HLL): 2^16 buckets give
# about 0.4% relative standard error.
APPROX_SESSIONS_LG_K = 16


def heartbeats(hits: DataFrame, blank: bool = False) -> DataFrame:
    """Heartbeat rows: normalised session and time truncated to seconds; empty sessions only with ``blank``."""
    return (
        hits.filter(F.col("action") == "heartbeat")
        .select(normalise_token(F.col("session_id")).alias("session_id"), "received_at")
        .filter(F.lit(blank) | (F.col("session_id") != ""))
        .select("session_id", "received_at", F.date_trunc("second", F.col("received_at")).alias("ts"))
    )


def session_presence(beats: DataFrame, as_of: datetime, ttl: int = PRESENCE_TTL_SECONDS) -> DataFrame:
    """Latest heartbeat per session, for sessions seen within ``ttl`` seconds of ``as_of``.

    Heartbeats after ``as_of`` are ignored; the ``ttl`` boundary is included. Only the
    last ``ttl`` seconds of the log are read: the bounds on the raw column reach the
    scan as pushed filters.
    """
    low = as_of - timedelta(seconds=ttl)
    recent = beats.filter(
        (F.col("received_at") >= ts_literal(low)) & (F.col("received_at") < ts_literal(as_of + timedelta(seconds=1)))
    )
    return recent.groupBy("session_id").agg(F.max("ts").alias("last_seen"))


def active_sessions(presence: DataFrame) -> DataFrame:
    return presence.agg(F.count(F.lit(1)).alias("active_sessions"))


def live_count_series(
    beats: DataFrame,
    start: datetime,
    end: datetime,
    every: int = SAMPLE_EVERY_SECONDS,
    ttl: int = PRESENCE_TTL_SECONDS,
) -> DataFrame:
    """Active sessions at every epoch-aligned tick from ``start`` to ``end``, zero-filled.

    A heartbeat at second ``s`` counts at each tick ``t`` with ``t - ttl <= s <= t``.
    """
    # Only heartbeats that can count at some tick are read (bounds reach the scan).
    recent = beats.filter(
        (F.col("received_at") >= ts_literal(start - timedelta(seconds=ttl)))
        & (F.col("received_at") < ts_literal(end + timedelta(seconds=1)))
    )
    first_tick, last_tick = tick_range(start, end, every)
    # Distinct (session, second) rows are expanded to the ticks they count at (at most ``ttl / every + 1``),
    # so counting sessions per tick needs no per-session window and no session is gathered in one task.
    second = F.unix_seconds("ts")
    ticks = (
        recent.select("session_id", second.alias("s"))
        .distinct()
        .select("session_id", F.explode(F.sequence(F.ceil(F.col("s") / every), F.floor((F.col("s") + ttl) / every))).alias("k"))
        .filter(F.col("k").between(first_tick, last_tick))
        .groupBy("k")
        .agg(F.count_distinct("session_id").alias("active_sessions"))
    )
    return on_every_tick(ticks, first_tick, last_tick, every)


def tick_range(start: datetime, end: datetime, every: int = SAMPLE_EVERY_SECONDS) -> tuple[int, int]:
    """Numbers of the first and last tick from ``start`` to ``end``."""
    return -(-int(_utc_epoch(start)) // every), int(_utc_epoch(end)) // every


def on_every_tick(counts: DataFrame, first: int, last: int, every: int = SAMPLE_EVERY_SECONDS) -> DataFrame:
    """``tick`` and the counts in order, from counts per tick number ``k``; missing ticks count zero."""
    grid = counts.sparkSession.range(first, last + 1).withColumnRenamed("id", "k")
    return (
        grid.join(counts, "k", "left")
        .select(
            F.timestamp_seconds(F.col("k") * every).alias("tick"),
            *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts.columns if c != "k"],
        )
        .orderBy("tick")
    )


def _utc_epoch(value: datetime) -> float:
    return (value - datetime(1970, 1, 1)).total_seconds()


def approx_daily_sessions(hits: DataFrame, lg_k: int = APPROX_SESSIONS_LG_K) -> DataFrame:
    """Approximate distinct normalised sessions per UTC day, every action counted.

    Each partition builds an HLL sketch per day and sketches merge across the shuffle,
    so a day never gathers its session ids in one task.
    """
    return (
        hits.select(F.to_date("received_at").alias("day"), normalise_token(F.col("session_id")).alias("session_id"))
        .filter(F.col("session_id") != "")
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)).cast("double").alias("approx_sessions"))
        .orderBy("day")
    )
