"""Live presence by refresh: which sessions come, stay and go at each tick, and how many are there.

Ticks are numbered from 1970-01-01, every ``every`` seconds. A session is present at a tick if it sent a
heartbeat in the ``ttl`` seconds up to it. Heartbeats are first reduced to one row per session and
tick; each of these rows then holds its session present until the next one replaces it or the
time to live ends. The same holds for other signals of a session, such as its funnel events: ``keys`` names what
is followed on its own. Everything is computed for parts of the time line, so that a late heartbeat
restates one part, and a session that never falls silent is spread over the tasks of many parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.operators.funnel import STEP_TYPES, classify_hits, validate_events
from shopscope.operators.presence import PRESENCE_TTL_SECONDS, SAMPLE_EVERY_SECONDS, heartbeats

UPSERT, DELETE = "upsert", "delete"
SESSION = ("session_id",)
#: Name of the count of present sessions among those per event type.
PRESENT = "active_sessions"
SIGNALS = [PRESENT, *STEP_TYPES]


def signals(hits: DataFrame) -> DataFrame:
    """``signal, session_id, ts``: heartbeats as ``active_sessions`` and accepted funnel events under their type."""
    accepted = validate_events(classify_hits(hits)).filter(F.col("reject_reason").isNull())
    events = accepted.select(F.col("event_type").alias("signal"), "session_id", F.date_trunc("second", "created_at").alias("ts"))
    return events.unionByName(heartbeats(hits).select(F.lit(PRESENT).alias("signal"), "session_id", "ts"))


def beats_by_tick(beats: DataFrame, every: int = SAMPLE_EVERY_SECONDS, keys: Sequence[str] = SESSION) -> DataFrame:
    """``keys, k, last``: the latest heartbeat second that each tick ``k`` is the first to see."""
    second = F.unix_seconds("ts")
    return beats.groupBy(*keys, F.ceil(second / every).alias("k")).agg(F.max(second).alias("last"))


def reached_parts(k: Column, part_ticks: int, every: int = SAMPLE_EVERY_SECONDS, ttl: int = PRESENCE_TTL_SECONDS) -> Column:
    """The parts in which a heartbeat first seen at ``k`` can hold its session present or end that."""
    return F.sequence(F.floor(k / part_ticks), F.floor((k + ttl // every + 1) / part_ticks))


def stays(
    beats: DataFrame, part_ticks: int, every: int = SAMPLE_EVERY_SECONDS, ttl: int = PRESENCE_TTL_SECONDS, keys: Sequence[str] = SESSION
) -> DataFrame:
    """``part, keys, k, last, until, gone``: ``last`` is the session's latest heartbeat from tick ``k`` up to before ``until``.

    ``gone`` tells that the session has left at ``until``. A stay is repeated in each part that it can reach.
    """
    in_parts = beats.withColumn("part", F.explode(reached_parts(F.col("k"), part_ticks, every, ttl)))
    following = F.lead("k").over(Window.partitionBy("part", *keys).orderBy("k"))
    end = F.floor((F.col("last") + ttl) / every) + 1
    return in_parts.withColumn("next", following).select(
        "part", *keys, "k", "last", F.least("next", end).alias("until"), F.coalesce(F.col("next") > end, F.lit(True)).alias("gone")
    )


def changes(stays: DataFrame, part_ticks: int) -> DataFrame:
    """``part, k, session_id, change, last``: sessions that come, send a later heartbeat or leave at tick ``k``."""
    within = lambda k: F.floor(k / part_ticks) == F.col("part")

    def row(k: str, change: str, last: Column) -> Column:
        return F.struct(F.col(k).alias("k"), F.lit(change).alias("change"), last.alias("last"))

    rows = F.array(
        F.when(within(F.col("k")), row("k", UPSERT, F.col("last"))),
        F.when(F.col("gone") & within(F.col("until")), row("until", DELETE, F.lit(None).cast("bigint"))),
    )
    return stays.select("part", "session_id", F.explode(F.array_compact(rows)).alias("row")).select("part", "row.k", "session_id", "row.change", "row.last")


def counts(stays: DataFrame, part_ticks: int, *by: str) -> DataFrame:
    """``part, k, by, active_sessions`` of the ticks with any; a session has one stay at a time."""
    first, last = F.greatest("k", F.col("part") * part_ticks), F.least("until", (F.col("part") + 1) * part_ticks) - 1
    held = stays.filter(first <= last).select("part", *by, F.explode(F.sequence(first, last)).alias("k"))
    return held.groupBy("part", "k", *by).agg(F.count(F.lit(1)).alias("active_sessions"))


def changes_from(changes: DataFrame, first: int, last: int, every: int = SAMPLE_EVERY_SECONDS, ttl: int = PRESENCE_TTL_SECONDS) -> DataFrame:
    """``tick, session_id, change, last_seen`` from tick ``first``, where everyone present is new, to ``last``."""
    rows = changes.filter(F.col("k").between(first - ttl // every - 1, last)).select("k", "session_id", "change", "last")
    latest = rows.filter(F.col("k") <= first).groupBy("session_id").agg(F.max_by(F.struct("change", "last"), "k").alias("row"))
    present = latest.filter(F.col("row.change") == UPSERT).select(F.lit(first).cast("bigint").alias("k"), "session_id", "row.change", "row.last")
    return present.unionByName(rows.filter(F.col("k") > first)).select(
        F.timestamp_seconds(F.col("k") * every).alias("tick"), "session_id", "change", F.timestamp_seconds("last").alias("last_seen")
    )
