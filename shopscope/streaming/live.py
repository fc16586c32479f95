"""Live presence tables that a stream keeps up to date while it runs.

Every batch of heartbeats restates the parts of the time line that it touches, and no others:

- ``beats``: one row per session and tick, in a folder per part and batch; a repeated batch replaces its own;
- ``changes``: who came, stayed and left at each tick;
- ``counts``: active sessions per tick.

The last two can be read at any time. The live funnel keeps ``beats`` and ``counts`` of funnel events as well. Late heartbeats count whenever they arrive, and a batch reads only
the parts it touches, so its cost does not grow with the length of the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopscope.operators import live, presence
from shopscope.operators.presence import SAMPLE_EVERY_SECONDS, tick_range
from shopscope.streaming.jobs import start_query
from shopscope.streaming.sinks import read_parts, replace_parts

#: Ticks in a part. Small parts make live batches cheap; a long log read at once is better cut by day.
HOUR = 3600 // SAMPLE_EVERY_SECONDS
DAY = 24 * HOUR

BEATS_SCHEMA = "session_id string, k bigint, last bigint, part bigint, batch bigint"
CHANGES_SCHEMA = "k bigint, session_id string, change string, last bigint, part bigint"
SIGNALS_SCHEMA = f"signal string, {BEATS_SCHEMA}"
COUNTS_SCHEMA = "k bigint, active_sessions bigint, part bigint"


def _restated_stays(seen: DataFrame, batch_id: int, output: str, schema: str, part_ticks: int, keys: Sequence[str]) -> DataFrame | None:
    """Store what a batch has seen; returns all stays in the parts that it touches, persisted, or None without any."""
    beats = live.beats_by_tick(seen, keys=keys).persist()
    own = beats.select("*", F.floor(F.col("k") / part_ticks).alias("part"), F.lit(batch_id).cast("bigint").alias("batch"))
    replace_parts(own.repartitionByRange("part", "session_id"), f"{output}/beats", "part", "batch")
    # One number per hour or day that the batch touches.
    touched = sorted(r[0] for r in beats.select(F.explode(live.reached_parts(F.col("k"), part_ticks))).distinct().collect())
    beats.unpersist()
    if not touched:
        return None
    # The part before reaches into each part.
    stored = read_parts(seen.sparkSession, f"{output}/beats", schema, sorted({p - back for p in touched for back in (0, 1)}))
    merged = stored.groupBy(*keys, "k").agg(F.max("last").alias("last"))
    return live.stays(merged, part_ticks, keys=keys).filter(F.col("part").isin(touched)).persist()


def start_live_presence(hits: DataFrame, output: str, checkpoint: str, part_ticks: int = HOUR, once: bool = True) -> StreamingQuery:
    """Keep the live presence tables below ``output`` current from the stream of tracker requests."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        stays = _restated_stays(batch, batch_id, output, BEATS_SCHEMA, part_ticks, live.SESSION)
        if stays is None:
            return
        # A part with changes or counts never loses its last one by more heartbeats, so no old part stays behind.
        replace_parts(live.changes(stays, part_ticks).repartitionByRange("part", "k"), f"{output}/changes", "part")
        replace_parts(live.counts(stays, part_ticks).repartitionByRange("part"), f"{output}/counts", "part")
        stays.unpersist()

    return start_query(presence.heartbeats(hits).select("session_id", "ts"), handle, checkpoint, once)


def start_live_funnel(hits: DataFrame, output: str, checkpoint: str, part_ticks: int = HOUR, once: bool = True) -> StreamingQuery:
    """Keep sessions per tick and signal below the new folder ``output`` current: those present and those at each funnel step."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        stays = _restated_stays(live.signals(batch), batch_id, output, SIGNALS_SCHEMA, part_ticks, ("signal", *live.SESSION))
        if stays is None:
            return
        replace_parts(live.counts(stays, part_ticks, "signal").repartitionByRange("part"), f"{output}/counts", "part")
        stays.unpersist()

    return start_query(hits.select("id", "session_id", "received_at", "action", "page", "is_admin", "event_type"), handle, checkpoint, once)


def live_funnel(spark: SparkSession, output: str, start: datetime, end: datetime, part_ticks: int = HOUR) -> DataFrame:
    """Sessions present and at each funnel step in the 300 s up to each tick from ``start`` to ``end``, as known so far."""
    first, last = tick_range(start, end)
    stored = read_parts(spark, f"{output}/counts", f"signal string, {COUNTS_SCHEMA}", range(first // part_ticks, last // part_ticks + 1))
    return presence.on_every_tick(stored.groupBy("k").pivot("signal", live.SIGNALS).agg(F.sum("active_sessions")), first, last)


def presence_changes(spark: SparkSession, output: str, start: datetime, end: datetime, part_ticks: int = HOUR) -> DataFrame:
    """Changes of presence at each tick from ``start`` to ``end``; at the first tick everyone present is new.

    Applied in the order of ticks, they give the sessions present at any tick.
    """
    first, last = tick_range(start, end)
    parts = range(first // part_ticks - 1, last // part_ticks + 1)
    return live.changes_from(read_parts(spark, f"{output}/changes", CHANGES_SCHEMA, parts), first, last)


def live_counts(spark: SparkSession, output: str, start: datetime, end: datetime, part_ticks: int = HOUR) -> DataFrame:
    """Active sessions at each tick from ``start`` to ``end``, zeros included, as known so far."""
    first, last = tick_range(start, end)
    stored = read_parts(spark, f"{output}/counts", COUNTS_SCHEMA, range(first // part_ticks, last // part_ticks + 1))
    return presence.on_every_tick(stored.select("k", "active_sessions"), first, last)
